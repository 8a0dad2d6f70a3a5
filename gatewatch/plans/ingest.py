"""Ingest jobs over one data set: record sources, parsing, quarantine and audits.

Each function takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import config
from gatewatch.operators import audits as A
from gatewatch.operators import ingest as I
from gatewatch.operators.enrich import allowlisted_ips
from gatewatch.operators.files import as_bus_records, classify_lines, file_lines
from gatewatch.plans.events import (
    EVENT_COLUMNS,
    EVENT_TABLE_SCHEMA,
    REJECTED_SCHEMA,
    EventStore,
    add_missing,
    events_from_classified,
    rejected_from_classified,
)
from gatewatch.session import scratch_path, written
from gatewatch.sources import logs
from gatewatch.sources.logs import POSITION
from gatewatch.sources.tables import Tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).log_records


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EventStore.events(Tables(spark, tables_dir))


def log_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus record once per (topic, partition, offset), value untouched."""
    return logs.log_source(_records(spark, tables_dir))


def unwrap_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope type, message and shipping time of records of a known log type."""
    return I.unwrap_envelopes(_records(spark, tables_dir))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine typed fields of every well-formed access-log line."""
    return I.parse_access_log(_records(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record position that yields no event, with the first check it fails."""
    return EventStore.rejected(Tables(spark, tables_dir))


def decode_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded query maps of gateway and login events."""
    ev = _events(spark, tables_dir)
    return ev.where(F.col("topic").isin(config.GATEWAY, config.LOGIN)).select(*POSITION, "params")


def decode_media_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded parameters of media events, JSON objects replacing the query map."""
    ev = _events(spark, tables_dir)
    return ev.where(F.col("topic") == config.MEDIA).select(*POSITION, "params")


def extract_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account id, device id and client type of every accepted event."""
    return _events(spark, tables_dir).select(*POSITION, "topic", "uid", "udid", "client_type")


def device_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device fingerprint of every accepted event."""
    return _events(spark, tables_dir).select(*POSITION, "device")


def tag_apis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensitive and login flags of every accepted event's API."""
    return _events(spark, tables_dir).select(*POSITION, "api", "is_sensitive", "is_login")


def flag_allowlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allowlist decision for every distinct client IP of accepted events."""
    tables = Tables(spark, tables_dir)
    return allowlisted_ips(EventStore.events(tables), tables.allowlist)


def route_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events and distinct IPs per envelope type and bus topic."""
    return A.route_by_topic(_events(spark, tables_dir))


def misrouted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events whose envelope type differs from their bus topic."""
    return A.misrouted_records(_events(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined positions per bus topic and reason, with their share."""
    tables = Tables(spark, tables_dir)
    positions = tables.log_records.select(*POSITION).distinct()
    return A.reject_summary(EventStore.rejected(tables), positions)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries, offset range and offset gaps per topic partition."""
    return A.delivery_audit(_records(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted events reach the bus, per topic and lateness bucket."""
    return A.arrival_lateness(_events(spark, tables_dir))


def event_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw records into the enriched event table and the quarantine table.

    Both tables are written under ``out_dir`` (a fresh folder in the shared
    checkpoint folder when not given): events partitioned by topic and day,
    rejected records partitioned by reason. Overwriting makes a rerun
    idempotent. The written event table is returned.
    """
    tables = Tables(spark, tables_dir)
    out = out_dir or scratch_path(spark, "event-table")
    return EventStore.events(tables, out).select(*EVENT_COLUMNS)


def import_files(files: DataFrame, catalog: DataFrame, allowlist: DataFrame, path: str) -> DataFrame:
    """Add the lines of plain log files to the event table and quarantine under ``path``, and return all accepted lines.

    ``path`` is a folder written by the bus ingest, or a new one. Importing again, or a longer copy later, adds only new lines.
    """
    classified = written(classify_lines(file_lines(files)), "file-lines")
    records = as_bus_records(classified)
    add_missing(events_from_classified(records, catalog, allowlist), f"{path}/events", EVENT_TABLE_SCHEMA, POSITION,
                ["topic", "event_day"])
    add_missing(rejected_from_classified(records), f"{path}/rejected", REJECTED_SCHEMA, POSITION, ["reason"])
    accepted = classified.where(F.col("reason").isNull())
    return accepted.select("file_id", "position", "topic", *I.EVENT_FIELDS, F.col("message").alias("raw"))


def import_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the log files collected from servers that do not feed the message bus."""
    tables = Tables(spark, tables_dir)
    return import_files(tables.log_files, tables.api_catalog, tables.allowlist, out_dir or scratch_path(spark, "file-import"))
