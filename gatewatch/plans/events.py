"""The typed, enriched event table and its quarantine.

:func:`enrich_events` is the full ingest plan from raw records. The batch
job writes its result partitioned by ``topic`` and ``event_day``; every
downstream job reads that table, so JSON envelopes are decoded once and
later scans read only the columns and topic partitions they use.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.operators.enrich import flag_allowlisted, tag_apis
from gatewatch.operators.ingest import (
    EVENT_FIELDS,
    accepted_events,
    classify_records,
    dedupe_positions,
    enrich_identities,
)
from gatewatch.session import scratch_path
from gatewatch.sources.logs import POSITION
from gatewatch.sources.tables import Tables, table_version

EVENT_COLUMNS = (
    "kafka_topic", "kafka_partition", "kafka_offset", "topic", "event_time", "event_day", "server_ip", "ip",
    "http_method", "user_agent", "api", "params", "status", "latency", "raw", "uid", "udid", "client_type",
    "device", "is_sensitive", "is_login", "allowlisted",
)

# The stored table also keeps the bus append time, for lateness audits.
STORED_COLUMNS = EVENT_COLUMNS + ("kafka_ts",)

EVENT_TABLE_SCHEMA = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, event_time timestamp_ntz, "
    "server_ip string, ip string, http_method string, user_agent string, api string, "
    "params map<string,string>, status string, latency double, raw string, uid string, udid string, "
    "client_type string, device string, is_sensitive boolean, is_login boolean, allowlisted boolean, "
    "kafka_ts timestamp, topic string, event_day date"
)


def events_from_classified(classified: DataFrame, catalog: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Accepted records of :func:`classify_records` as enriched events, one per bus position."""
    accepted = classified.where(F.col("reason").isNull()).select(
        *POSITION, "kafka_ts", "topic", *EVENT_FIELDS, F.col("message").alias("raw")
    )
    events = enrich_identities(dedupe_positions(accepted))
    return flag_allowlisted(tag_apis(events, catalog), allowlist).select(*STORED_COLUMNS)


def rejected_from_classified(classified: DataFrame) -> DataFrame:
    """Rejected records of :func:`classify_records`, one per bus position."""
    return dedupe_positions(classified.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason"))


def parsed_events(records: DataFrame) -> DataFrame:
    """Accepted events, one per bus position, with identities and devices."""
    accepted = accepted_events(records).select(*POSITION, "kafka_ts", "topic", *EVENT_FIELDS, "raw")
    return enrich_identities(dedupe_positions(accepted))


def enrich_events(records: DataFrame, catalog: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The full event table: parsed fields, identities, API tags and allowlist flags."""
    return events_from_classified(classify_records(records), catalog, allowlist)


def ingest(records: DataFrame, catalog: DataFrame, allowlist: DataFrame, path: str) -> None:
    """Write ``<path>/events`` and ``<path>/rejected`` from one decoding pass.

    The decoded records feed both writes, so they are persisted for the two
    jobs and released afterwards; lost blocks are recomputed from the source.
    """
    decoded = classify_records(records)
    # Keep one copy of each message, and the raw envelope only where it is quarantined.
    kept = [c for c in decoded.columns if c not in ("raw", "value")]
    classified = decoded.select(
        *kept, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_event_table(events_from_classified(classified, catalog, allowlist), f"{path}/events")
        (rejected_from_classified(classified).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("reason").parquet(f"{path}/rejected"))
    finally:
        classified.unpersist()


def write_event_table(events: DataFrame, path: str) -> None:
    """Write events partitioned by topic and day, replacing the partitions written.

    Dynamic partition overwrite makes a rerun over the same input replace
    its own partitions instead of appending duplicates.
    """
    (
        events.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "event_day")
        .parquet(path)
    )


def add_missing(rows: DataFrame, path: str, schema: str, key: list[str], partitions: list[str]) -> None:
    """Append the rows whose key the table at ``path`` does not hold yet, so that a repeat adds nothing."""
    try:
        held = rows.sparkSession.read.schema(schema).parquet(path)
        rows = rows.join(held.select(*key), key, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


REJECTED_SCHEMA = "kafka_topic string, kafka_partition int, kafka_offset bigint, value string, reason string"


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected records with their reason, partitioned by reason."""
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reason").parquet(path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(path).select(*STORED_COLUMNS)


class EventStore:
    """Ingest once per data set and session; later queries read the written table.

    The event table is written to the session's shared checkpoint folder,
    so it survives executor loss and cuts the lineage back to the raw JSON.
    """

    _written: dict[tuple[int, str, str], str] = {}

    @classmethod
    def location(cls, tables: Tables, path: str | None = None) -> str:
        """Folder holding ``events`` and ``rejected`` of ``tables``, ingesting on first use.

        With ``path`` the tables are (re)written there and remembered, so a
        batch ingest job and the queries after it share one ingest.
        """
        spark = tables.spark
        version = table_version(spark, tables.base_dir, "log_records", "api_catalog", "allowlist")
        key = (id(spark.sparkContext._jsc), tables.base_dir, version)
        if path is not None or key not in cls._written:
            target = path or scratch_path(spark, "ingest")
            ingest(tables.log_records, tables.api_catalog, tables.allowlist, target)
            cls._written[key] = target
        return cls._written[key]

    @classmethod
    def events(cls, tables: Tables, path: str | None = None) -> DataFrame:
        """The enriched event table of ``tables``."""
        return read_event_table(tables.spark, f"{cls.location(tables, path)}/events")

    @classmethod
    def rejected(cls, tables: Tables) -> DataFrame:
        """The quarantine table of ``tables``."""
        return tables.spark.read.schema(REJECTED_SCHEMA).parquet(f"{cls.location(tables)}/rejected").select(
            *POSITION, "value", "reason"
        )


def topic_events(events: DataFrame, topic: str) -> DataFrame:
    return events.where(F.col("topic") == topic)
