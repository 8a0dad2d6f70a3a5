"""Accounting over the bus and the ingest: deliveries, rejections, routing and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch import config
from gatewatch.functions.columns import epoch_seconds_local
from gatewatch.sources.logs import POSITION


def delivery_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, distinct offsets, redeliveries and offset gaps.

    Two aggregation levels: offsets first (so each offset counts once), then
    partitions; both combine partially before their shuffle.
    """
    per_offset = records.groupBy(*POSITION).agg(
        F.count("*").alias("_copies"),
        F.bool_and(F.col("value").isNull()).alias("_null"),
        F.min("kafka_ts").alias("_first"),
        F.max("kafka_ts").alias("_last"),
    )
    per_part = per_offset.groupBy("kafka_topic", "kafka_partition").agg(
        F.sum("_copies").alias("deliveries"),
        F.count("*").alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count_if("_null").alias("null_values"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    return per_part.select(
        "kafka_topic", "kafka_partition", "deliveries", "records",
        (F.col("deliveries") - F.col("records")).alias("redelivered"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_values", "first_ts", "last_ts",
    )


def reject_summary(rejected: DataFrame, positions: DataFrame) -> DataFrame:
    """Rejected positions per bus topic and reason, with their share of the topic."""
    per_reason = rejected.groupBy("kafka_topic", "reason").agg(F.count("*").alias("records"))
    per_topic = positions.groupBy("kafka_topic").agg(F.count("*").alias("_topic_records"))
    return per_reason.join(per_topic, "kafka_topic").select(
        "kafka_topic", "reason", "records", (F.col("records") / F.col("_topic_records")).alias("share")
    )


def route_by_topic(events: DataFrame) -> DataFrame:
    """Accepted events and distinct IPs per (envelope type, bus topic) branch."""
    per_ip = events.groupBy("topic", "kafka_topic", "ip").agg(F.count("*").alias("_n"))
    return per_ip.groupBy("topic", "kafka_topic").agg(F.sum("_n").alias("events"), F.count("*").alias("ips"))


def misrouted_records(events: DataFrame) -> DataFrame:
    """Accepted events whose envelope type differs from the bus topic they came from."""
    return events.where(F.col("topic") != F.col("kafka_topic")).select(*POSITION, "topic", "ip", "event_time")


LATENESS_BUCKETS = (("early", None, 0.0), ("0-5s", 0.0, 5.0), ("5-60s", 5.0, 60.0),
                    ("60-600s", 60.0, 600.0), ("600s+", 600.0, None))


def arrival_lateness(events: DataFrame, utc_offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS) -> DataFrame:
    """Events and worst lateness per topic and lateness bucket.

    Lateness is the bus append time minus the event's own time, the local
    wall clock shifted back to UTC.
    """
    event_utc_micros = (epoch_seconds_local(F.col("event_time")) - utc_offset_hours * 3600) * F.lit(1_000_000)
    lateness = (F.unix_micros(F.col("kafka_ts")) - event_utc_micros) / F.lit(1_000_000.0)
    bucket = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lateness_s") >= lo)
        if hi is not None:
            cond = cond & (F.col("lateness_s") < hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return (
        events.select("topic", lateness.alias("lateness_s"))
        .withColumn("bucket", bucket)
        .groupBy("topic", "bucket")
        .agg(F.count("*").alias("events"), F.max("lateness_s").alias("max_lateness_s"))
    )
