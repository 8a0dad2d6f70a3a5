"""Log record sources: a batch table, a Kafka topic, or a folder read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.sources.tables import SCHEMAS

POSITION = ["kafka_topic", "kafka_partition", "kafka_offset"]


def log_source(records: DataFrame) -> DataFrame:
    """Each bus record once, as identified by (topic, partition, offset).

    Redeliveries repeat a position with an identical row, so any copy may
    stand for the position. Values are passed through untouched.
    """
    return records.select(*POSITION, "kafka_ts", "value").dropDuplicates(POSITION)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Read log records from Kafka as a stream with the table's column names.

    The Kafka connector must be on the classpath of the cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of log-record Parquet files as a stream (file replay)."""
    reader = spark.readStream.schema(SCHEMAS["log_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
