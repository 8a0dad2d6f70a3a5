"""Plain log files of servers that do not feed the message bus.

A file is known by its id and may be copied many times while it grows. Its longest copy stands for it. Lines
are known by the file and the number of bytes before them, which stay the same in every later copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatewatch import config
from gatewatch.operators.ingest import EVENT_FIELDS, read_fields

CHUNK_LINES = 100
FIRST_LOG_LINE = r"(?m)^([^|\n]*(?:\|[^|\n]*){8})\n"


def log_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The text files under ``path``, all of one log type, in the layout of collected log files.

    Rotation renames files, so a file is known by its first complete log line, or by its path while it has none.
    Files are read whole and must be smaller than 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    content = F.col("content").cast("string")
    first = F.regexp_extract(content, FIRST_LOG_LINE, 1)
    return files.select(
        F.xxhash64(F.when(first != "", first).otherwise(F.col("path"))).alias("file_id"),
        F.col("modificationTime").alias("copied_at"), F.lit(kind).alias("type"), "path", content.alias("content"),
    )


def longest_copies(files: DataFrame) -> DataFrame:
    """One row per file: its longest copy in bytes, or the latest of equally long ones.

    Only the sizes are compared across the cluster; the text of other copies is never moved.
    """
    sized = files.withColumn("size", F.coalesce(F.octet_length("content"), F.lit(0)))
    best = sized.groupBy("file_id").agg(F.max(F.struct("size", "copied_at")).alias("best")).select("file_id", "best.*")
    return sized.join(best, ["file_id", "size", "copied_at"], "left_semi").dropDuplicates(["file_id"])


def file_lines(files: DataFrame) -> DataFrame:
    """Every finished line of each file with its ``position``, the number of bytes before it.

    A file is cut into chunks of lines first. Their sizes add up to the place of each chunk, and the chunks
    are then spread, so that the lines of one very large file are read by many tasks.
    """
    parts = F.split(F.col("content"), "\n", -1)  # the last part is not finished by a line feed
    lines = longest_copies(files).select("file_id", F.col("type"), F.slice(parts, 1, F.size(parts) - 1).alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(CHUNK_LINES))
    cut = F.transform(starts, lambda start: F.slice("lines", start + 1, F.lit(CHUNK_LINES)))
    chunks = lines.where(F.size("lines") > 0).select("file_id", "type", F.posexplode(cut).alias("chunk", "lines"))

    def size(part):
        return F.aggregate(part, F.lit(0).cast("long"), lambda total, line: total + F.octet_length(line) + 1)

    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    placed = chunks.withColumn("start", F.coalesce(F.sum(size(F.col("lines"))).over(before), F.lit(0)))
    numbered = F.transform("lines", lambda line, i: F.struct(
        (F.col("start") + size(F.slice("lines", F.lit(1), i))).alias("position"), line.alias("message")))
    return placed.repartition("file_id", "chunk").select("file_id", "type", F.inline(numbered))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Read the fields of each line; ``reason`` names the first check that it fails, and is null for an accepted line."""
    known = lines.withColumn("topic", F.when(F.col("type").isin(*config.TOPICS), F.col("type")))
    read, fault = read_fields(known.withColumn("shipped_at", F.lit(None).cast("timestamp")))
    reason = F.when(F.col("topic").isNull(), "unknown_type").otherwise(fault)
    return read.select("file_id", "position", "topic", *EVENT_FIELDS, "message", reason.alias("reason"))


def as_bus_records(classified: DataFrame) -> DataFrame:
    """Classified lines with a position like that of bus records: the file as topic and the byte position as offset."""
    return classified.select(
        F.concat(F.lit("file:"), F.col("file_id").cast("string")).alias("kafka_topic"), F.lit(0).alias("kafka_partition"),
        F.col("position").alias("kafka_offset"), F.lit(None).cast("timestamp").alias("kafka_ts"),
        "topic", *EVENT_FIELDS, "message", F.col("message").alias("value"), "reason",
    )
