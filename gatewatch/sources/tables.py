"""Explicit schemas and readers for the input tables.

Reading with a declared schema keeps jobs independent of file footers and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "log_records": (
        "kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    ),
    "ip_features_5m": (
        "written_ms bigint, ip string, allowlisted boolean, requests bigint, qps double, "
        "udid_count bigint, uid_count bigint, device_count bigint, api_count bigint, "
        "sensitive_count bigint, unknown_udid_count bigint, sensitive_ratio double, "
        "udids_per_uid double, uids_per_udid double, requests_per_api double, "
        "iphone_count bigint, android_count bigint, web_count bigint, h5_count bigint, "
        "hour string, minute string"
    ),
    "device_pool": "day date, udid string",
    "batch_progress": (
        "job string, run_id string, batch_id bigint, batch_seconds int, batch_time timestamp, "
        "oldest_event_time timestamp, completed_time timestamp, num_input_rows bigint, "
        "processing_ms bigint, total_delay_ms bigint"
    ),
    "api_catalog": "api string, kind string",
    "allowlist": "entry string, kind string",
    "detection_rules": "topic string, action string, window_seconds int, priority int, predicate string",
    "callback_targets": "kind string, endpoint string, discovered boolean",
    "feature_lines": "hour string, minute string, line string",
    "login_history": "login_id bigint, login_time timestamp, uid string, udid string, ip string, status string",
    "log_files": "file_id bigint, copied_at timestamp, type string, path string, content string",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def table_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A value that changes when a file of the named tables is added, removed or rewritten.

    Only Spark lists the files and no content is read, so this works on any storage.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [os.path.join(base_dir, f"{name}.parquet") for name in names]
    )
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.count("*").alias("files"), F.sum(mark).alias("marks")).first()
    return f"{row.files}.{row.marks}"


@dataclass
class Tables:
    """The input tables of one data set, read lazily from ``base_dir``."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
