"""Stored 5-minute feature rows, partitioned by ``hour`` and ``minute`` labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.sources.tables import SCHEMAS

# Schema of the feature table as written by the feature job; ``hour`` and
# ``minute`` are partition columns and must stay strings ("05", not 5).
FEATURE_TABLE_SCHEMA = (
    "window_start timestamp_ntz, ip string, allowlisted boolean, requests bigint, qps double, "
    "udid_count bigint, uid_count bigint, device_count bigint, api_count bigint, "
    "sensitive_count bigint, unknown_udid_count bigint, sensitive_ratio double, "
    "udids_per_uid double, uids_per_udid double, requests_per_api double, "
    "iphone_count bigint, android_count bigint, web_count bigint, h5_count bigint, "
    "hour string, minute string"
)


def label_time(hour: Column, minute: Column) -> Column:
    """The wall-clock time named by ``hour`` (yyyyMMddHH) and ``minute`` (mm) labels."""
    text = F.concat(hour, minute)
    ok = text.rlike(r"^\d{12}$")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)))


def _parse_local(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def feature_scan(features: DataFrame, start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """Distinct stored feature rows whose label lies in ``[start, end)``.

    ``window_label`` is the time named by the partition labels, used as the
    writer chose it. The string bounds on ``hour`` let a partitioned table
    prune whole partitions before any file is opened.
    """
    lo, hi = _parse_local(start), _parse_local(end)
    hour_lo = lo.strftime("%Y%m%d%H")
    hour_hi = hi.strftime("%Y%m%d%H")
    label = label_time(F.col("hour"), F.col("minute"))
    cols = [c.split()[0] for c in SCHEMAS["ip_features_5m"].split(", ")]
    return (
        features.where((F.col("hour") >= hour_lo) & (F.col("hour") <= hour_hi))
        .select(label.alias("window_label"), *cols)
        .where((F.col("window_label") >= ntz_literal(lo)) & (F.col("window_label") < ntz_literal(hi)))
        .distinct()
    )


def read_feature_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table written by the feature job, keeping string labels."""
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path)
