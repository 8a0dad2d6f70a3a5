"""Readers for log records, stored features and lookup tables."""

from gatewatch.sources.tables import SCHEMAS, Tables, read_table
from gatewatch.sources.logs import log_source, log_stream
from gatewatch.sources.features import FEATURE_TABLE_SCHEMA, feature_scan, read_feature_partitions

__all__ = [
    "FEATURE_TABLE_SCHEMA",
    "SCHEMAS",
    "Tables",
    "feature_scan",
    "log_source",
    "log_stream",
    "read_feature_partitions",
    "read_table",
]
