"""Reading corpus tables and extending their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_fields(schema: StructType, more: str) -> StructType:
    """The schema with further fields, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
