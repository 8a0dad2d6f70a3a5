"""Feature history stored as tab-separated text, one line per IP and window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.columns import strip_ws
from gatewatch.sources.tables import SCHEMAS

FIELDS = [tuple(c.split()) for c in SCHEMAS["ip_features_5m"].split(", ")][:-2]
DECIMAL = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)$"


def _typed(text: Column, kind: str) -> Column:
    """The field's value, or null if it is not written as its type demands."""
    if kind == "bigint":
        return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))
    if kind == "double":
        return F.when(text.rlike(DECIMAL), text.try_cast("double"))
    if kind == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    return F.when(text != "", text)


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its typed fields; ``reason`` names what makes a line unusable, else it is null.

    The reason is ``field_count`` or ``bad_`` and the name of the first field that does not fit its type.
    """
    fields = F.transform(F.split(F.coalesce("line", F.lit("")), "\t", -1), strip_ws)
    split = lines.withColumn("fields", fields)
    values = [_typed(F.get("fields", F.lit(i)), kind).alias(name) for i, (name, kind) in enumerate(FIELDS)]
    typed = split.select("hour", "minute", "line", F.size("fields").alias("n_fields"), *values)
    reason = F.when(F.col("n_fields") != len(FIELDS), F.lit("field_count"))
    for name, _ in FIELDS:
        reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return typed.withColumn("reason", reason).drop("n_fields")


def feature_history(parsed: DataFrame) -> DataFrame:
    """The distinct feature rows of all usable lines."""
    return parsed.where("reason is null").select(*[name for name, _ in FIELDS], "hour", "minute").distinct()


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """The other lines, unchanged, with their labels and reason."""
    return parsed.where("reason is not null").select("hour", "minute", "line", "reason")
