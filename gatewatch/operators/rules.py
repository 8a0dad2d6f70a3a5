"""Ordered detection rules as Spark SQL predicates over profile columns.

A rule is a boolean SQL expression whose column names ignore case, such as
``requests > 30 AND sensitive_pct > 90``. Rules are policy: a handful of
rows that become expressions in the plan, so they are read on the driver
when a plan is built. Profile rows never leave the executors; the rule
texts are compiled into one ``coalesce(when(...), ...)`` column that Spark
evaluates with code generation, first true rule winning.

A rule never stops a job. What it cannot compute for a row, such as a
division by zero or a text read as a number, is null, and null counts as
false. Whole numbers that overflow wrap around. Rules that fail on made-up
rows as well are not applied at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch import config

PROFILE_SCHEMAS = {
    config.GATEWAY: (
        "window_start timestamp_ntz, ip string, requests bigint, api_count bigint, sensitive_count bigint, "
        "login_count bigint, uid_count bigint, udid_count bigint, unknown_udid_count bigint, "
        "device_count bigint, sensitive_pct double, unknown_udid_pct double, traffic_pct double, "
        "allowlisted boolean"
    ),
    config.LOGIN: (
        "window_start timestamp_ntz, ip string, requests bigint, successes bigint, failures bigint, "
        "failure_pct double, allowlisted boolean"
    ),
    config.MEDIA: (
        "window_start timestamp_ntz, ip string, requests bigint, api_count bigint, sensitive_count bigint, "
        "sensitive_pct double, uid_count bigint, udid_count bigint, device_count bigint, "
        "traffic_pct double, allowlisted boolean"
    ),
}

# String literals and quoted names, whose words are not part of the expression.
QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""

HIT_COLUMNS = ("window_seconds", "window_start", "ip", "action", "rule")


@dataclass(frozen=True)
class Rule:
    topic: str
    action: str
    window_seconds: int | None
    priority: int
    predicate: str


# Two made-up values of each profile column type, on which every rule is tried before use.
TRIAL_VALUES = {
    "timestamp_ntz": ("timestamp_ntz'2000-01-01 00:00:00'", "timestamp_ntz'2000-01-01 12:00:30'"),
    "string": ("''", "'192.0.2.1'"),
    "bigint": ("0L", "7L"),
    "double": ("0D", "50D"),
    "boolean": ("false", "true"),
}


@contextmanager
def failures_as_null(spark: SparkSession) -> Iterator[None]:
    """Expressions that are resolved in this context give null where they would otherwise fail on a row.

    Spark fixes this when it resolves an expression, so the data frame has to be built inside.
    """
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def trial_profiles(spark: SparkSession, topic: str) -> DataFrame:
    """Two made-up profile rows of a topic, the first with zeros and empty texts."""
    columns = [c.strip().split() for c in PROFILE_SCHEMAS[topic].split(",")]
    rows = ", ".join("(" + ", ".join(TRIAL_VALUES[kind][i] for _, kind in columns) + ")" for i in (0, 1))
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({', '.join(name for name, _ in columns)})")


def predicate_is_valid(spark: SparkSession, topic: str, predicate: str) -> bool:
    """True when ``predicate`` is a boolean expression over one row of the topic's profile columns that can be computed."""
    if topic not in PROFILE_SCHEMAS or predicate is None:
        return False
    if re.search(r"\bselect\b", re.sub(QUOTED, "", predicate), re.IGNORECASE):
        return False
    trial = trial_profiles(spark, topic)
    try:
        with failures_as_null(spark):
            field = trial.select(F.expr(predicate).alias("p")).schema["p"]
            tried = trial.where(F.expr(predicate))  # a filter takes no aggregate, window or generator
        if isinstance(field.dataType, (T.BooleanType, T.NullType)):
            tried.collect()
            return True
    except Exception:
        pass
    return False


def rule_is_valid(spark: SparkSession, rule: Rule) -> bool:
    """Topic, action, window length and predicate checks of one rule row."""
    if rule.topic not in config.TOPICS:
        return False
    if rule.action not in ("block", "alert") or (rule.action == "alert" and rule.topic != config.GATEWAY):
        return False
    if rule.window_seconds is not None and rule.window_seconds <= 0:
        return False
    return predicate_is_valid(spark, rule.topic, rule.predicate)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Every rule row, repeats included, with a ``valid`` flag.

    Each different predicate is tried once; they pass through the driver one after another.
    """
    spark = rules.sparkSession
    tried = [
        (r.topic, r.predicate, predicate_is_valid(spark, r.topic, r.predicate))
        for r in rules.select("topic", "predicate").distinct().toLocalIterator()
    ]
    verdicts = spark.createDataFrame(tried, "_topic string, _predicate string, _applies boolean")
    same = F.col("topic").eqNullSafe(F.col("_topic")) & F.col("predicate").eqNullSafe(F.col("_predicate"))
    action = (F.col("action") == "block") | ((F.col("action") == "alert") & (F.col("topic") == config.GATEWAY))
    length = F.col("window_seconds").isNull() | (F.col("window_seconds") > 0)
    valid = F.coalesce(F.col("topic").isin(*config.TOPICS) & action & length & F.col("_applies"), F.lit(False))
    return rules.join(verdicts, same, "left").select(
        "topic", "action", "window_seconds", "priority", "predicate", valid.alias("valid")
    )


def select_rules(rules: DataFrame, topic: str, action: str, window_seconds: int) -> list[Rule]:
    """Valid rules for a topic, action and window length, in trial order."""
    spark = rules.sparkSession
    chosen = rules.where(
        (F.col("topic") == topic)
        & (F.col("action") == action)
        & (F.col("window_seconds").isNull() | (F.col("window_seconds") == window_seconds))
    ).orderBy("priority", "predicate")
    out = []
    for r in chosen.collect():
        rule = Rule(r.topic, r.action, r.window_seconds, r.priority, r.predicate)
        if rule_is_valid(spark, rule):
            out.append(rule)
    return out


def first_match(rules: list[Rule]) -> Column:
    """The text of the first rule whose predicate is true; null if none is."""
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.expr(r.predicate), F.lit(r.predicate)) for r in rules])


def apply_rules(profiles: DataFrame, rules: list[Rule], window_seconds: int, action: str,
                skip_allowlisted: bool = True) -> DataFrame:
    """Hits of ordered rules over profiles: one row per matched (window_start, ip)."""
    return matched_profiles(profiles, rules, skip_allowlisted).select(
        F.lit(window_seconds).cast("int").alias("window_seconds"), "window_start", "ip",
        F.lit(action).alias("action"), "rule",
    )


def matched_profiles(profiles: DataFrame, rules: list[Rule], skip_allowlisted: bool = True) -> DataFrame:
    """Profiles that some rule matches, with the ``rule`` column added."""
    matched = profiles.where(~F.col("allowlisted")) if skip_allowlisted else profiles
    with failures_as_null(profiles.sparkSession):
        judged = matched.withColumn("rule", first_match(rules))
    return judged.where(F.col("rule").isNotNull())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
