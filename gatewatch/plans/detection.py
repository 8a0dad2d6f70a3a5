"""Rule detection: profiles, ordered rules and their hits for one data set.

Each public function takes a SparkSession and the folder holding the input
tables and returns a lazy DataFrame; none of them collects event data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import config
from gatewatch.operators import profiles as P
from gatewatch.operators.rules import apply_rules, matched_profiles, select_rules
from gatewatch.plans.events import EventStore, topic_events
from gatewatch.sources.tables import Tables


def events_of(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    tables = Tables(spark, tables_dir)
    return tables, EventStore.events(tables)


def gateway_profiles(spark: SparkSession, tables_dir: str, seconds: int) -> DataFrame:
    tables, events = events_of(spark, tables_dir)
    return P.gateway_profile(topic_events(events, config.GATEWAY), tables.device_pool, seconds)


def login_profiles(spark: SparkSession, tables_dir: str, seconds: int) -> DataFrame:
    _, events = events_of(spark, tables_dir)
    return P.login_profile(topic_events(events, config.LOGIN), seconds)


def media_profiles(spark: SparkSession, tables_dir: str, seconds: int) -> DataFrame:
    _, events = events_of(spark, tables_dir)
    return P.media_profile(topic_events(events, config.MEDIA), seconds)


_PROFILE_BUILDERS = {
    config.GATEWAY: gateway_profiles,
    config.LOGIN: login_profiles,
    config.MEDIA: media_profiles,
}


def hits(spark: SparkSession, tables_dir: str, topic: str, action: str, seconds: int) -> DataFrame:
    """Rule hits of one topic, action and window length."""
    tables = Tables(spark, tables_dir)
    rules = select_rules(tables.detection_rules, topic, action, seconds)
    profiles = _PROFILE_BUILDERS[topic](spark, tables_dir, seconds)
    return apply_rules(profiles, rules, seconds, action)


def hit_profiles(spark: SparkSession, tables_dir: str, topic: str, action: str, seconds: int) -> DataFrame:
    """Matched profile rows of one topic, action and window length, with ``rule``."""
    tables = Tables(spark, tables_dir)
    rules = select_rules(tables.detection_rules, topic, action, seconds)
    profiles = _PROFILE_BUILDERS[topic](spark, tables_dir, seconds)
    return matched_profiles(profiles, rules)


def gateway_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway IPs to block per 30-second window, with the first matching rule."""
    return hits(spark, tables_dir, config.GATEWAY, "block", config.SLOW_WINDOW_SECONDS)


def gateway_blocks_fast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway IPs to block per 2-second window, for the fast detection job."""
    return hits(spark, tables_dir, config.GATEWAY, "block", config.FAST_WINDOW_SECONDS)


def gateway_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-only findings on gateway profiles per 30-second window."""
    return hits(spark, tables_dir, config.GATEWAY, "alert", config.SLOW_WINDOW_SECONDS)


def login_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks on login volume and failure rate per 30-second window."""
    return hits(spark, tables_dir, config.LOGIN, "block", config.SLOW_WINDOW_SECONDS)


def media_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks on media profiles per 30-second window."""
    return hits(spark, tables_dir, config.MEDIA, "block", config.SLOW_WINDOW_SECONDS)


def allowlist_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowlisted gateway profiles that the block rules would have blocked."""
    tables = Tables(spark, tables_dir)
    rules = select_rules(tables.detection_rules, config.GATEWAY, "block", config.SLOW_WINDOW_SECONDS)
    profiles = gateway_profiles(spark, tables_dir, config.SLOW_WINDOW_SECONDS).where(F.col("allowlisted"))
    return matched_profiles(profiles, rules, skip_allowlisted=False).select("window_start", "ip", "requests", "rule")


def repeat_offenders(spark: SparkSession, tables_dir: str, min_windows: int = 3) -> DataFrame:
    """Gateway IPs blocked in at least ``min_windows`` distinct 30-second windows."""
    blocks = gateway_blocks(spark, tables_dir)
    return (
        blocks.groupBy("ip")
        .agg(
            F.count_distinct("window_start").alias("windows"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.sort_array(F.collect_set("rule")).alias("rules"),
        )
        .where(F.col("windows") >= min_windows)
    )


def profiles_of(events: DataFrame, pool: DataFrame, topic: str, seconds: int) -> DataFrame:
    """Profiles of one log family at one window length, from an event table."""
    ev = topic_events(events, topic)
    if topic == config.GATEWAY:
        return P.gateway_profile(ev, pool, seconds)
    if topic == config.LOGIN:
        return P.login_profile(ev, seconds)
    return P.media_profile(ev, seconds)


def matched_hits(events: DataFrame, pool: DataFrame, rules: DataFrame,
                 window_lengths: tuple[int, ...], alerts: bool = True) -> list[tuple[str, str, int, DataFrame]]:
    """(topic, action, window length, matched profiles) for every rule set the jobs run.

    Each (topic, window length) profile is planned once and shared by its
    block and alert rule sets.
    """
    out = []
    for seconds in window_lengths:
        plans = [(topic, "block") for topic in config.TOPICS]
        if alerts and seconds == config.SLOW_WINDOW_SECONDS:
            plans.append((config.GATEWAY, "alert"))
        profiles: dict[str, DataFrame] = {}
        for topic, action in plans:
            chosen = select_rules(rules, topic, action, seconds)
            if not chosen:
                continue
            if topic not in profiles:
                profiles[topic] = profiles_of(events, pool, topic, seconds)
            out.append((topic, action, seconds, matched_profiles(profiles[topic], chosen)))
    return out
