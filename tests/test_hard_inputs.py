"""Inputs that ordinary data lacks: unusable rules, empty results, reruns, clock changes and near-mean rows."""

import os

import pandas as pd
from pyspark.sql import functions as F

from gatewatch import config
from gatewatch.config import MODEL_FEATURES, ScreenPolicy
from gatewatch.functions.columns import clock_digits, floor_window
from gatewatch.functions.params import decode_media_query
from gatewatch.operators import anomaly, forest, rules


def test_rules_that_are_not_row_filters_are_flagged(spark):
    predicates = {
        "requests > 3": True, "ip = 'select'": True, "max(requests) > 3": False, "sum(requests) OVER () > 3": False,
        "requests > (SELECT 1)": False, "requests": False, "missing > 1": False, "explode(array(true))": False,
    }
    rows = [(config.GATEWAY, "block", None, 1, p) for p in predicates] + [(config.LOGIN, "alert", None, 1, "requests > 3")]
    table = spark.createDataFrame(rows, "topic string, action string, window_seconds int, priority int, predicate string")
    got = {(r.topic, r.predicate): r.valid for r in rules.validate_rules(table).collect()}
    assert got == {(config.GATEWAY, p): v for p, v in predicates.items()} | {(config.LOGIN, "requests > 3"): False}
    assert [r.predicate for r in rules.select_rules(table, config.GATEWAY, "block", 30)] == ["ip = 'select'", "requests > 3"]


def test_windows_follow_the_wall_clock_when_the_session_zone_changes_its_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ts = F.lit("2026-03-08 02:31:10.25").cast("timestamp_ntz")
        row = spark.range(1).select(floor_window(ts, 300).cast("string").alias("w"), clock_digits(ts, 12).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.w, row.d) == ("2026-03-08 02:30:00", "202603080231")


def test_nested_media_parameters_keep_their_order(spark):
    raw = 'parameters={"z":{"ref":"feed","pos":6},"a":null,"n":1.50,"t":"x"}'
    got = spark.createDataFrame([(raw,)], "q string").select(decode_media_query(F.col("q")).alias("m")).first().m
    assert got["z"] == '{"ref":"feed","pos":6}' and got["a"] is None and got["t"] == "x"


def test_rows_next_to_the_mean_are_normal(spark):
    distances = [1e-16, 1e-200] + [0.5 + i / 1000 for i in range(400)] + [50.0 + i for i in range(30)]
    rows = [(1, f"ip{i}", 6, d) for i, d in enumerate(distances)]
    scored = spark.createDataFrame(rows, "window_label int, ip string, kept_features int, distance double")
    tier = {r.ip: r.tier for r in anomaly.chebyshev_tiers(scored).collect()}
    assert tier["ip0"] == tier["ip1"] == "normal" and tier[f"ip{len(rows) - 1}"] == "outlier"
    # Stepwise search for the least step that enough distances exceed, as the definition has it.
    over = lambda j: sum(d > (6 / (0.005 * j)) ** 0.5 for d in distances)
    first = next(j for j in range(1, 10**6) if over(j) >= max(int(0.01 * len(rows)), 20))
    assert sum(t == "outlier" for t in tier.values()) == over(first)


def test_every_training_row_can_reach_a_tree(spark):
    n, policy = 40_000, ScreenPolicy(trees=100)
    data = pd.DataFrame({f: 0.0 for f in MODEL_FEATURES} | {"ip": [str(i) for i in range(n)], "written_ms": 0, "window_label": 1})
    drawn = forest.tree_samples(spark.createDataFrame(data), policy)
    counts = drawn.groupBy("tree").count().collect()
    assert len(counts) == policy.trees and {r["count"] for r in counts} == {policy.sample_size}
    # All samples together are drawn from the whole window: about n (1 - exp(-25,600 / n)) different rows.
    assert abs(drawn.select("ip").distinct().count() - 18_900) < 600
