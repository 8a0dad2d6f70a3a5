"""The isolation forest: planted outliers rank first, seeds are repeatable, paths are right."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gatewatch.config import MODEL_FEATURES, ScreenPolicy
from gatewatch.operators import forest as IF


def _rows(spark, seed=7):
    rng = np.random.default_rng(seed)
    normal = rng.normal(0, 1, size=(1500, 6))
    planted = rng.normal(9, 0.5, size=(5, 6))
    data = pd.DataFrame(np.vstack([normal, planted]), columns=list(MODEL_FEATURES))
    data["ip"] = [f"n{i}" for i in range(1500)] + [f"attacker{i}" for i in range(5)]
    data["written_ms"] = 0
    data["window_label"] = pd.Timestamp("2026-03-01 22:00:00")
    data["is_training"] = [True] * 1500 + [False] * 5
    return spark.createDataFrame(data).withColumn("window_label", F.col("window_label").cast("timestamp_ntz"))


POLICY = ScreenPolicy(trees=30)


def _scores(rows, partitions):
    rows = rows.repartition(partitions)
    forest = IF.fit_forest(rows.where("is_training"), POLICY)
    candidates = rows.where(F.col("ip").startswith("attacker") | (F.col("ip").isin("n1", "n2", "n3", "n4", "n5")))
    return {r.ip: r.score for r in IF.isolation_scores(candidates, forest).collect()}


def test_planted_outliers_rank_first(spark):
    scores = _scores(_rows(spark), 4)
    ranked = sorted(scores, key=scores.get)
    assert set(ranked[:5]) == {f"attacker{i}" for i in range(5)}


def test_same_seed_same_scores_under_any_partitioning(spark):
    rows = _rows(spark)
    assert _scores(rows, 1) == _scores(rows, 7)


def test_hand_built_tree_path_lengths():
    tree = pd.DataFrame({
        "node": [0, 1, 2], "feature": [0, -1, -1], "threshold": [0.5, 0.0, 0.0],
        "left_child": [1, -1, -1], "right_child": [2, -1, -1], "size": [4, 1, 3], "depth": [0, 1, 1],
    })
    x = np.array([[0.0] + [0] * 5, [1.0] + [0] * 5])
    got = IF.path_lengths(x, tree)
    assert got[0] == 1.0
    assert got[1] == 1.0 + IF.average_path(3)
    assert IF.average_path(2) == 1.0 and IF.average_path(1) == 0.0
