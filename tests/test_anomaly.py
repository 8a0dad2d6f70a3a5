"""The statistical screen against a plain NumPy restatement, window by window."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import DATA_DIR
from gatewatch.config import MODEL_FEATURES, ScreenPolicy
from gatewatch.operators import anomaly as M
from gatewatch.plans import anomaly as A

TABLES = os.path.join(DATA_DIR, "sf0.01")


def numpy_screen(rows: pd.DataFrame, policy=ScreenPolicy()):
    """Per window: kept flags, distances and tiers by the literal stepwise search."""
    out = {}
    for label, grp in rows.groupby("window_label"):
        x = grp[list(MODEL_FEATURES)].to_numpy(float)
        n = len(x)
        kept = []
        for j in range(6):
            var = np.var(x[:, j], ddof=1) if n > 1 else float("nan")
            if not np.isfinite(var) or var <= 0:
                continue
            if kept:
                design = np.column_stack([np.ones(n), x[:, kept]])
                coef, *_ = np.linalg.lstsq(design, x[:, j], rcond=None)
                resid = np.var(x[:, j] - design @ coef, ddof=1)
            else:
                resid = var
            if resid >= policy.residual_tolerance * var:
                kept.append(j)
        big_n = len(kept)
        if big_n >= 2:
            xc = x[:, kept] - x[:, kept].mean(axis=0)
            prec = np.linalg.inv(np.cov(x[:, kept], rowvar=False, ddof=1))
            dist = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", xc, prec, xc), 0))
        else:
            dist = np.full(n, np.nan)
        k1 = max(math.floor(policy.outlier_fraction * n), policy.outlier_minimum)
        k2 = max(math.floor(policy.uncertain_fraction * n), policy.uncertain_minimum)
        tiers = np.array(["normal"] * n, dtype=object)
        if big_n < 2 or np.sum(dist > 0) < k2:
            tiers[:] = "insufficient"
        else:
            def count(j):
                return np.sum(dist > math.sqrt(big_n / (policy.p_step * j)))
            j1 = 1
            while count(j1) < k1:
                j1 += 1
            j2 = j1 + 1
            while count(j2) < k2:
                j2 += 1
            t1 = math.sqrt(big_n / (policy.p_step * j1))
            t2 = math.sqrt(big_n / (policy.p_step * j2))
            tiers[dist > t2] = "uncertain"
            tiers[dist > t1] = "outlier"
        for key, d, t in zip(zip(grp["ip"], grp["written_ms"]), dist, tiers):
            out[(label, *key)] = (big_n, d, t)
    return out


@pytest.fixture(scope="module")
def screen_frames(spark):
    screen = A.stored_screen(spark, TABLES)
    rows = screen.rows.toPandas()
    tiers = screen.tiers.select("window_label", "ip", "written_ms", "kept_features", "distance", "tier").toPandas()
    return rows, tiers


def test_distances_and_tiers_match_numpy(screen_frames):
    rows, tiers = screen_frames
    want = numpy_screen(rows)
    assert len(tiers) == len(want)
    for r in tiers.itertuples():
        big_n, d, t = want[(r.window_label, r.ip, r.written_ms)]
        assert r.kept_features == big_n
        if np.isnan(d):
            assert r.distance is None or np.isnan(r.distance)
        else:
            assert r.distance == pytest.approx(d, rel=1e-6, abs=1e-9)
        assert r.tier == t


def test_tiers_partition_each_window(screen_frames):
    _, tiers = screen_frames
    assert set(tiers["tier"]) <= {"outlier", "uncertain", "normal", "insufficient"}
    insufficient = tiers.groupby("window_label")["tier"].agg(lambda s: (s == "insufficient").all() or not (s == "insufficient").any())
    assert insufficient.all()


def test_constant_and_duplicate_features_are_pruned(spark):
    rng = np.random.default_rng(3)
    n = 80
    base = rng.normal(10, 2, size=(n, 3))
    rows = pd.DataFrame({
        "window_label": pd.Timestamp("2026-03-01 22:00:00"),
        "ip": [f"10.0.0.{i}" for i in range(n)], "written_ms": 0,
        "qps": base[:, 0], "sensitive_count": 5.0, "unknown_udid_count": base[:, 1],
        "sensitive_ratio": base[:, 0] * 2 + 1, "uids_per_udid": base[:, 2], "requests_per_api": base[:, 1] - base[:, 2],
    })
    df = spark.createDataFrame(rows).withColumn("window_label", __import__("pyspark.sql.functions", fromlist=["col"]).col("window_label").cast("timestamp_ntz"))
    kept = {r.feature: r.kept for r in M.prune_features(M.window_factors(M.window_moments(df))).collect()}
    assert kept == {"qps": True, "sensitive_count": False, "unknown_udid_count": True, "sensitive_ratio": False,
                    "uids_per_udid": True, "requests_per_api": False}


def _window(spark, n, seed=1):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(seed)
    data = pd.DataFrame(rng.normal(5, 1, size=(n, 6)), columns=list(MODEL_FEATURES))
    data["window_label"] = pd.Timestamp("2026-03-01 22:00:00")
    data["ip"] = [f"10.1.{i // 250}.{i % 250}" for i in range(n)]
    data["written_ms"] = 0
    return spark.createDataFrame(data).withColumn("window_label", F.col("window_label").cast("timestamp_ntz"))


def test_fewer_than_fifty_rows_is_insufficient(spark):
    df = _window(spark, 49)
    tiers = M.chebyshev_tiers(M.mahalanobis_distance(df, M.window_moments(df), M.window_factors(M.window_moments(df))))
    assert {r.tier for r in tiers.collect()} == {"insufficient"}


def test_identical_rows_are_insufficient(spark):
    from pyspark.sql import functions as F

    df = _window(spark, 60).select("window_label", "ip", "written_ms", *[F.lit(1.0).alias(f) for f in MODEL_FEATURES])
    tiers = M.chebyshev_tiers(M.mahalanobis_distance(df, M.window_moments(df), M.window_factors(M.window_moments(df))))
    assert {r.tier for r in tiers.collect()} == {"insufficient"}


@pytest.mark.parametrize("m, picks", [(33, 1), (34, 2), (2000, 30)])
def test_pick_count(spark, m, picks):
    from pyspark.sql import functions as F

    df = spark.range(m).select(
        F.lit("2026-03-01 22:00:00").cast("timestamp_ntz").alias("window_label"),
        F.concat(F.lit("ip"), F.col("id").cast("string")).alias("ip"),
        F.lit(0).cast("long").alias("written_ms"),
        (F.col("id") * 1.0).alias("score"),
    )
    got = M.top_anomalies(df).collect()
    assert len(got) == picks
    assert sorted(r.score for r in got) == [float(i) for i in range(picks)]
