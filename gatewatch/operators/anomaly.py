"""Statistical screening of per-IP feature rows, one 5-minute window at a time.

All windows are processed in one distributed plan:

* moments: one aggregate row per window (six means, 21 sample covariances);
* pruning and inversion: the 6x6 factorisation runs per window on those
  moment rows (numpy inside ``mapInPandas``; one small row per window);
* distances: a flat quadratic form over each screen row and its window's
  precision matrix, evaluated in the JVM;
* Chebyshev tiers: each row's first qualifying search step ``j`` is a
  closed form, so the threshold search is a per-window histogram of ``j``
  with a running sum, instead of a loop.

Screen rows carry a window column (``label``) and key columns that identify
a row within the window; both are parameters so stored features and
features computed from logs share the code.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatewatch.config import MODEL_FEATURES, ScreenPolicy
from gatewatch.sources.features import label_time

# Functions of this module run inside pandas UDFs; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = MODEL_FEATURES
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
STORED_KEYS = ("window_label", "ip", "written_ms")


def _cov(i: int, j: int) -> str:
    return f"cov_{i}_{j}"


def _prec(i: int, j: int) -> str:
    return f"prec_{min(i, j)}_{max(i, j)}"


def screen_rows(stored: DataFrame) -> DataFrame:
    """Distinct stored rows of non-allowlisted IPs, with their window's traffic share.

    The window is the one named by the ``hour`` and ``minute`` labels. The
    total counts every distinct row of that window, allowlisted ones too.
    """
    rows = stored.distinct().withColumn("window_label", label_time(F.col("hour"), F.col("minute")))
    totals = rows.groupBy("window_label").agg(F.sum("requests").alias("_total"))
    return (
        rows.where(~F.col("allowlisted"))
        .join(totals, "window_label")
        .withColumn("traffic_share", F.col("requests") / F.col("_total"))
        .drop("_total")
    )


def rebucket_features(screen: DataFrame, bucket_seconds: int = 900, label: str = "window_label") -> DataFrame:
    """Sum every feature per IP over coarser half-open buckets anchored at the earliest window.

    The anchor is one aggregate value, read once and used as a literal; a
    bucket is then a column expression, and the sums one ``groupBy``.
    """
    cols = ["requests", "qps", "sensitive_count", "unknown_udid_count", "sensitive_ratio", "uids_per_udid", "requests_per_api"]
    anchor = screen.agg(F.min(F.unix_timestamp(F.col(label))).alias("m")).first().m
    if anchor is None:
        anchor = 0
    offset = F.unix_timestamp(F.col(label)) - F.lit(anchor)
    bucket = F.timestamp_add("SECOND", F.lit(anchor) + F.floor(offset / bucket_seconds) * bucket_seconds,
                             F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return screen.withColumn("bucket_start", bucket).groupBy("bucket_start", "ip").agg(
        F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in cols]
    )


def window_moments(screen: DataFrame, label: str = "window_label") -> DataFrame:
    """One row per window: ``n``, six means and 21 sample covariances.

    Partial aggregation combines these per task, so the shuffle carries one
    row per window and task whatever the window's size.
    """
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(f).alias(f"mean_{i}") for i, f in enumerate(FEATURES)]
    aggs += [F.covar_samp(FEATURES[i], FEATURES[j]).alias(_cov(i, j)) for i, j in PAIRS]
    return screen.groupBy(label).agg(*aggs)


def feature_moments(moments: DataFrame, label: str = "window_label") -> DataFrame:
    """21 rows per window: each ordered feature pair with its means and covariance."""
    entries = [
        F.struct(
            F.lit(FEATURES[i]).alias("feature_a"), F.lit(FEATURES[j]).alias("feature_b"),
            F.col(f"mean_{i}").alias("mean_a"), F.col(f"mean_{j}").alias("mean_b"),
            F.col(_cov(i, j)).alias("covariance"),
        )
        for i, j in PAIRS
    ]
    return moments.select(label, "n", F.inline(F.array(*entries))).select(
        label, "feature_a", "feature_b", "n", "mean_a", "mean_b", "covariance"
    )


def _factor_schema(label: str) -> str:
    kept = ", ".join(f"kept_{i} boolean" for i in range(len(FEATURES)))
    prec = ", ".join(f"{_prec(i, j)} double" for i, j in PAIRS)
    return f"{label} timestamp_ntz, kept_features int, {kept}, {prec}"


def _factor_window(cov: np.ndarray, tolerance: float) -> tuple[list[bool], np.ndarray]:
    """Sequential pruning and the precision matrix of the kept features.

    A feature is kept when its variance is positive and its residual
    variance after regression on the features kept before it (the Schur
    complement, i.e. the squared Cholesky pivot) is at least ``tolerance``
    times its variance.
    """
    k = len(cov)
    kept: list[int] = []
    for j in range(k):
        var = cov[j, j]
        if not np.isfinite(var) or var <= 0:
            continue
        if kept:
            s_kk = cov[np.ix_(kept, kept)]
            s_kj = cov[kept, j]
            try:
                resid = var - s_kj @ np.linalg.solve(s_kk, s_kj)
            except np.linalg.LinAlgError:
                continue
        else:
            resid = var
        if resid >= tolerance * var:
            kept.append(j)
    prec = np.zeros((k, k))
    if len(kept) >= 2:
        prec[np.ix_(kept, kept)] = np.linalg.inv(cov[np.ix_(kept, kept)])
    return [j in kept for j in range(k)], prec


def window_factors(moments: DataFrame, policy: ScreenPolicy = ScreenPolicy(), label: str = "window_label") -> DataFrame:
    """Per window: which features are kept, how many, and the precision matrix.

    Runs per moment row (one per window), never per screen row.
    """
    k = len(FEATURES)
    tol = policy.residual_tolerance

    def factor(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                cov = np.full((k, k), np.nan)
                for i, j in PAIRS:
                    v = row[_cov(i, j)]
                    v = np.nan if v is None or pd.isna(v) else float(v)
                    cov[i, j] = cov[j, i] = v
                kept, prec = _factor_window(cov, tol)
                rec = {label: row[label], "kept_features": int(sum(kept))}
                rec.update({f"kept_{i}": bool(kept[i]) for i in range(k)})
                rec.update({_prec(i, j): float(prec[i, j]) for i, j in PAIRS})
                out.append(rec)
            yield pd.DataFrame(out, columns=[label, "kept_features"] + [f"kept_{i}" for i in range(k)]
                               + [_prec(i, j) for i, j in PAIRS])

    return moments.select(label, *[_cov(i, j) for i, j in PAIRS]).mapInPandas(factor, _factor_schema(label))


def prune_features(factors: DataFrame, label: str = "window_label") -> DataFrame:
    """Six rows per window: each feature, its position and whether it is kept."""
    entries = [
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"kept_{i}").alias("kept"))
        for i, f in enumerate(FEATURES)
    ]
    return factors.select(label, F.inline(F.array(*entries)))


def _quadratic_form(centered: list[Column]) -> Column:
    terms = []
    for i, j in PAIRS:
        coef = F.col(_prec(i, j)) * (1.0 if i == j else 2.0)
        terms.append(coef * centered[i] * centered[j])
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def mahalanobis_distance(screen: DataFrame, moments: DataFrame, factors: DataFrame,
                         label: str = "window_label") -> DataFrame:
    """Add ``kept_features`` and ``distance`` to every screen row.

    The per-window means and precision matrix are one row per window and
    are joined to the rows by window (broadcast by adaptive execution from
    their measured size). Dropped features have zero precision entries.
    """
    per_window = moments.select(label, *[f"mean_{i}" for i in range(len(FEATURES))]).join(factors, label)
    joined = screen.join(per_window, label)
    centered = [F.col(f) - F.col(f"mean_{i}") for i, f in enumerate(FEATURES)]
    d2 = _quadratic_form(centered)
    distance = F.when(F.col("kept_features") >= 2, F.sqrt(F.greatest(d2, F.lit(0.0))))
    drop = [f"mean_{i}" for i in range(len(FEATURES))] + [f"kept_{i}" for i in range(len(FEATURES))] + [
        _prec(i, j) for i, j in PAIRS
    ]
    return joined.withColumn("distance", distance).drop(*drop)


FARTHEST = 1e15


def chebyshev_tiers(scored: DataFrame, policy: ScreenPolicy = ScreenPolicy(), label: str = "window_label") -> DataFrame:
    """Add ``tier``: outlier, uncertain, normal, or insufficient for the whole window.

    A row with ``distance > 0`` first exceeds the threshold
    ``sqrt(N / (p_step * j))`` at ``j_row = floor(N / (p_step * d^2)) + 1``,
    so ``c(j)`` is the number of rows with ``j_row <= j``. The least ``j``
    reaching a target count is then read off a histogram of ``j_row`` per window:
    first its coarse bin, from a running sum over a few thousand bins, then the
    value inside that bin.
    """
    step = policy.p_step
    d = F.col("distance")
    # Rows next to the mean are past any threshold of interest, however far their quotient would go.
    quotient = F.coalesce(F.try_divide(F.col("kept_features") / F.lit(step), d * d), F.lit(FARTHEST))
    j_row = F.when(d > 0, F.floor(F.least(quotient, F.lit(FARTHEST))) + 1)
    rows = scored.withColumn("_j", j_row)

    stats = rows.groupBy(label).agg(
        F.count("*").alias("_n"),
        F.count_if(d > 0).alias("_pos"),
        F.min("kept_features").alias("_kept"),
    )
    stats = stats.withColumn(
        "_k1", F.greatest(F.floor(F.col("_n") * policy.outlier_fraction), F.lit(policy.outlier_minimum))
    ).withColumn("_k2", F.greatest(F.floor(F.col("_n") * policy.uncertain_fraction), F.lit(policy.uncertain_minimum)))

    hist = rows.where(F.col("_j").isNotNull()).groupBy(label, "_j").agg(F.count("*").alias("_c"))
    hist = hist.withColumn("_bin", F.floor(F.log2("_j") * 64))
    earlier = Window.partitionBy(label).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = hist.groupBy(label, "_bin").agg(F.sum("_c").alias("_b"))
    bins = bins.withColumn("_before", F.coalesce(F.sum("_b").over(earlier), F.lit(0))).join(stats.select(label, "_k1", "_k2"), label)
    reached = [(F.col("_before") < F.col(k)) & (F.col("_before") + F.col("_b") >= F.col(k)) for k in ("_k1", "_k2")]
    within = Window.partitionBy(label, "_bin").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.join(bins.where(reached[0] | reached[1]).drop("_b"), [label, "_bin"])
    cum = cum.withColumn("_cum", F.col("_before") + F.sum("_c").over(within))
    steps = cum.groupBy(label).agg(
        F.min(F.when(F.col("_cum") >= F.col("_k1"), F.col("_j"))).alias("_j1"),
        F.min(F.when(F.col("_cum") >= F.col("_k2"), F.col("_j"))).alias("_jstar"),
    )
    bounds = stats.join(steps, label, "left").withColumn(
        "_j2", F.greatest(F.col("_j1") + 1, F.col("_jstar"))
    ).withColumn(
        "_insufficient", F.coalesce(F.col("_kept"), F.lit(0)) < 2
    ).withColumn(
        "_insufficient", F.col("_insufficient") | (F.col("_pos") < F.col("_k2")) | F.col("_j1").isNull()
    )
    tier = (
        F.when(F.col("_insufficient"), "insufficient")
        .when(F.col("_j") <= F.col("_j1"), "outlier")
        .when(F.col("_j") <= F.col("_j2"), "uncertain")
        .otherwise("normal")
    )
    return rows.join(bounds.select(label, "_insufficient", "_j1", "_j2"), label).withColumn("tier", tier).drop(
        "_j", "_insufficient", "_j1", "_j2"
    )


def anomaly_candidates(tiers: DataFrame, moments: DataFrame, label: str = "window_label") -> DataFrame:
    """Add ``is_candidate`` and ``is_training``.

    Candidates are outlier or uncertain rows with any feature above its
    window mean. The training set is the normal rows plus outlier
    candidates when the window has an uncertain candidate, else the normal
    rows alone. Insufficient windows have neither.
    """
    means = moments.select(label, *[F.col(f"mean_{i}").alias(f"_m{i}") for i in range(len(FEATURES))])
    joined = tiers.join(means, label)
    above = F.lit(False)
    for i, f in enumerate(FEATURES):
        above = above | F.coalesce(F.col(f) > F.col(f"_m{i}"), F.lit(False))
    flagged = joined.withColumn("is_candidate", F.col("tier").isin("outlier", "uncertain") & above)
    has_uncertain = flagged.groupBy(label).agg(
        F.bool_or((F.col("tier") == "uncertain") & F.col("is_candidate")).alias("_has_unc")
    )
    training = (F.col("tier") == "normal") | (
        F.col("_has_unc") & (F.col("tier") == "outlier") & F.col("is_candidate")
    )
    return (
        flagged.join(has_uncertain, label)
        .withColumn("is_training", training)
        .drop("_has_unc", *[f"_m{i}" for i in range(len(FEATURES))])
    )


def normal_centroid(tiers: DataFrame, label: str = "window_label") -> DataFrame:
    """Mean feature vector of the normal rows of each window that has any."""
    return tiers.where(F.col("tier") == "normal").groupBy(label).agg(
        F.count("*").alias("normal_rows"), *[F.avg(f).alias(f) for f in FEATURES]
    )


def threshold_exceptions(screen: DataFrame, policy: ScreenPolicy = ScreenPolicy()) -> DataFrame:
    """Screen rows with too many requests per API or too many accounts per device."""
    return screen.where(
        (F.col("requests_per_api") > policy.max_requests_per_api) | (F.col("uids_per_udid") > policy.max_uids_per_udid)
    )


def is_exception(policy: ScreenPolicy = ScreenPolicy()) -> Column:
    return F.coalesce(
        (F.col("requests_per_api") > policy.max_requests_per_api) | (F.col("uids_per_udid") > policy.max_uids_per_udid),
        F.lit(False),
    )


def top_anomalies(scored: DataFrame, policy: ScreenPolicy = ScreenPolicy(), label: str = "window_label",
                  keys: tuple[str, ...] = ("ip", "written_ms")) -> DataFrame:
    """The ``min(ceil(3 * contamination * m), cap)`` lowest scores of each window's ``m`` candidates.

    Ranking is bounded by the literal cap first, which Spark turns into a
    per-task group limit ahead of the window sort.
    """
    w = Window.partitionBy(label).orderBy(F.asc("score"), *[F.asc(k) for k in keys])
    counts = scored.groupBy(label).agg(F.count("*").alias("_m"))
    ranked = scored.withColumn("pick_rank", F.row_number().over(w)).where(F.col("pick_rank") <= policy.max_picks)
    limit = F.least(F.ceil(F.col("_m") * (policy.pick_multiplier * policy.contamination)), F.lit(policy.max_picks))
    return ranked.join(counts, label).where(F.col("pick_rank") <= limit).drop("_m")


def business_filter() -> Column:
    """The final check a suspect must pass: rate, sensitive share of APIs, or id ratios."""
    sens_share = F.try_divide(F.col("sensitive_count").cast("double"), F.col("api_count"))
    return F.coalesce(
        (F.col("qps") > 5)
        | ((sens_share > 0.7) & (F.col("api_count") > 5))
        | (F.col("uids_per_udid") > 2)
        | (F.col("requests_per_api") > 25),
        F.lit(False),
    )


def confirm_suspects(picks: DataFrame, exceptions: DataFrame, screen: DataFrame, label: str = "window_label",
                     keys: tuple[str, ...] = ("ip", "written_ms")) -> DataFrame:
    """Distinct union of model picks and threshold exceptions that pass the business filter."""
    key_cols = [label, *keys]
    suspects = picks.select(*key_cols).unionByName(exceptions.select(*key_cols)).distinct()
    return screen.join(suspects, key_cols, "left_semi").where(business_filter())


REPORT_COLUMNS = ("ip", "qps", "udid_count", "uid_count", "api_count", "sensitive_count", "unknown_udid_count",
                  "uids_per_udid", "requests_per_api")


def anomaly_report(confirmed: DataFrame, window_seconds: int = 300, label: str = "window_label") -> DataFrame:
    """Report records: window start and end, the IP and its key features."""
    end = F.col(label) + F.make_dt_interval(secs=F.lit(window_seconds))
    rec = confirmed.select(F.col(label).alias("start"), end.alias("end"), *REPORT_COLUMNS)
    return rec.withColumn("record", F.to_json(F.struct(*rec.columns)))
