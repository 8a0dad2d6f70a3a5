"""A seeded isolation forest per window, fitted and applied as Spark jobs.

Follows Liu, Ting and Zhou, *Isolation Forest* (ICDM 2008): each tree is
grown on a sample of ``psi = min(sample_size, training rows)`` rows to depth
``ceil(log2 psi)``, and a row's anomaly score is ``2 ** (-E[h] / c(psi))``.
The returned ``score`` is the negated anomaly score, so lower is more
anomalous.

Scale:

* Sampling is by hash, not by a driver-side random draw. A window's pool is
  its ``trees * psi`` training rows with the smallest seeded hash (a
  row-number filter with a literal bound, so each task keeps at most that
  many rows per window); each tree then takes the ``psi`` pool rows with
  the smallest tree-specific hash. Every group that reaches a task is
  bounded, however large the window.
* A window's trees are fitted by one ``applyInPandas`` call on its pool,
  sorted by key first, so results do not depend on the partitioning.
* Scoring cogroups candidates, split into buckets of bounded size, with a
  copy of their window's trees (at most ``trees * (2 psi - 1)`` nodes).
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatewatch.config import MODEL_FEATURES, ScreenPolicy

# Functions of this module run inside pandas UDFs; shipping them by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = (
    "window_label timestamp_ntz, tree int, node int, feature int, threshold double, "
    "left_child int, right_child int, size long, depth int, psi long"
)

# Candidates per scoring task, at most.
BUCKET_ROWS = 50_000


def average_path(n: float) -> float:
    """``c(n)``: the average path length of an unsuccessful search in a BST of ``n`` nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """Grow one isolation tree; returns (node, feature, threshold, left, right, size, depth) rows."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= depth_limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if len(splittable) == 0:
            return me
        q = int(rng.choice(splittable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        nodes[me][1] = q
        nodes[me][2] = p
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me][3] = left
        nodes[me][4] = right
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def path_lengths(x: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    """Path length of each row of ``x`` through one tree, leaf-size adjusted."""
    t = tree.sort_values("node")
    feature = t["feature"].to_numpy()
    threshold = t["threshold"].to_numpy()
    left = t["left_child"].to_numpy()
    right = t["right_child"].to_numpy()
    size = t["size"].to_numpy()
    depth = t["depth"].to_numpy()
    at = np.zeros(len(x), dtype=np.int64)
    active = feature[at] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        f = feature[at[rows]]
        go_left = x[rows, f] < threshold[at[rows]]
        at[rows] = np.where(go_left, left[at[rows]], right[at[rows]])
        active = feature[at] >= 0
    adjust = np.array([average_path(s) for s in size[at]])
    return depth[at] + adjust


def _seed_of(seed: int, label: pd.Timestamp, tree: int) -> int:
    stamp = int(pd.Timestamp(label).value // 1_000_000_000)
    return (seed * 1_000_003 + stamp * 131 + tree) % (2**63)


def tree_samples(training: DataFrame, policy: ScreenPolicy = ScreenPolicy(), label: str = "window_label",
                 keys: tuple[str, ...] = ("ip", "written_ms")) -> DataFrame:
    """Draw each tree's ``sample_size`` rows from all training rows of its window.

    A tree takes the rows with the smallest seeded hash for it. Only rows whose hash is low enough
    for the window's number of rows are ranked: on average that many and eight standard
    deviations more, so no sample falls short.
    """
    enough = policy.sample_size + 8 * math.sqrt(policy.sample_size)
    counts = training.groupBy(label).agg(F.count("*").alias("_n"))
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(policy.trees - 1)),
        lambda t: F.struct(t.alias("tree"), F.xxhash64(F.lit(policy.seed), t, *[F.col(k) for k in keys]).alias("draw")),
    )
    low = lambda d: (d["draw"] / F.lit(2.0**64) + 0.5) * F.col("_n") <= enough
    drawn = training.join(F.broadcast(counts), label).withColumn("_d", F.explode(F.filter(draws, low)))
    place = F.row_number().over(Window.partitionBy(label, "_d.tree").orderBy("_d.draw", *keys))
    ranked = drawn.withColumn("_place", place).where(F.col("_place") <= policy.sample_size)
    return ranked.select(label, F.col("_d.tree").alias("tree"), *keys, *MODEL_FEATURES)


def fit_forest(training: DataFrame, policy: ScreenPolicy = ScreenPolicy(), label: str = "window_label",
               keys: tuple[str, ...] = ("ip", "written_ms")) -> DataFrame:
    """Fit ``trees`` isolation trees per window, each from its own sample; one output row per tree node."""
    seed, key_list = policy.seed, list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key_list, kind="mergesort")
        x = pdf[list(MODEL_FEATURES)].to_numpy(dtype=float)
        x = np.nan_to_num(x, nan=0.0, posinf=np.finfo(float).max, neginf=-np.finfo(float).max)
        window, tree = pdf[label].iloc[0], int(pdf["tree"].iloc[0])
        limit = int(math.ceil(math.log2(len(x)))) if len(x) > 1 else 0
        rows = grow_tree(x, np.random.default_rng(_seed_of(seed, window, tree)), limit)
        nodes = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left_child", "right_child", "size", "depth"])
        nodes.insert(0, "tree", tree)
        nodes.insert(0, label, window)
        return nodes.assign(psi=len(x))

    schema = NODE_SCHEMA if label == "window_label" else NODE_SCHEMA.replace("window_label", label)
    return tree_samples(training, policy, label, keys).groupBy(label, "tree").applyInPandas(fit, schema)


def isolation_scores(candidates: DataFrame, forest: DataFrame, label: str = "window_label",
                     keys: tuple[str, ...] = ("ip", "written_ms"), bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Score candidates with their window's forest; adds ``path_length`` and ``score``.

    Candidates are split into hash buckets of at most about ``bucket_rows``
    per window, and each bucket is cogrouped with its own copy of the
    window's trees, so no task holds an unbounded group.
    """
    counts = candidates.groupBy(label).agg(F.count("*").alias("_m"))
    buckets = counts.withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_m") / F.lit(bucket_rows))))
    cand = candidates.join(buckets.select(label, "_buckets"), label).withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.col("_buckets")).cast("int")
    ).select(label, "_bucket", *keys, *MODEL_FEATURES)
    trees = forest.join(
        buckets.select(label, F.explode(F.sequence(F.lit(0), (F.col("_buckets") - 1).cast("int"))).alias("_bucket")),
        label,
    )
    key_list = list(keys)

    def score(cands: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        if cands.empty:
            return pd.DataFrame(columns=[label, *key_list, "path_length", "score"])
        x = cands[list(MODEL_FEATURES)].to_numpy(dtype=float)
        x = np.nan_to_num(x, nan=0.0, posinf=np.finfo(float).max, neginf=-np.finfo(float).max)
        if nodes.empty:
            mean_path = np.full(len(x), np.nan)
            s = np.full(len(x), np.nan)
        else:
            total = np.zeros(len(x))
            n_trees = 0
            psi = int(nodes["psi"].max())
            for _, tree in nodes.groupby("tree"):
                total += path_lengths(x, tree)
                n_trees += 1
            mean_path = total / n_trees
            c = average_path(psi)
            s = np.power(2.0, -mean_path / c) if c > 0 else np.full(len(x), 0.5)
        out = cands[[label, *key_list]].copy()
        out["path_length"] = mean_path
        out["score"] = -s
        return out

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in candidates.select(*keys).schema.fields)
    schema = f"{label} timestamp_ntz, {key_schema}, path_length double, score double"
    return cand.groupBy(label, "_bucket").cogroup(trees.groupBy(label, "_bucket")).applyInPandas(score, schema)
