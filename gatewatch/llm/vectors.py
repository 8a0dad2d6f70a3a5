"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are projected on the leading principal dimensions of the whole table and sorted by
the cells of a grid there, whose side is the largest distance that a link may span. A projection
never lengthens a distance, so intervals of the sequence whose bounding boxes lie further apart hold no
links. They are skipped, first for long intervals, then for the blocks in them, then for parts of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.operators.components import connected_components
from gatewatch.llm.tables import with_fields
from gatewatch.session import written

COSINE = 0.93
DIMENSIONS = 6
BLOCK = 2048
PART = 256
SPAN = 16


def usable(vector: Column, label: Column) -> Column:
    """Whether a vector can link at all: it has a label and finite components that are not all 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(label.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dimensions: int = DIMENSIONS) -> dict[int, np.ndarray]:
    """The leading principal axes of all unit vectors, for each length of vector.

    The driver gets at most 32 matrices of second moments for each length.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                x = np.column_stack([np.ones(len(group)), unit_rows(group["vector"])])
                yield pd.DataFrame({"size": [size], "m": [(x.T @ x).tobytes()]})

    def total(group: pd.DataFrame) -> pd.DataFrame:
        m = sum(np.frombuffer(b) for b in group["m"])
        return pd.DataFrame({"size": group["size"].iloc[:1], "m": [m.tobytes()]})

    schema = "size int, m binary"
    parts = vectors.select("vector").mapInPandas(moments, schema).withColumn("salt", F.spark_partition_id() % 32)
    axes = {}
    for size, group in parts.groupBy("size", "salt").applyInPandas(total, schema).toPandas().groupby("size"):
        m = sum(np.frombuffer(b) for b in group["m"]).reshape(size + 1, size + 1)
        mean = m[0, 1:] / m[0, 0]
        _, directions = np.linalg.eigh(m[1:, 1:] / m[0, 0] - np.outer(mean, mean))
        axes[int(size)] = directions[:, ::-1][:, :dimensions]
    return axes


def sequence_blocks(vectors: DataFrame, axes: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Sort vectors in epsilon grid order and cut the sequence into blocks with bounding boxes."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["vector"].map(len)):
                spots = unit_rows(group["vector"]) @ axes[size]
                cells = np.floor(spots / reach).astype(int)
                yield group.assign(size=size, cells=list(cells), spots=list(spots))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            runs = [g for _, g in waiting.groupby(["label", "size"], sort=False)]
            for k, run in enumerate(runs):
                whole = len(run) if k < len(runs) - 1 else len(run) // BLOCK * BLOCK
                for at in range(0, whole, BLOCK):
                    yield block(run.iloc[at : min(at + BLOCK, whole)])
                waiting = run.iloc[whole:]
        if waiting is not None and len(waiting):
            yield block(waiting)

    def block(run: pd.DataFrame) -> pd.DataFrame:
        spots = np.stack(run["spots"].to_numpy())
        return pd.DataFrame({
            "label": run["label"].iloc[:1].to_numpy(), "size": run["size"].iloc[:1].to_numpy(),
            "low": [spots.min(0)], "high": [spots.max(0)], "ids": [run["id"].to_numpy(np.int64).tobytes()],
            "copies": [run["copies"].to_numpy(np.int64).tobytes()], "spots": [spots.tobytes()],
            "vectors": [np.stack(run["vector"].to_numpy()).astype(np.float64).tobytes()],
        })

    placed = vectors.mapInPandas(project, with_fields(vectors.schema, "size int, cells array<int>, spots array<double>"))
    order = ["label", "size", "cells", "id"]
    ranged = written(placed, "grid").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = vectors.schema["label"].dataType.simpleString()
    blocks = ranged.mapInPandas(
        cut, f"label {kind}, size int, low array<double>, high array<double>, ids binary, copies binary, spots binary, vectors binary"
    )
    part = F.spark_partition_id()
    return written(blocks.select("*", F.monotonically_increasing_id().alias("block"), part.alias("part"), F.floor(part / SPAN).alias("span")), "blocks")


def within(reach: float, dimensions: int) -> Column:
    """Whether the bounding boxes of intervals a and b come as close as ``reach``."""
    gap = F.lit(0.0)
    for k in range(dimensions):
        apart = F.greatest(F.lit(0.0), F.get("low_b", F.lit(k)) - F.get("high_a", F.lit(k)), F.get("low_a", F.lit(k)) - F.get("high_b", F.lit(k)))
        gap += F.coalesce(apart * apart, F.lit(0.0))
    return gap <= reach * reach * (1 + 1e-9)


def close_blocks(blocks: DataFrame, reach: float, dimensions: int = DIMENSIONS) -> DataFrame:
    """Pairs of blocks (``a`` <= ``b``) that may hold links, found from long intervals down to blocks."""
    keys = ["label", "size"]
    pairs = None
    for level, parents in (("span", []), ("part", ["span"]), ("block", ["part"])):
        box = [F.array(*[f(F.get(c, F.lit(k))) for k in range(dimensions)]).alias(c) for c, f in (("low", F.min), ("high", F.max))]
        boxes = blocks.groupBy(*keys, *parents, F.col(level).alias("at")).agg(*box)
        side = lambda s: boxes.select(*keys, *[F.col(p).alias(f"up_{s}") for p in parents], *[F.col(c).alias(f"{c}_{s}") for c in ("at", "low", "high")])
        if pairs is None:
            met = side("a").join(side("b"), keys)
        else:
            met = pairs.toDF(*keys, "up_a", "up_b").join(side("a"), [*keys, "up_a"]).join(side("b"), [*keys, "up_b"])
        pairs = met.where("at_a <= at_b").where(within(reach, dimensions)).select(*keys, "at_a", "at_b")
    return pairs.select(F.col("at_a").alias("a"), F.col("at_b").alias("b"))


def block_links(pair: pd.DataFrame, cosine: float, reach: float) -> pd.DataFrame:
    """Count the links of each vector between two blocks, and name a hub for each group that they connect."""
    row = pair.iloc[0]
    read = lambda s: (np.frombuffer(row[f"ids_{s}"], np.int64), np.frombuffer(row[f"copies_{s}"], np.int64))
    (ids_a, copies_a), (ids_b, copies_b) = read("a"), read("b")
    unit = lambda s, n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(np.frombuffer(row[f"vectors_{s}"]).reshape(n, -1))
    a, b = unit("a", len(ids_a)), unit("b", len(ids_b))
    spots_a, spots_b = (np.frombuffer(row[f"spots_{s}"]).reshape(n, -1) for s, n in (("a", len(a)), ("b", len(b))))
    same = row["a"] == row["b"]
    left, right = [], []
    for i in range(0, len(a), PART):
        for k in range(i if same else 0, len(b), PART):
            p, q = spots_a[i : i + PART], spots_b[k : k + PART]
            gap = np.maximum(0, np.maximum(q.min(0) - p.max(0), p.min(0) - q.max(0)))
            if gap @ gap > reach * reach * (1 + 1e-9):
                continue
            hit = a[i : i + PART] @ b[k : k + PART].T >= cosine
            x, y = np.nonzero(np.triu(hit, 1) if same and i == k else hit)
            left.append(x + i)
            right.append(y + k)
    x, y = np.concatenate([*left, []]).astype(int), np.concatenate([*right, []]).astype(int)
    ids = np.concatenate([ids_a, ids_b])
    if same:
        ids = ids_a
    else:
        y = y + len(ids_a)
    copies = np.concatenate([copies_a, copies_b])[: len(ids)]
    links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
    hub, before = ids.copy(), None
    while before is None or (hub != before).any():
        before = hub.copy()
        np.minimum.at(hub, x, before[y])
        np.minimum.at(hub, y, before[x])
    some = links > 0
    return pd.DataFrame({"id": ids[some], "n": links[some].astype(np.int64), "hub": hub[some]})


def similar_vectors(table: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link all vectors of equal label and length whose cosine, in double precision, is at least ``cosine``.

    Returns one row per row of ``table``: the id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links) and ``kept``, true for that vector. Vectors that are null, zero or hold
    null or non-finite components, and those without a label, link with nothing. Equal vectors are compared
    once and counted with their copies. Ids are unique.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    good = rows.where(usable(F.col("vector"), F.col("label")))
    classes = written(good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    members = good.join(classes.withColumnRenamed("id", "first"), ["label", "vector"]).select("id", "first", "copies")

    blocks = sequence_blocks(classes, principal_axes(classes), reach)
    data = ["ids", "copies", "spots", "vectors"]
    side = lambda s: blocks.select(F.col("block").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in data])
    pairs = close_blocks(blocks, reach).join(side("a"), "a").join(side("b"), "b")
    found = pairs.groupBy("a", "b").applyInPandas(lambda pair: block_links(pair, cosine, reach), "id long, n long, hub long")
    found = written(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    ends = links.join(components, "id", "left").withColumnRenamed("id", "first")
    joined = rows.select("id").join(members, "id", "left").join(ends, "first", "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(
        F.col("id").alias(id_col),
        (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
