"""Mixing sources to target weights, exact to the word.

Every document gets a hash-random key. Each source is cut into equal ranges of
keys, so the documents before a given one are counted from the totals of
whole ranges and the documents of one range. No task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import written

RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most_epochs: int) -> DataFrame:
    """Give each source its part of ``share`` times all words.

    ``totals`` has ``source``, ``source_size`` and ``n_docs``. Sources take the
    weights in turn, by code point with null last. A source that would repeat more than
    ``most_epochs`` times stops there, and the others share the excess by weight.
    The windows hold one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * F.lit(float(most_epochs))
    numbered = (
        totals.withColumn("source_no", F.row_number().over(ordered))
        .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
        .withColumn("cap", cap)
    )
    # In order of cap per weight, the sources at their cap come first. The level is what a unit of weight gets.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        numbered.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 1,
) -> DataFrame:
    """Say how many words of each document the mix takes.

    A source whose budget exceeds its size repeats whole epochs; the rest of the
    budget takes documents in random order and cuts the last one at the exact word.
    Returns the id, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    Documents without words take part with size 0. Null is a source of its own.
    Rows that repeat an id count as separate documents. The order depends
    on ids and ``seed`` alone, so reruns agree. Other columns are ignored.
    """
    sizes = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        ),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(totals, weights, share, most_epochs).withColumnRenamed("source", "of_source")
    # Keys are uniform, so equal ranges of them hold about equally many documents.
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    spot = F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges)
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "id", "source", "size", "key", "source_no", "source_size", "target",
        F.least(spot, ranges - 1).alias("range"),
    )
    of_source = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
        .select("source_no", "range", F.coalesce(F.sum("words").over(of_source), F.lit(0)).alias("offset"))
    )
    in_range = Window.partitionBy("source_no", "range").orderBy("key", "id", "size")
    earlier = F.coalesce(F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    budget = F.round("target").cast("bigint")
    epochs = F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0))
    rest = budget - epochs * F.col("source_size")
    start = F.col("offset") + F.col("earlier")
    return (
        placed.withColumn("earlier", earlier)
        .join(offsets, ["source_no", "range"])
        .select(
            F.col("id").alias(id_col),
            "source",
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - start))).alias("taken"),
        )
    )
