"""Exact de-duplication of documents whose texts differ in white space only.

Equal texts are merged in three steps, each of which groups by the whole text
and not by its digest alone: within each input partition, among the rows that
share a digest and a salt, and among the winners of the salts. A text that fills a third
of the corpus thus reaches any task as a few rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SALTS = 16


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """Name, for every row, the row that stays of all rows with an equal text.

    The row with the longest original text stays, and of those the one with the
    smallest id. Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without spaces.
    Null and blank texts form one group. Rows that repeat an id share its outcome.
    An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        without_spaces(F.col(text_col)).alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    # One number that orders by length, then by smallest id: it keeps the aggregation hash-based.
    rank = F.col("chars").cast("decimal(38,0)") * F.lit(Decimal(2**64)) - F.col("id")
    local = rows.withColumn("salt", F.spark_partition_id() % salts).withColumn("rank", rank.cast("decimal(38,0)"))
    salted = local.groupBy("digest", "salt", "content").agg(
        F.max_by("id", "rank").alias("id"), F.max("rank").alias("rank"), F.count("*").alias("n")
    )
    winners = salted.groupBy("digest", "content").agg(
        F.max_by("id", "rank").alias("keep_id"), F.sum("n").alias("group_size")
    )
    groups = winners.select("digest", F.octet_length("content").alias("bytes"), "keep_id", "group_size")
    members = rows.select("id", "digest", F.octet_length("content").alias("bytes"))
    return members.join(groups, ["digest", "bytes"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
