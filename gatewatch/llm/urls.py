"""Allow and block rules for URLs, looked up by their rarest literal token.

A rule names a host and the start of a path, where ``*`` stands for any characters. It is filed under
the one of its whole words that the fewest URLs contain. A URL fetches only rules filed under
its own words, and only those run as regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TOKEN = "[A-Za-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both are empty for null and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(text, ADDRESS, 2)


def rule_pattern(rule: str) -> str:
    """A regular expression for host and path together: the rule's host or a subdomain, then its path."""
    return "^(?:[^/]*\\.)?" + ".*".join(re.escape(part) for part in rule.split("*"))


def whole_tokens(rule: str) -> list[str]:
    """Words of a rule that every fitting URL contains as whole words. The last may go on, as may one beside ``*``."""
    return [m[0] for m in re.finditer(TOKEN, rule) if rule[m.end() : m.end() + 1] not in ("", "*") and rule[m.start() - 1 : m.start()] != "*"]


def rule_index(rules: list[tuple[str, str]], urls: DataFrame) -> DataFrame:
    """File each rule (its text and verdict) under its rarest token in ``urls`` (column ``tokens``)."""
    spark = urls.sparkSession
    rows = [(rule, verdict, rule_pattern(rule), token) for rule, verdict in rules for token in whole_tokens(rule) or [""]]
    filed = spark.createDataFrame(rows, "rule string, rule_verdict string, pattern string, token string")
    words = urls.select(F.explode("tokens").alias("token")).join(filed.select("token").distinct(), "token", "left_semi")
    counts = words.groupBy("token").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("n", F.lit(0)), "token")
    return filed.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest)).where("place = 1").drop("place", "n")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give each row's URL the verdict of the longest rule that fits.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``default`` if none fits). Of equally
    long rules, the last in alphabetical order decides. A null URL or one without ``://`` has an
    empty host and path and fits no rule. Repeated ids are judged row by row.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))
    urls = urls.withColumn("tokens", F.array_append(tokens, F.lit("")))
    looked_up = (
        urls.withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "host", "path", F.explode("tokens").alias("token"))
        .join(rule_index(rules, urls), "token", "left")
    )
    fits = F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    best = F.max(F.when(fits, F.struct(F.length("rule").alias("length"), "rule", "rule_verdict"))).alias("best")
    return looked_up.groupBy("row", "id", "host", "path").agg(best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
