"""Lookups as joins: API tags, allowlist flags and unknown devices.

Lookup tables are joined, never collected. Spark broadcasts those whose
measured size is small enough and shuffles the others. The device pool is large, so it is
joined by shuffle after the event side has been reduced to distinct
(window, ip, udid) triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch import config

def api_tags(catalog: DataFrame) -> DataFrame:
    """One row per catalogued API: ``listed`` and ``login`` flags."""
    return catalog.groupBy("api").agg(
        F.lit(True).alias("listed"),
        F.bool_or(F.col("kind") == "login").alias("login"),
    )


def tag_apis(events: DataFrame, catalog: DataFrame, marker: str = config.LOGIN_SERVICE_MARKER) -> DataFrame:
    """Add ``is_sensitive`` and ``is_login`` by exact API match or the login-service marker.

    A login API is also sensitive. Repeated catalog rows change nothing.
    """
    tags = api_tags(catalog).withColumnRenamed("api", "_tag_api")
    joined = events.join(tags, events["api"] == tags["_tag_api"], "left")
    has_marker = F.coalesce(F.col("api").contains(marker), F.lit(False))
    return joined.select(
        *[events[c] for c in events.columns],
        (F.coalesce(F.col("listed"), F.lit(False)) | has_marker).alias("is_sensitive"),
        (F.coalesce(F.col("login"), F.lit(False)) | has_marker).alias("is_login"),
    )


def subnet_key(ip: Column) -> Column:
    """``a.b.0.0`` for an address with a dot; null for one without."""
    return F.when(ip.contains("."), F.concat(F.substring_index(ip, ".", 2), F.lit(".0.0")))


def allowlist_entries(allowlist: DataFrame) -> DataFrame:
    """One row per entry text with its exact, subnet and probe flags."""
    return allowlist.groupBy("entry").agg(
        F.bool_or(F.col("kind") == "exact").alias("is_exact"),
        F.bool_or(F.col("kind") == "subnet").alias("is_subnet"),
        F.bool_or(F.col("kind") == "probe").alias("is_probe"),
    )


def flag_allowlisted(df: DataFrame, allowlist: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``allowlisted``: not a probe, and an exact entry or a listed /16 subnet.

    Rows are flagged, never dropped.
    """
    entries = allowlist_entries(allowlist)
    exact = entries.where(F.col("is_exact") | F.col("is_probe")).select(
        F.col("entry").alias("_al_ip"), F.col("is_exact").alias("_al_exact"), F.col("is_probe").alias("_al_probe")
    )
    subnets = entries.where(F.col("is_subnet")).select(F.col("entry").alias("_al_net"), F.lit(True).alias("_al_in_net"))
    out = (
        df.withColumn("_al_key", subnet_key(F.col(ip_col)))
        .join(exact, F.col(ip_col) == F.col("_al_ip"), "left")
        .join(subnets, F.col("_al_key") == F.col("_al_net"), "left")
    )
    allowlisted = ~F.coalesce(F.col("_al_probe"), F.lit(False)) & (
        F.coalesce(F.col("_al_exact"), F.lit(False)) | F.coalesce(F.col("_al_in_net"), F.lit(False))
    )
    return out.select(*[F.col(c) for c in df.columns], allowlisted.alias("allowlisted"))


def allowlisted_ips(events: DataFrame, allowlist: DataFrame) -> DataFrame:
    """The allowlist decision for every distinct client IP among ``events``."""
    return flag_allowlisted(events.select("ip").distinct(), allowlist)


def unknown_device_counts(udid_triples: DataFrame, pool: DataFrame) -> DataFrame:
    """Per (window_start, ip): distinct udids and how many are not in the day's pool.

    ``udid_triples`` holds distinct (window_start, ip, udid). The pool for a
    window is that of the window start's local date. ``""`` is always
    unknown, so it never enters the join; that also keeps the most common
    value away from a single join partition.
    """
    keyed = udid_triples.withColumn("_day", F.to_date(F.col("window_start")))
    known = pool.select(F.col("day").alias("_day"), F.col("udid"), F.lit(True).alias("_known"))
    looked_up = (
        keyed.where(F.col("udid") != "")
        .join(known, ["_day", "udid"], "left")
        .select("window_start", "ip", F.coalesce(F.col("_known"), F.lit(False)).alias("_known"))
    )
    blanks = keyed.where(F.col("udid") == "").select("window_start", "ip", F.lit(False).alias("_known"))
    return (
        looked_up.unionByName(blanks)
        .groupBy("window_start", "ip")
        .agg(F.count("*").alias("udids"), F.count_if(~F.col("_known")).alias("unknown_udid_count"))
    )
