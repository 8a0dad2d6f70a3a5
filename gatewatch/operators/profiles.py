"""Per-IP window profiles and feature rows.

Inputs are enriched events (see :func:`gatewatch.plans.events.enrich_events`):
typed fields plus ``uid``, ``udid``, ``device``, ``client_type``,
``is_sensitive``, ``is_login`` and ``allowlisted``.

All counts come from one ``groupBy(window_start, ip)`` each. Spark plans
partial aggregates before the shuffle, so a client IP that sends a third of
all traffic still reaches the exchange as one partial row per task; exact
distinct counts are spread over the shuffle by value, not by IP.
Window totals are derived from the per-IP aggregate and joined back; they
have one row per window, and adaptive execution broadcasts them from their
measured size.

The gateway, login and media profiles also take events that were counted
beforehand: a row with an ``events`` column stands for so many equal events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatewatch import config
from gatewatch.functions.columns import floor_window, pct
from gatewatch.operators.enrich import unknown_device_counts


def windowed(events: DataFrame, seconds: int) -> DataFrame:
    """Add ``window_start``: the event's tumbling window of ``seconds``."""
    return events.withColumn("window_start", floor_window(F.col("event_time"), seconds))


def _total(events: DataFrame, flag: Column | str | None = None) -> Column:
    """How many events there are, or those with ``flag``; rows with an ``events`` column stand for so many equal events."""
    if "events" not in events.columns:
        return F.count("*") if flag is None else F.count_if(flag)
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.sum("events") if flag is None else F.coalesce(F.sum(F.when(flag, F.col("events"))), F.lit(0))


def _active(df: DataFrame, min_requests: int) -> DataFrame:
    return df.where(F.col("requests") > min_requests)


def active_ips(gateway_events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
               min_requests: int = config.MIN_ACTIVE_REQUESTS) -> DataFrame:
    """Gateway (window_start, ip) pairs with more than ``min_requests`` events."""
    counts = windowed(gateway_events, seconds).groupBy("window_start", "ip").agg(F.count("*").alias("requests"))
    return _active(counts, min_requests)


def api_breakdown(events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
                  min_requests: int = config.MIN_ACTIVE_REQUESTS) -> DataFrame:
    """Calls per flagged API for active gateway and media IPs.

    Gateway rows count login or sensitive APIs, media rows sensitive ones.
    Groups are (topic, window_start, ip) with more than ``min_requests``
    events of that topic.
    """
    ev = windowed(events.where(F.col("topic").isin(config.GATEWAY, config.MEDIA)), seconds)
    active = _active(
        ev.groupBy("topic", "window_start", "ip").agg(F.count("*").alias("requests")), min_requests
    ).select("topic", "window_start", "ip")
    flagged = ev.where(
        F.when(F.col("topic") == config.GATEWAY, F.col("is_sensitive") | F.col("is_login")).otherwise(F.col("is_sensitive"))
    )
    calls = flagged.groupBy("topic", "window_start", "ip", "api").agg(F.count("*").alias("requests"))
    return calls.join(active, ["topic", "window_start", "ip"], "left_semi")


def _window_totals(per_ip: DataFrame) -> DataFrame:
    return per_ip.groupBy("window_start").agg(F.sum("requests").alias("_window_total"))


def gateway_profile(gateway_events: DataFrame, pool: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
                    min_requests: int = config.MIN_ACTIVE_REQUESTS,
                    device_gate: int = config.UNKNOWN_DEVICE_GATE) -> DataFrame:
    """Profiles of active gateway IPs, the columns that gateway rules read.

    Distinct counts are exact and count ``""`` and ``"0"``. Unknown devices
    are looked up only for IPs with more than ``device_gate`` udids, and only
    after the activity gate has removed quiet IPs.
    """
    ev = windowed(gateway_events, seconds)
    per_ip = ev.groupBy("window_start", "ip").agg(
        _total(ev).alias("requests"),
        F.count_distinct("api").alias("api_count"),
        _total(ev, "is_sensitive").alias("sensitive_count"),
        _total(ev, "is_login").alias("login_count"),
        F.count_distinct("uid").alias("uid_count"),
        F.count_distinct("udid").alias("udid_count"),
        F.count_distinct("device").alias("device_count"),
        F.bool_or("allowlisted").alias("allowlisted"),
    )
    active = _active(per_ip, min_requests)
    gated = active.where(F.col("udid_count") > device_gate).select("window_start", "ip")
    triples = ev.select("window_start", "ip", "udid").distinct().join(gated, ["window_start", "ip"], "left_semi")
    unknown = unknown_device_counts(triples, pool).select("window_start", "ip", F.col("unknown_udid_count").alias("_unknown"))
    out = active.join(unknown, ["window_start", "ip"], "left").join(_window_totals(per_ip), "window_start")
    unknown_count = F.when(F.col("udid_count") > device_gate, F.coalesce(F.col("_unknown"), F.lit(0))).otherwise(0)
    return out.select(
        "window_start", "ip", "requests", "api_count", "sensitive_count", "login_count", "uid_count",
        "udid_count", unknown_count.cast("long").alias("unknown_udid_count"), "device_count",
        pct(F.col("sensitive_count"), F.col("requests")).alias("sensitive_pct"),
        pct(unknown_count, F.col("udid_count")).alias("unknown_udid_pct"),
        pct(F.col("requests"), F.col("_window_total")).alias("traffic_pct"),
        "allowlisted",
    )


def login_profile(login_events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS) -> DataFrame:
    """Attempts, successes (status exactly ``200``), failures and failure rate per IP."""
    ev = windowed(login_events, seconds)
    agg = ev.groupBy("window_start", "ip").agg(
        _total(ev).alias("requests"),
        _total(ev, F.col("status") == "200").alias("successes"),
        F.bool_or("allowlisted").alias("allowlisted"),
    )
    failures = F.col("requests") - F.col("successes")
    return agg.select(
        "window_start", "ip", "requests", "successes", failures.alias("failures"),
        pct(failures, F.col("requests")).alias("failure_pct"), "allowlisted",
    )


def media_profile(media_events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
                  min_requests: int = config.MIN_ACTIVE_REQUESTS) -> DataFrame:
    """Profiles of active media IPs for the media block rules."""
    ev = windowed(media_events, seconds)
    per_ip = ev.groupBy("window_start", "ip").agg(
        _total(ev).alias("requests"),
        F.count_distinct("api").alias("api_count"),
        _total(ev, "is_sensitive").alias("sensitive_count"),
        F.count_distinct("uid").alias("uid_count"),
        F.count_distinct("udid").alias("udid_count"),
        F.count_distinct("device").alias("device_count"),
        F.bool_or("allowlisted").alias("allowlisted"),
    )
    out = _active(per_ip, min_requests).join(_window_totals(per_ip), "window_start")
    return out.select(
        "window_start", "ip", "requests", "api_count", "sensitive_count",
        pct(F.col("sensitive_count"), F.col("requests")).alias("sensitive_pct"),
        "uid_count", "udid_count", "device_count",
        pct(F.col("requests"), F.col("_window_total")).alias("traffic_pct"), "allowlisted",
    )


FEATURE_COLUMNS = (
    "window_start", "ip", "allowlisted", "requests", "qps", "udid_count", "uid_count", "device_count",
    "api_count", "sensitive_count", "unknown_udid_count", "sensitive_ratio", "udids_per_uid",
    "uids_per_udid", "requests_per_api", "iphone_count", "android_count", "web_count", "h5_count",
)


def ip_features(gateway_events: DataFrame, pool: DataFrame,
                seconds: int = config.FEATURE_WINDOW_SECONDS) -> DataFrame:
    """The nineteen-column feature row of every gateway IP and window.

    No activity gate and no device gate. Uids ``""`` and ``"0"`` are not
    counted; ratios are unrounded, and ``udids_per_uid`` is null without uids.
    """
    ev = windowed(gateway_events, seconds)
    real_uid = F.when(~F.col("uid").isin("", "0"), F.col("uid"))
    client = F.col("client_type")
    per_ip = ev.groupBy("window_start", "ip").agg(
        F.bool_or("allowlisted").alias("allowlisted"),
        F.count("*").alias("requests"),
        F.count_distinct("udid").alias("udid_count"),
        F.count_distinct(real_uid).alias("uid_count"),
        F.count_distinct("device").alias("device_count"),
        F.count_distinct("api").alias("api_count"),
        F.count_if("is_sensitive").alias("sensitive_count"),
        *[F.count_if(client == t).alias(f"{t}_count") for t in config.CLIENT_TYPES],
    )
    triples = ev.select("window_start", "ip", "udid").distinct()
    unknown = unknown_device_counts(triples, pool).select("window_start", "ip", "unknown_udid_count")
    out = per_ip.join(unknown, ["window_start", "ip"], "left")
    return out.select(
        "window_start", "ip", "allowlisted", "requests",
        (F.col("requests") / F.lit(float(seconds))).alias("qps"),
        "udid_count", "uid_count", "device_count", "api_count", "sensitive_count",
        F.coalesce(F.col("unknown_udid_count"), F.lit(0)).cast("long").alias("unknown_udid_count"),
        F.try_divide(F.col("sensitive_count").cast("double"), F.col("requests")).alias("sensitive_ratio"),
        F.try_divide(F.col("udid_count").cast("double"), F.col("uid_count")).alias("udids_per_uid"),
        F.try_divide(F.col("uid_count").cast("double"), F.col("udid_count")).alias("uids_per_udid"),
        F.try_divide(F.col("requests").cast("double"), F.col("api_count")).alias("requests_per_api"),
        "iphone_count", "android_count", "web_count", "h5_count",
    )


def unknown_devices(gateway_events: DataFrame, pool: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS) -> DataFrame:
    """Distinct udids and unknown ones per (window_start, ip), for every IP with events."""
    triples = windowed(gateway_events, seconds).select("window_start", "ip", "udid").distinct()
    return unknown_device_counts(triples, pool)


def unknown_device_rate(gateway_events: DataFrame, pool: DataFrame,
                        seconds: int = config.FEATURE_WINDOW_SECONDS) -> DataFrame:
    """Per window: distinct udids over all IPs, unknown ones and their share."""
    pairs = windowed(gateway_events, seconds).select("window_start", F.lit("*").alias("ip"), "udid").distinct()
    counts = unknown_device_counts(pairs, pool)
    return counts.select(
        "window_start", F.col("udids"), F.col("unknown_udid_count").alias("unknown_udids"),
        F.try_divide(F.col("unknown_udid_count").cast("double"), F.col("udids")).alias("unknown_share"),
    )


def topic_window_totals(events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
                        min_requests: int = config.MIN_ACTIVE_REQUESTS) -> DataFrame:
    """Events, distinct IPs and active IPs per topic and window."""
    per_ip = windowed(events, seconds).groupBy("topic", "window_start", "ip").agg(F.count("*").alias("n"))
    return per_ip.groupBy("topic", "window_start").agg(
        F.sum("n").alias("events"),
        F.count("*").alias("ips"),
        F.count_if(F.col("n") > min_requests).alias("active_ips"),
    )


def top_talkers(gateway_events: DataFrame, seconds: int = config.FEATURE_WINDOW_SECONDS, k: int = 10) -> DataFrame:
    """The ``k`` busiest gateway IPs per window, ties by IP text, with their share.

    The rank filter is a literal bound, so Spark applies a per-partition
    group limit before the window sort: each window's ranking sees at most
    ``k`` rows per upstream task.
    """
    per_ip = windowed(gateway_events, seconds).groupBy("window_start", "ip").agg(F.count("*").alias("requests"))
    ranked = per_ip.withColumn(
        "rank", F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("requests"), F.asc("ip")))
    ).where(F.col("rank") <= k)
    totals = _window_totals(per_ip)
    return ranked.join(totals, "window_start").select(
        "window_start", F.col("rank").cast("int").alias("rank"), "ip", "requests",
        (F.col("requests") / F.col("_window_total")).alias("share"),
    )


SKETCH_BITS = 14


def _approx(col: Column | str, bits: int) -> Column:
    """Distinct values by a sketch that starts small and grows with what it has seen; null is no value.

    Sketches skip empty texts, so each value gets a letter in front.
    """
    value = F.concat(F.lit("v"), F.col(col) if isinstance(col, str) else col)
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, bits)), F.lit(0))


def approx_gateway_profile(gateway_events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS,
                           min_requests: int = config.MIN_ACTIVE_REQUESTS, bits: int = SKETCH_BITS) -> DataFrame:
    """Active gateway profiles with HyperLogLog++ distinct counts.

    Sketches merge across tasks and streaming state stays bounded
    per group, however many ids a hostile IP rotates through.
    """
    ev = windowed(gateway_events, seconds)
    agg = ev.groupBy("window_start", "ip").agg(
        F.count("*").alias("requests"),
        F.count_if("is_sensitive").alias("sensitive_count"),
        _approx("api", bits).alias("api_count"),
        _approx("uid", bits).alias("uid_count"),
        _approx("udid", bits).alias("udid_count"),
        _approx("device", bits).alias("device_count"),
    )
    return _active(agg, min_requests)


def approx_ip_features(gateway_events: DataFrame, seconds: int = config.FEATURE_WINDOW_SECONDS,
                       bits: int = SKETCH_BITS) -> DataFrame:
    """Feature rows with sketched distinct counts; the unknown-device lookup is left out."""
    ev = windowed(gateway_events, seconds)
    real_uid = F.when(~F.col("uid").isin("", "0"), F.col("uid"))
    agg = ev.groupBy("window_start", "ip").agg(
        F.count("*").alias("requests"),
        F.count_if("is_sensitive").alias("sensitive_count"),
        _approx("udid", bits).alias("udid_count"),
        _approx(real_uid, bits).alias("uid_count"),
        _approx("device", bits).alias("device_count"),
        _approx("api", bits).alias("api_count"),
    )
    return agg.select(
        "window_start", "ip", "requests", (F.col("requests") / F.lit(float(seconds))).alias("qps"),
        "sensitive_count", "udid_count", "uid_count", "device_count", "api_count",
        F.try_divide(F.col("uid_count").cast("double"), F.col("udid_count")).alias("uids_per_udid"),
        F.try_divide(F.col("requests").cast("double"), F.col("api_count")).alias("requests_per_api"),
    )


def approx_window_ips(events: DataFrame, seconds: int = config.SLOW_WINDOW_SECONDS, bits: int = SKETCH_BITS) -> DataFrame:
    """Exact events and sketched distinct IPs per topic and window."""
    return windowed(events, seconds).groupBy("topic", "window_start").agg(
        F.count("*").alias("events"), _approx("ip", bits).alias("ips")
    )
