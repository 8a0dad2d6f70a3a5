"""From raw bus records to typed access events, and a quarantine for the rest.

One projection, :func:`classify_records`, decodes each record's envelope and
message and names the first check it fails. Accepted events and rejected
records are both filters of that projection, so together they cover every
input position exactly once.

Redeliveries repeat a bus position with an identical row. The helpers here
deduplicate positions *after* projecting to the columns a job needs, so the
dedup shuffle carries narrow rows instead of whole envelopes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch import config
from gatewatch.functions.columns import (
    agent_details,
    agent_tokens,
    epoch_seconds_local,
    is_json_object,
    iso_local_time,
    iso_time_text,
    strip_ws,
    whole_json,
)
from gatewatch.functions.params import media_map, query_entries, query_map
from gatewatch.sources.logs import POSITION

# Rejection reasons, in the order the checks are applied.
REASONS = ("blank", "bad_json", "unknown_type", "no_message", "field_count", "bad_latency", "bad_time")

EVENT_FIELDS = ("server_ip", "ip", "event_time", "http_method", "user_agent", "api", "params_raw", "status", "latency")

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_SHIPPED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
_RAW_FIELDS = ("server_ip", "ip", "_event_time", "http_method", "user_agent", "api", "params_raw", "status", "_latency")


def _compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluating each expression once per row.

    The columns come out of a one-row generator. Filters and projections
    above it refer to the generated values instead of having the optimizer
    substitute (and so re-evaluate) the JSON parse or split in every place a
    column is used. What several columns share needs a step of its own before
    them. Small steps also stay below the size up to which the JVM compiles
    generated code.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def read_fields(messages: DataFrame) -> tuple[DataFrame, Column]:
    """Add the nine trimmed fields of each ``message``, and say which check a message fails, if any.

    ``shipped_at`` is when the line was sent on, or null if that is not known.
    """
    df = _compute_once(messages, _fields=F.split(F.col("message"), r"\|", -1))
    df = _compute_once(
        df,
        _nfields=F.size("_fields"),
        **{name: strip_ws(F.get(F.col("_fields"), i)) for i, name in enumerate(_RAW_FIELDS)},
    ).drop("_fields")
    latency = F.when(F.col("_latency").rlike(_DECIMAL), F.col("_latency").cast("double"))
    df = _compute_once(df, latency=latency, _iso_time=iso_time_text(F.col("_event_time")))
    df = _compute_once(df, event_time=iso_local_time(F.col("_iso_time"))).drop("_iso_time")
    latency_ok = F.col("latency").isNotNull() & ~F.isnan("latency") & (F.abs("latency") < F.lit(float("inf")))
    skew = F.abs(
        epoch_seconds_local(F.col("event_time")) * F.lit(1_000_000)
        - (F.unix_micros(F.col("shipped_at")) + F.lit(config.LOCAL_UTC_OFFSET_HOURS * 3600 * 1_000_000))
    )
    time_ok = F.col("event_time").isNotNull() & (
        F.col("shipped_at").isNull() | (skew <= F.lit(config.MAX_CLOCK_SKEW_SECONDS * 1_000_000))
    )
    fault = (
        F.when(F.col("_nfields") != 9, "field_count")
        .when(~latency_ok, "bad_latency")
        .when(~time_ok, "bad_time")
    )
    return df, fault


def classify_records(records: DataFrame) -> DataFrame:
    """Decode every record and name the first failing check in ``reason``.

    Adds ``topic``, ``message``, ``shipped_at``, the nine trimmed event
    fields and ``raw`` (the untrimmed message). ``reason`` is null for an
    accepted record.
    """
    value = F.col("value")
    env = F.col("_env")
    blank = value.isNull() | ~value.rlike(r"\S")
    is_object = is_json_object(env, value)
    env_type = F.col("_type")
    known_type = env_type.isin(*config.TOPICS)
    message_node = F.col("_message")
    has_message = F.coalesce(F.schema_of_variant(message_node) == "STRING", F.lit(False))
    message = F.when(has_message, F.variant_get(message_node, "$", "string"))
    shipped_at = F.try_to_timestamp(F.try_variant_get(env, "$[0]['@timestamp']", "string"), F.lit(_SHIPPED_FORMAT))

    df = _compute_once(records, _env=whole_json(value))
    df = _compute_once(
        df,
        _blank=blank,
        _object=is_object,
        _type=F.try_variant_get(env, "$[0].type", "string"),
        _message=F.variant_get(env, "$[0].message", "variant"),
        shipped_at=shipped_at,
    ).drop("_env")
    df = _compute_once(df, topic=F.when(known_type, env_type), message=message).drop("_type", "_message")
    df, line_fault = read_fields(df)
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(~F.col("_object"), "bad_json")
        .when(F.col("topic").isNull(), "unknown_type")
        .when(F.col("message").isNull(), "no_message")
        .otherwise(line_fault)
    )
    return df.select(
        *records.columns,
        "topic",
        "message",
        "shipped_at",
        "server_ip",
        "ip",
        "event_time",
        "http_method",
        "user_agent",
        "api",
        "params_raw",
        "status",
        "latency",
        F.col("message").alias("raw"),
        reason.alias("reason"),
    )


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per bus position; copies of a position are identical rows.

    Copies are rare, so looking for them before the shuffle would only sort all rows once more.
    """
    return df.repartition(*POSITION).dropDuplicates(POSITION)


def unwrap_envelopes(records: DataFrame) -> DataFrame:
    """Records whose envelope is an object of a known type with a string message."""
    envelope_ok = F.col("reason").isNull() | F.col("reason").isin("field_count", "bad_latency", "bad_time")
    return dedupe_positions(
        classify_records(records).where(envelope_ok).select(*POSITION, "topic", "message", "shipped_at")
    )


def accepted_events(records: DataFrame) -> DataFrame:
    """Accepted events with the nine typed fields, before deduplication."""
    return classify_records(records).where(F.col("reason").isNull())


def parse_access_log(records: DataFrame) -> DataFrame:
    """One row per accepted record: position, envelope type, nine fields and raw line."""
    return dedupe_positions(
        accepted_events(records).select(*POSITION, "topic", *EVENT_FIELDS, "raw")
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """One row per record position that yields no event, with its first failing check."""
    return dedupe_positions(
        classify_records(records).where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
    )


def with_params(events: DataFrame, **columns: Column) -> DataFrame:
    """Decode ``params_raw`` into ``params`` by each event's log family, and add other ``columns`` in the same step."""
    entries = _compute_once(events, _entries=query_entries(F.col("params_raw")), **columns)
    decoded = F.when(F.col("topic") == config.MEDIA, media_map(F.col("_entries"))).otherwise(
        query_map(F.col("_entries"))
    )
    return _compute_once(entries, params=decoded).drop("_entries")


def _param(name: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("params"), F.lit(name)), F.lit(""))


def identity_columns(
    proxy_agent: str = config.WEB_PROXY_AGENT,
) -> dict[str, Column]:
    """Expressions for ``uid``, ``udid`` and ``client_type`` over events with ``params`` and their agent's ``_tokens``."""
    media = F.col("topic") == config.MEDIA
    udid_token = F.try_element_at(
        F.filter("_tokens", lambda t: t.startswith("udid/") | t.startswith("Udid/")), F.lit(1)
    )
    agent_udid = F.coalesce(F.substr(udid_token, F.lit(6)), F.lit(""))
    udid = F.when(media | (F.col("user_agent") == proxy_agent), _param("udid")).otherwise(agent_udid)
    client_type = F.when(media, F.lit("")).otherwise(_param("client_type"))
    return {"uid": _param("uid"), "udid": udid, "client_type": client_type}


def device_column(
    ios_prefix: str = config.IOS_AGENT_PREFIX,
    session_prefixes: tuple[str, ...] = config.SESSION_TOKEN_PREFIXES,
) -> Column:
    """Device fingerprint over events with their agent's ``_tokens``: iOS app agents lose their per-session tokens."""
    agent = F.col("user_agent")
    kept = F.filter(
        "_tokens",
        lambda t: ~reduce(lambda a, b: a | b, [t.startswith(p) for p in session_prefixes]),
    )
    fingerprint = F.array_join(F.transform(kept, lambda t: F.concat(t, F.lit(";"))), "")
    return F.when(agent.startswith(ios_prefix) & (agent_details(agent) != ""), fingerprint).otherwise(agent)


def enrich_identities(events: DataFrame) -> DataFrame:
    """Add ``params``, ``uid``, ``udid``, ``client_type``, ``device`` and ``event_day``."""
    with_p = with_params(events, _tokens=agent_tokens(F.col("user_agent")))
    cols = identity_columns()
    return with_p.select(
        "*",
        cols["uid"].alias("uid"),
        cols["udid"].alias("udid"),
        cols["client_type"].alias("client_type"),
        device_column().alias("device"),
        F.to_date(F.col("event_time")).alias("event_day"),
    ).drop("_tokens")
