"""Decoding of request parameters into ``map<string,string>``.

Query strings use ``&`` and ``;`` as separators, ``+`` for a space and
``%XX`` escapes of UTF-8 bytes. A ``%`` that does not start an escape is kept
literally. A bare key has a null value, and a later duplicate key replaces an
earlier one. Text whose escapes do not form valid UTF-8 yields an empty map.

Media requests put a JSON object in their ``parameters`` key, which replaces
the whole map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewatch.functions.columns import is_json_object, whole_json

_REPLACEMENT_CHAR = "�"
_ENCODED_REPLACEMENT = "(?i)%EF%BF%BD"


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _url_text(c: Column) -> Column:
    """Decode one key or value; a stray ``%`` stays literal.

    Text without ``%`` or ``+`` decodes to itself, so only escaped text
    pays for the regular expression and the decoder.
    """
    needs_decoding = c.contains("%") | c.contains("+")
    escaped = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.when(needs_decoding, F.try_url_decode(escaped)).otherwise(c)


def _split_pair(p: Column) -> Column:
    value = F.when(p.contains("="), F.substring(p, F.instr(p, "=") + 1, F.length(p)))
    return F.struct(F.substring_index(p, "=", 1).alias("k"), value.alias("v"))


def _plain_pair(p: Column) -> Column:
    """The key and value of a piece that has nothing to decode."""
    pair = _split_pair(p)
    return F.struct(pair["k"].alias("k"), pair["v"].alias("v"), F.lit(False).alias("bad"))


def _with_decoded(pair: Column) -> Column:
    return F.struct(pair["k"].alias("k"), pair["v"].alias("v"), _url_text(pair["k"]).alias("dk"), _url_text(pair["v"]).alias("dv"))


def _checked_pair(pair: Column) -> Column:
    """Keep the decoded key and value of a pair, and flag text that was not valid UTF-8."""
    k, v, dk, dv = pair["k"], pair["v"], pair["dk"], pair["dv"]
    bad = (
        dk.isNull()
        | (v.isNotNull() & dv.isNull())
        | F.coalesce(_has_bad_utf8(k, dk), F.lit(False))
        | F.coalesce(_has_bad_utf8(v, dv), F.lit(False))
    )
    return F.struct(dk.alias("k"), dv.alias("v"), bad.alias("bad"))


def _last_wins(entries: Column) -> Column:
    """Map from (k, v[, ...]) entries, keeping the last value of a repeated key.

    The quadratic de-duplication runs only for the rare strings that repeat
    a key.
    """
    deduped = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["k"] == e["k"]),
    )
    unique = F.size(F.array_distinct(entries["k"])) == F.size(entries)
    return F.when(unique, F.map_from_arrays(entries["k"], entries["v"])).otherwise(
        F.map_from_arrays(deduped["k"], deduped["v"])
    )


def _has_bad_utf8(raw: Column, decoded: Column) -> Column:
    """True when percent escapes did not decode to valid UTF-8.

    The JVM decoder puts U+FFFD in the place of malformed bytes, so input is bad
    if there are more of them than the raw text contains or encodes.
    """
    own = F.regexp_count(raw, F.lit(f"{_REPLACEMENT_CHAR}|{_ENCODED_REPLACEMENT}"))
    return decoded.contains(_REPLACEMENT_CHAR) & (F.regexp_count(decoded, F.lit(_REPLACEMENT_CHAR)) > own)


def query_entries(raw: Column) -> Column:
    """Decoded (k, v, bad) pieces of a query string, in order, duplicates kept.

    ``bad`` marks a piece whose escapes are not valid UTF-8. Compute this
    once per row and build maps from the resulting column with
    :func:`query_map` or :func:`media_map`. Splitting, decoding and checking
    are passes of their own, so that no piece is decoded more than once.
    A query string without escapes is only split.
    """
    text = F.replace(F.coalesce(raw, F.lit("")), F.lit(";"), F.lit("&"))
    parts = F.array_remove(F.split(text, "&", -1), "")
    decoded = F.transform(F.transform(F.transform(parts, _split_pair), _with_decoded), _checked_pair)
    return F.when(raw.contains("%") | raw.contains("+"), decoded).otherwise(F.transform(parts, _plain_pair))


def _any_bad(entries: Column) -> Column:
    return F.exists(entries, lambda e: e["bad"])


def query_map(entries: Column) -> Column:
    """The query map from :func:`query_entries`; empty when any piece is bad."""
    return F.when(_any_bad(entries), _empty_map()).otherwise(_last_wins(entries))


def decode_query(raw: Column) -> Column:
    """Query string to ``map<string,string>`` (gateway and login requests)."""
    return query_map(query_entries(raw))


def media_map(entries: Column) -> Column:
    """Media parameters from :func:`query_entries`.

    A JSON object in the first ``parameters`` piece replaces the whole map;
    any other value there gives an empty map. Without such a piece the
    query map is used.
    """
    json_pieces = F.filter(entries, lambda e: e["k"] == "parameters")
    text = F.try_element_at(json_pieces, F.lit(1))["v"]
    is_object = is_json_object(whole_json(text), text)
    as_text = F.from_json(text, "map<string,string>")
    replaced = F.when(is_object, F.coalesce(as_text, _empty_map())).otherwise(_empty_map())
    return (
        F.when(_any_bad(entries), _empty_map())
        .when(F.size(json_pieces) > 0, replaced)
        .otherwise(_last_wins(entries))
    )


def decode_media_query(raw: Column) -> Column:
    """Media parameters from a raw query string; see :func:`media_map`."""
    return media_map(query_entries(raw))
