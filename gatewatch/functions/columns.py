"""Scalar column expressions: trimming, agent tokens, local time and percentages.

Local times are ``timestamp_ntz`` wall-clock values. All arithmetic on them
goes through epoch seconds of the wall clock read as UTC, which Spark
computes without consulting the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\f\r"
_ISO_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_COMPACT_TIME = r"^\d{14}$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def agent_details(agent: Column) -> Column:
    """A user agent's text from the first ``(`` to the next ``)``, or an empty text if it has no such part."""
    opening = F.instr(agent, "(")
    behind = F.substring(agent, opening + 1, F.length(agent))
    without = (opening == 0) | ~behind.contains(")")
    return F.when(without, "").otherwise(F.substring_index(behind, ")", 1))


def agent_tokens(agent: Column) -> Column:
    """Tokens of a user agent's first parenthesised part.

    The text of :func:`agent_details` is split on ``;``, each token trimmed,
    and empty tokens dropped. Agents without such a part give an empty array.
    """
    return F.array_remove(F.transform(F.split(agent_details(agent), ";", -1), strip_ws), "")


def iso_time_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyyMMddHHmmss`` in the first of these forms; null for anything else."""
    return F.when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_COMPACT_TIME),
        F.concat(
            F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"),
            F.substring(text, 7, 2), F.lit(" "), F.substring(text, 9, 2), F.lit(":"),
            F.substring(text, 11, 2), F.lit(":"), F.substring(text, 13, 2),
        ),
    )


def iso_local_time(iso: Column) -> Column:
    """The ``timestamp_ntz`` of a text from :func:`iso_time_text`; impossible dates and times give null."""

    def part(start: int, length: int) -> Column:
        return F.substring(iso, start, length).cast("int")

    sec = part(18, 2)
    return F.when(
        sec < 60,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec),
    )


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyyMMddHHmmss`` into ``timestamp_ntz``.

    Anything else, including impossible dates, gives null.
    """
    return iso_local_time(iso_time_text(text))


def epoch_seconds_local(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall clock."""
    days = F.unix_date(ts.cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def floor_window(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds wall clock ``ts``.

    Windows are aligned on multiples of ``seconds`` since 1970-01-01 00:00.
    The result stays a ``timestamp_ntz``.
    """
    offset = F.pmod(epoch_seconds_local(ts), F.lit(seconds))
    fraction = F.date_part(F.lit("SECOND"), ts) - F.second(ts)
    return ts - F.make_dt_interval(secs=offset + fraction)


def clock_digits(ts: Column, length: int) -> Column:
    """The first ``length`` digits of a ``timestamp_ntz`` written ``yyyyMMddHHmmss``."""
    return F.substring(F.regexp_replace(ts.cast("string"), "[- :]", ""), 1, length)


def local_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a wall-clock ``timestamp_ntz`` read as UTC."""
    return epoch_seconds_local(ts) * 1000


def pct(n: Column, d: Column) -> Column:
    """Percentage ``100 n / d`` rounded half-up to two places, exactly.

    It is 0 when either side is 0 or null. Integer arithmetic avoids the
    binary rounding of ``round(100.0 * n / d, 2)``.
    """
    n = n.cast("long")
    d = d.cast("long")
    exact = F.floor((F.lit(20000) * n + d) / (F.lit(2) * d)) / F.lit(100.0)
    return F.when((n == 0) | (d == 0) | n.isNull() | d.isNull(), F.lit(0.0)).otherwise(exact).cast("double")


def whole_json(text: Column) -> Column:
    """``text`` parsed as one JSON document, followed by its length, in an array; see :func:`is_json_object`.

    The parser stops after the first value. The length behind it shows whether that value was the whole text.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.length(text).cast("string"), F.lit('"]')))


def is_json_object(parsed: Column, text: Column) -> Column:
    """Whether ``text``, parsed by :func:`whole_json`, is a JSON object and nothing else."""
    alone = (F.try_variant_get(parsed, "$[1]", "string") == F.length(text).cast("string")) & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(alone & text.rlike(r"^\s*\{"), F.lit(False))
