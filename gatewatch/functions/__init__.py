"""Column expressions shared by the operators; all run inside the JVM."""

from gatewatch.functions.columns import (
    agent_tokens,
    epoch_seconds_local,
    floor_window,
    parse_local_time,
    pct,
    strip_ws,
)
from gatewatch.functions.params import decode_media_query, decode_query

__all__ = [
    "agent_tokens",
    "decode_media_query",
    "decode_query",
    "epoch_seconds_local",
    "floor_window",
    "parse_local_time",
    "pct",
    "strip_ws",
]
