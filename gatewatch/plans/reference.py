"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``sql/<query>.sql`` file continues the shared chain in
``sql/events.sql``, which derives accepted events with their identities,
tags and flags directly from the record format. They exist to test the
Spark plans against an independent statement of the same result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    events = (SQL_DIR / "events.sql").read_text()
    body = _body((SQL_DIR / f"{name}.sql").read_text())
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH\n{events.strip()}{joiner}{body}\n"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "events")


def reference_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_names()}
