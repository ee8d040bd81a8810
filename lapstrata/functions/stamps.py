"""Audit timestamps propagated with each row across layers. All are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

DELIVERED_AT = "delivered_at"
INGESTED_AT = "ingestion_timestamp"
PROCESSED_AT = "processed_timestamp"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def parse_stamp(text: str) -> datetime:
    """Read ISO 8601 text, such as ``2024-03-01 06:00`` or ``20240301T060000``, as UTC."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def stamp_literal(stamp: datetime) -> str:
    """Build a SQL timestamp literal. Unlike ``lit``, it is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{stamp.isoformat()}'"


def timestamp_in(column: str, timestamps: Iterable[datetime]) -> str:
    """Build an IN predicate on timestamp literals, which Spark pushes down to the scan."""
    literals = ", ".join(map(stamp_literal, timestamps))
    return f"{column} IN ({literals})" if literals else "false"


def timestamp_position(column: str, timestamps: Iterable[datetime]) -> str:
    """Build SQL for the 1-based index of ``column`` in ``timestamps``, which must not be empty."""
    cases = (
        f"WHEN {stamp_literal(ts)} THEN {index}"
        for index, ts in enumerate(timestamps, 1)
    )
    return f"CASE {column} {' '.join(cases)} END"
