"""Timestamp helpers. All tables store timestamps as timezone-naive UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: str | date) -> Column:
    """Convert an ISO date or datetime to a UTC `timestamp_ntz` literal.

    The result is independent of the session and system time zones.
    """
    parsed = datetime.fromisoformat(str(value))
    if parsed.tzinfo:
        parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")
