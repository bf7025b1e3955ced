"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_UNITS = {
    "second": 1_000_000, "seconds": 1_000_000,
    "minute": 60_000_000, "minutes": 60_000_000,
    "hour": 3_600_000_000, "hours": 3_600_000_000,
    "day": MICROS_PER_DAY, "days": MICROS_PER_DAY,
}


def duration_micros(text: str) -> int:
    """'5 minutes' -> microseconds. Accepts second, minute, hour and day units."""
    parts = text.strip().split()
    if len(parts) != 2 or parts[1].lower() not in _UNITS:
        raise ValueError(f"unsupported duration: {text!r}")
    n = int(parts[0])
    if n <= 0:
        raise ValueError(f"duration must be positive: {text!r}")
    return n * _UNITS[parts[1].lower()]


def floor_time(ts: Column, step_micros: int) -> Column:
    """Start of the epoch-aligned step holding ``ts`` (UTC, any session zone)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_seconds(ts: Column) -> Column:
    return floor_time(ts, 1_000_000)
