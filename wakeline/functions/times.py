"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.text import to_column

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_us(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to whole epoch milliseconds. Naive datetimes are treated as UTC."""
    return epoch_us(dt) // 1000


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_us(dt)))


def floor_div(value: Column | str, width: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    value = to_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(width)), F.lit(width))


def ceil_div(value: Column | str, width: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards positive infinity."""
    return floor_div(to_column(value) - 1, width) + 1


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def format_iso_instant(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-03-28T04:05:00Z``, with fractional seconds only if they are nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))
