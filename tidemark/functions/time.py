"""Clock conversions that never depend on the session time zone.

Every time computation here works on epoch microseconds, so a candle's minute,
a UTC day or a calendar month comes out the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of epoch milliseconds a Spark TIMESTAMP can hold (years 1 to 9999).
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999

_US_PER_DAY = 86_400_000_000


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when absent or out of range."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(ms))


def ts_to_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)


def floor_ts(ts: Column, step_us: int) -> Column:
    """Start of the epoch-aligned interval of ``step_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """Midnight UTC of the first day of the calendar month holding ``ts``."""
    first = F.trunc(utc_date(ts), "MM")
    return F.timestamp_seconds(F.unix_date(first).cast("bigint") * F.lit(86_400))


def interval_us(text: str) -> int:
    """Length in microseconds of a duration such as ``"1 minute"`` or ``"10 seconds"``."""
    units = {
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": _US_PER_DAY,
        "week": 7 * _US_PER_DAY,
    }
    amount, unit = text.split()
    unit = unit.rstrip("s")
    return int(float(amount) * units[unit])
