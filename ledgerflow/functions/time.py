"""Time arithmetic on epoch numbers, independent of the session time zone.

All floors are taken on the UTC epoch, so an hour, a day or a 400 ms bucket
means the same thing whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column | str, n: int) -> Column:
    """Integer division rounding toward minus infinity (as SQL ``div`` does for
    non-negative operands, but also right for negative ones)."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds, rounded down (a pre-1970 time rounds away from zero)."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_MILLI)


def floor_time(ts: Column | str, micros: int) -> Column:
    """Floor a timestamp to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def truncate_to_hour(ts: Column | str) -> Column:
    """Start of the UTC hour: 00:59:59.999999 belongs to 00:00, 01:00 to 01:00."""
    return floor_time(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def time_bucket(ts: Column | str, size_ms: int) -> Column:
    """Bucket index ``floor(epoch_ms / size_ms)``: an index, not a time."""
    return floor_div(epoch_millis(ts), size_ms)
