"""Time bucketing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS, DAY_MS


def truncate_toward_zero(ms: Column, width: int) -> Column:
    """Start of the ``width``-wide bucket holding ``ms``, rounding toward zero.

    ``ms - ms % width`` never overflows, and Spark's remainder takes the sign
    of the dividend, so -1 falls in bucket 0 just as integer division would.
    """
    return ms - ms % F.lit(width)


def hour_bucket(ms: Column, width: int = BUCKET_MS) -> Column:
    """Epoch-aligned tumbling bucket of an epoch-millisecond column."""
    return truncate_toward_zero(ms, width)


def day_start(ms: Column) -> Column:
    """Start of the UTC day holding an epoch-millisecond column."""
    return truncate_toward_zero(ms, DAY_MS)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (time-zone independent)."""
    return F.unix_millis(ts)


def ntz_epoch_ms(ts: Column) -> Column:
    """Whole milliseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, truncated."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_hour(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC hour, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - seconds % F.lit(3600))
