"""UTC timestamp arithmetic. Nothing here depends on the session time zone or the current time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions import ColumnOrName, as_column

DAY = timedelta(days=1)
QUARTER_HOUR = timedelta(minutes=15)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# The end of year 9999. Larger values are not valid timestamps and could overflow when converted.
MAX_EPOCH_SECONDS = 253_402_300_799


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.when(
        as_column(seconds).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add ``offset``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(offset))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_microseconds(
        timedelta(minutes=1)
    )


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(interval))))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def format_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in ``time_zone``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return (
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ntz)
        .cast("string")
        .substr(1, 16)
    )


def since(
    timestamp: ColumnOrName, run_time: ColumnOrName, lookback: timedelta
) -> Column:
    """Check whether ``timestamp`` is at or after ``run_time - lookback``, with no upper bound. Null never matches."""
    return as_column(timestamp) >= shift_time(run_time, -lookback)


def is_within_lookback(
    timestamp: ColumnOrName, run_time: ColumnOrName, lookback: timedelta
) -> Column:
    """Check whether ``timestamp`` is in the ``lookback`` window ending at ``run_time``, inclusive of both bounds."""
    return since(timestamp, run_time, lookback) & (
        as_column(timestamp) <= as_column(run_time)
    )


def null_if_epoch_date(timestamp: ColumnOrName) -> Column:
    """Replace timestamps on 1970-01-01 with null. Devices use that date as a sentinel for "never"."""
    return F.when(utc_date(timestamp) != F.lit(EPOCH.date()), as_column(timestamp))
