"""Timestamp arithmetic in UTC.

Spark's calendar functions depend on the session time zone. These helpers use epoch offsets
instead, so a job produces the same result in any session.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, as_column, floor_div

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def wall_clock_micros(wall_clock: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ value, interpreted as UTC, to epoch microseconds."""
    seconds = (as_column(wall_clock) - F.expr(_NTZ_EPOCH)).cast("decimal(19,6)")
    return (seconds * to_micros(SECOND)).cast("bigint")


def from_epoch_millis(epoch_millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(epoch_millis, F.lit(to_micros(MILLISECOND)))
    )


def truncate_to_millis(epoch_micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp, truncated to milliseconds toward the epoch."""
    epoch_micros = as_column(epoch_micros)
    return F.timestamp_micros(epoch_micros - epoch_micros % to_micros(MILLISECOND))


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_start(ts: ColumnOrName, duration: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned period of the given duration."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(duration)))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(MILLISECOND))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(ts), to_micros(DAY)).cast("int")
    )


def iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, floored to milliseconds, e.g. `2024-03-07T08:05:00.120Z`."""
    epoch_millis = F.unix_millis(ts)
    whole_seconds = floor_div(epoch_millis, 1000).cast("interval second")
    wall_clock = (F.expr(_NTZ_EPOCH) + whole_seconds).cast("string")
    fraction = F.lpad(F.pmod(epoch_millis, 1000).cast("string"), 3, "0")
    return F.concat(
        F.replace(wall_clock, F.lit(" "), F.lit("T")), F.lit("."), fraction, F.lit("Z")
    )
