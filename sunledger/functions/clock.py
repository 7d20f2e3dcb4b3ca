"""Wall-clock date and time arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert TIMESTAMP_NTZ values through the session time zone,
which gives incorrect results around DST transitions. These helpers use interval arithmetic, which is unaffected.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    trunc,
    year,
)

# Timestamp resolution. Adding it converts an exclusive lower bound to an inclusive one.
ONE_MICROSECOND = timedelta(microseconds=1)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(date(1970, 1, 1)) + lit(ONE_MICROSECOND) * as_column(
        micros
    )


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the time since midnight as an interval."""
    return as_column(timestamp) - date_of(timestamp).cast("timestamp_ntz")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(date_of(timestamp), "month")


def year_and_month(timestamp: ColumnOrName) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a timestamp or date."""
    return [year(timestamp).alias("year"), month(timestamp).alias("month")]


def period() -> Column:
    """Return the first day of the month given by the ``year`` and ``month`` columns."""
    return make_date("year", "month", lit(1))


def month_index() -> Column:
    """Combine ``year`` and ``month`` into a single index in which consecutive months differ by 1."""
    return col("year").cast("long") * 12 + col("month")


def day_of_month_bitmask(timestamp: ColumnOrName) -> Column:
    """Return a bitmask with only the day-of-month bit set, so a set of days can be aggregated into one value."""
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(timestamp))


def interval_to_seconds(duration: Column) -> Column:
    """Convert an interval to fractional seconds with microsecond precision."""
    return duration.cast("decimal(18,6)").cast("double")


def interval_to_hours(duration: Column) -> Column:
    return interval_to_seconds(duration) / 3600


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return interval_to_hours(as_column(end) - as_column(start))


def add_hours(timestamp: ColumnOrName, hours: ColumnOrName) -> Column:
    return as_column(timestamp) + lit(timedelta(hours=1)) * as_column(hours)


def time_bucket_index(timestamp: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing ``timestamp``, counted from midnight on ``date.min``."""
    whole_seconds = (as_column(timestamp) - timestamp_ntz_literal(date.min)).cast(
        "long"
    )
    return floor(whole_seconds / bucket_size.total_seconds())


def time_bucket_start(bucket_index: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket_index``."""
    return timestamp_ntz_literal(date.min) + lit(bucket_size) * as_column(bucket_index)
