"""Date and TIMESTAMP_NTZ helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is converted to midnight on that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(ts: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    ts = as_column(ts)
    return (ts >= timestamp_ntz_literal(start)) & (
        ts < timestamp_ntz_literal(end + timedelta(days=1))
    )


def to_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(to_date(ts), "month")


def format_year_month(ts: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.date_format(to_date(ts), "yyyy-MM")


def weekday_number(ts: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(to_date(ts)) - 1


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, e.g. 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, returning null on overflow."""
    return F.try_add(
        timestamp_ntz_literal(_EPOCH),
        F.try_multiply(F.expr("INTERVAL 1 SECOND"), seconds),
    )


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp, interpreted as UTC, to decimal epoch seconds with microseconds."""
    days = F.unix_date(to_date(ts)).cast("bigint")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60 + F.extract(F.lit("second"), ts)
