"""Date and time arithmetic on wall-clock (`TIMESTAMP_NTZ`) columns.

`date_format`, `date_trunc` and `timestamp_diff` convert these values through the session time zone, which
shifts them by an hour if they fall in a daylight-saving gap. These functions are time zone independent.
"""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def day_literal(day: date) -> Column:
    """Return a date literal column. Unlike `lit`, this supports `date.min`."""
    return F.expr(f"DATE '{day}'")


def subtract_days(day: date, days: int) -> date:
    """Subtract `days` from a date, clamping at `date.min`."""
    return date.fromordinal(max(day.toordinal() - days, 1))


def month_bounds(month: date) -> tuple[date, date]:
    """Return the first and last day of the month containing the given date."""
    return month.replace(day=1), month.replace(
        day=monthrange(month.year, month.month)[1]
    )


def to_day(timestamp_col: str) -> Column:
    """Cast a timestamp to a date."""
    return F.expr(f"CAST({timestamp_col} AS DATE)")


def trunc_to_week(timestamp_col: str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(to_day(timestamp_col), "week")


def trunc_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(timestamp_col), "month")


def within_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    conditions = [f"{timestamp_col} IS NOT NULL"]
    if start_date > date.min:
        conditions.append(f"{timestamp_col} >= TIMESTAMP_NTZ '{start_date} 00:00:00'")
    if end_date < date.max:
        conditions.append(
            f"{timestamp_col} < TIMESTAMP_NTZ '{end_date + timedelta(days=1)} 00:00:00'"
        )
    return F.expr(" AND ".join(conditions))


def before_day(timestamp_col: str, day: date) -> Column:
    """Check whether a timestamp is before the start of `day`. Supports predicate pushdown."""
    return F.expr(f"{timestamp_col} < TIMESTAMP_NTZ '{day} 00:00:00'")


def earliest_day(timestamp_col: str) -> Column:
    """Aggregate to the minimum date, clamped to Python's date range, or `date.max` if there are no values."""
    return F.greatest(
        F.least(F.min(to_day(timestamp_col)), day_literal(date.max)),
        day_literal(date.min),
    )


def latest_day(timestamp_col: str) -> Column:
    """Aggregate to the maximum date, clamped to Python's date range, or `date.min` if there are no values."""
    return F.least(
        F.greatest(F.max(to_day(timestamp_col)), day_literal(date.min)),
        day_literal(date.max),
    )


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 (not the Unix epoch), dropping any fraction."""
    return (F.col(timestamp_col) - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert a `to_epoch_seconds` value to the timestamp at the start of that second."""
    return _epoch() + seconds.cast("interval second")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(timestamp_col).cast("timestamp_ntz") + F.hour(timestamp_col).cast(
        "interval hour"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact signed duration from `start_col` to `end_col` in fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")


def format_time(timestamp_col: str) -> Column:
    """Format the time of day as `HH:mm:ss`."""
    return F.substring(F.col(timestamp_col).cast("string"), 12, 8)


def format_timestamp(timestamp_col: str, template: str) -> Column:
    """Format a timestamp using a template of two-digit fields, such as `{day}{month}{century}{year}`."""
    fields = ("century", "year", "month", "day", "hour", "minute", "second")
    replacement = template.format(
        **{field: f"${index}" for index, field in enumerate(fields, 1)}
    )
    return F.regexp_replace(
        F.col(timestamp_col).cast("string"),
        r"^.*?(\d\d)(\d\d)-(..)-(..) (..):(..):(..).*",
        replacement,
    )
