"""Date and time helpers for ``timestamp_ntz`` values. A day is 24 hours, regardless of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    trunc,
    when,
)

MICROS_PER_DAY = 86_400_000_000

# Exceeds the supported date range (years 1 to 9999), but is small enough that adding it cannot overflow a timestamp.
MAX_INTERVAL_DAYS = 4_000_000.0


def interval(text: str) -> Column:
    """Build an interval literal from a string such as ``"30 days"``."""
    return expr(f"INTERVAL {text}")


def timestamp_ntz_lit(dt: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(dt and dt.isoformat(sep=" ")).cast("timestamp_ntz")


def days_to_interval(days: Column) -> Column:
    """Convert a non-negative number of days to an interval, rounded to the nearest microsecond."""
    clamped_days = greatest(least(days, lit(MAX_INTERVAL_DAYS)), lit(0.0))
    whole_days = floor(clamped_days)
    micros = whole_days * MICROS_PER_DAY + floor(
        (clamped_days - whole_days) * MICROS_PER_DAY + 0.5
    )
    return interval("1 microsecond") * micros


def null_if_out_of_range(ts: Column) -> Column:
    """Replace timestamps after the year 9999 with null."""
    return when(ts <= timestamp_ntz_lit(datetime.max), ts)


def clamp_timestamp(ts: Column | str) -> Column:
    """Clamp a timestamp to the years 1 to 9999. Null maps to the lower bound."""
    return least(
        greatest(ts, timestamp_ntz_lit(datetime.min)), timestamp_ntz_lit(datetime.max)
    )


def to_month_index(dt: date) -> int:
    """Return the number of months since January of year 0."""
    return dt.year * 12 + dt.month - 1


def from_month_index(month_index: int) -> date:
    """Return the first day of the month for an index produced by ``to_month_index``."""
    return date(month_index // 12, month_index % 12 + 1, 1)


def day_of(ts_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(ts_col).cast("date")


def month_of(ts_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return trunc(day_of(ts_col), "month")


def week_of(ts_col: str) -> Column:
    """Truncate a timestamp column to the first day of the week (Monday)."""
    return trunc(day_of(ts_col), "week")


def ceil_hours(duration: Column) -> Column:
    """Round an interval up to a whole number of hours, with a minimum of zero."""
    padded = duration + interval("1 hour") - interval("1 microsecond")
    return greatest(call_function("div", padded, interval("1 hour")), lit(0))


def interval_to_micros(duration: Column) -> Column:
    """Convert an interval to an integer number of microseconds."""
    return call_function("div", duration, interval("1 microsecond"))


def interval_to_days(duration: Column) -> Column:
    """Convert an interval to a fractional number of days."""
    return interval_to_micros(duration) / MICROS_PER_DAY
