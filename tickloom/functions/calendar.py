"""Date, timestamp and rebalance schedule expressions, independent of the session time zone."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig

_WEEKLY = ("W-MON", "W-TUE", "W-WED", "W-THU", "W-FRI", "W-SAT", "W-SUN")

REBALANCE_FREQUENCIES = ("D", "B", *_WEEKLY, "MS", "ME")
"""Daily, business days, weekly on a given day, month start and month end."""

MARKET_TIME_ZONE = "America/New_York"
MARKET_CLOSE_HOUR = 16

_MILLIS_PER_DAY = 86_400_000

# 0001-01-01 and 9999-12-31 as days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896

# An ISO 8601 timestamp with seconds and an offset. Spark's cast alone also accepts partial forms.
_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp, returning null for any other input."""
    return F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def epoch_millis_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_day = F.floor(millis / _MILLIS_PER_DAY)
    return F.date_from_unix_date(
        F.when(epoch_day.between(_FIRST_DAY, _LAST_DAY), epoch_day).cast("int")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_millis_date(F.unix_millis(instant))


def first_close_date(instant: Column) -> Column:
    """Return the first calendar date whose market close time is at or after ``instant``."""
    day = utc_date(instant)
    time_parts = [F.lit(MARKET_CLOSE_HOUR), F.lit(0), F.lit(0), F.lit(MARKET_TIME_ZONE)]
    close_ts = F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), *time_parts
    )
    return F.date_add(day, (instant > close_ts).cast("int"))


def is_weekend(date: Column) -> Column:
    """Check whether ``date`` is a Saturday or a Sunday."""
    return F.weekday(date) >= _WEEKLY.index("W-SAT")


def is_rebalance_day(date: Column, frequency: Column | str) -> Column:
    """Check whether ``date`` is on the schedule named by one of ``REBALANCE_FREQUENCIES``."""
    if isinstance(frequency, Column):
        conditions = [
            (frequency == name) & is_rebalance_day(date, name)
            for name in REBALANCE_FREQUENCIES
        ]
        return functools.reduce(operator.or_, conditions)
    if frequency in _WEEKLY:
        return F.weekday(date) == _WEEKLY.index(frequency)
    match frequency:
        case "D":
            return date.isNotNull()
        case "B":
            return ~is_weekend(date)
        case "MS":
            return F.dayofmonth(date) == 1
        case "ME":
            return date == F.last_day(date)
    supported = ", ".join(REBALANCE_FREQUENCIES)
    raise InvalidConfig(
        f"unknown rebalance frequency {frequency!r}; use one of {supported}"
    )


def next_rebalance_day(date: Column, frequency: str) -> Column:
    """Return the first rebalance date after ``date``. Every schedule has one within 31 days."""
    candidate_dates = days_between(F.date_add(date, 1), F.date_add(date, 31))
    return F.array_min(
        F.filter(candidate_dates, lambda day: is_rebalance_day(day, frequency))
    )


def days_between(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of every ``step``-th date in ``[start, end]``, or null for an empty range."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start), F.lit(step))
    return F.when(
        start <= end, F.transform(offsets, lambda offset: F.date_add(start, offset))
    )
