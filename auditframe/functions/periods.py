"""Calendar month helpers. A *period* is a month encoded as the integer yyyyMM."""

import calendar
import operator
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    isnotnull,
    lit,
    timestamp_add,
    trunc,
    unix_micros,
)

_MAX_RANGES = 24


def is_period(number: int) -> bool:
    """Check whether a number is a valid yyyyMM period."""
    year, month = divmod(number, 100)
    return 1 <= year <= 9999 and 1 <= month <= 12


def period_bounds(period: int) -> tuple[date, date]:
    """Return the first and last day of a period."""
    if not is_period(period):
        raise ValueError(f"{period} is not a month in the form yyyyMM")
    year, month = divmod(period, 100)
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])


def previous_period(today: date | None = None) -> int:
    """Return the period before the one containing ``today``."""
    last_day = (today or date.today()).replace(day=1) - timedelta(days=1)
    return last_day.year * 100 + last_day.month


def to_utc_wall_time(now: datetime | None = None) -> Column:
    """Return ``now`` as a UTC ``timestamp_ntz``, defaulting to the query start time."""
    instant = lit(now.replace(tzinfo=now.tzinfo or timezone.utc)) if now else F.now()
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def collect_periods(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct values of the ``period`` column, skipping invalid periods."""
    distinct_periods = (
        df.filter("period BETWEEN 101 AND 999912").select("period").distinct()
    )
    return sorted(
        period for (period,) in distinct_periods.collect() if is_period(period)
    )


def to_period(date_col: Column | str) -> Column:
    """Return the period of a date or timestamp."""
    return F.year(date_col) * 100 + F.month(date_col)


def previous_month_start(date_col: Column | str) -> Column:
    """Return the first day of the month before the one containing ``date_col``."""
    return add_months(trunc(date_col, "month"), -1)


def is_in_periods(date_col: str, periods: Iterable[int] | None) -> Column:
    """Check whether a date column falls in one of the periods; ``None`` matches any non-null date.

    Uses range predicates on the raw column, which are pushed down to skip Parquet row groups. With
    too many disjoint ranges, falls back to one bounding range plus an ``isin`` filter.
    """
    if periods is None:
        return isnotnull(date_col)
    periods = sorted(set(periods))
    ranges: list[tuple[date, date]] = []
    for start, end in map(period_bounds, periods):
        if ranges and (start - ranges[-1][1]).days == 1:
            start = ranges.pop()[0]
        ranges.append((start, end))
    if len(ranges) > _MAX_RANGES:
        in_bounding_range = col(date_col).between(str(ranges[0][0]), str(ranges[-1][1]))
        return in_bounding_range & to_period(date_col).isin(periods)
    predicates = (col(date_col).between(str(start), str(end)) for start, end in ranges)
    return reduce(operator.or_, predicates, lit(False))


def period_like(period: str, pattern: str) -> Column:
    """Match a period column against a LIKE pattern such as ``'201908'`` or ``'2019%'``.

    A plain integer pattern becomes an integer comparison, which prunes partitions and row groups.
    """
    if pattern.isdecimal() and str(int(pattern)) == pattern:
        return col(period) == int(pattern)
    return col(period).cast("string").like(pattern)
