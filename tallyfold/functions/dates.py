"""Calendar helpers and column expressions for date lists (distinct dates, sorted descending)."""

import calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_union,
    arrays_zip,
    coalesce,
    datediff,
    dayofmonth,
    get,
    last_day,
    lit,
    size,
    sort_array,
)

ONE_DAY = timedelta(days=1)


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if `end` is earlier."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]


def find_contiguous_ranges(days: Iterable[date]) -> list[tuple[date, date]]:
    """Return the inclusive (start, end) of each run of consecutive days, in ascending order."""
    days = set(days)
    starts = sorted(day for day in days if day - ONE_DAY not in days)
    ends = sorted(day for day in days if day + ONE_DAY not in days)
    return list(zip(starts, ends, strict=True))


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month that overlaps `start` to `end` inclusive."""
    return sorted({day.replace(day=1) for day in day_range(start, end)})


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def is_in_range(
    value: Column, start: date | int | None, end: date | int | None
) -> Column:
    """Check that `value` is non-null and within the inclusive bounds. None means unbounded."""
    condition = value.isNotNull()
    if start is not None:
        condition &= value >= lit(start)
    if end is not None:
        condition &= value <= lit(end)
    return condition


def days_in_month(day: Column) -> Column:
    """Return the number of days in the month containing `day`."""
    return dayofmonth(last_day(day))


def empty_date_array() -> Column:
    """Return an empty date list."""
    return array().cast("array<date>")


def sort_dates_desc(dates: Column) -> Column:
    """Sort an array of dates in descending order."""
    return sort_array(dates, asc=False)


def filter_dates_as_of(dates: Column, as_of: Column | date) -> Column:
    """Filter a date list to the dates on or before `as_of`."""
    return F.filter(dates, lambda day: day <= lit(as_of))


def union_dates(left: Column, right: Column) -> Column:
    """Return the union of two date lists, treating a null list as empty."""
    return sort_dates_desc(
        array_union(
            coalesce(left, empty_date_array()), coalesce(right, empty_date_array())
        )
    )


def split_date_runs(dates: Column, max_gap: int) -> Column:
    """Split a date list into runs wherever adjacent dates are more than `max_gap` days apart.

    Returns an array of (first_day, last_day, next_day) structs, newest run first. `next_day` is
    the first day of the following run, or null for the newest run.
    """

    def is_boundary(later: Column, earlier: Column) -> Column:
        return coalesce(datediff(later, earlier) > max_gap, lit(True))

    first_days = F.filter(
        dates, lambda day, index: is_boundary(day, get(dates, index + 1))
    )
    last_days = F.filter(
        dates, lambda day, index: is_boundary(get(dates, index - 1), day)
    )
    next_days = F.slice(
        array_prepend(first_days, lit(None).cast("date")), 1, size(last_days)
    )
    return arrays_zip(
        first_days.alias("first_day"),
        last_days.alias("last_day"),
        next_days.alias("next_day"),
    )
