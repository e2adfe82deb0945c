"""Window functions for time series.

A series has one row per date, so a window partition is bounded by the number of dates regardless
of table size. Window frames count rows, not days, so they span gaps in the dates. A sum that
overflows returns null, so that one extreme count cannot fail the job for every series.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    last,
    try_subtract,
    try_sum,
    when,
)

from epitally.functions.core import ColumnOrName
from epitally.functions.numbers import floor_at_zero

DAYS_PER_WEEK = 7


def series_window(*keys: ColumnOrName, order: str = "date") -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by the date column ``order``."""
    return Window.partitionBy(*keys).orderBy(order)


def value_at_day_offset(value: ColumnOrName, series: WindowSpec, days: int) -> Column:
    """Return the value exactly ``days`` later (earlier if negative), or null if there is no row.

    The series must be ordered by a day number, such as ``unix_date``.
    """
    return F.max(value).over(series.rangeBetween(days, days))


def delta(value: ColumnOrName, series: WindowSpec) -> Column:
    """Return the signed change from the previous row; null on the first row or on overflow."""
    return try_subtract(value, lag(value).over(series))


def increase(value: ColumnOrName, series: WindowSpec) -> Column:
    """Return ``delta`` floored at 0, so that a corrected total does not yield negative cases."""
    return floor_at_zero(delta(value, series))


def rolling_sum(
    value: ColumnOrName, series: WindowSpec, rows: int = DAYS_PER_WEEK
) -> Column:
    """Return the sum over a trailing window; null unless it has ``rows`` non-null values."""
    window = series.rowsBetween(1 - rows, Window.currentRow)
    return when(count(value).over(window) == rows, try_sum(value).over(window))


def rolling_mean(
    value: ColumnOrName, series: WindowSpec, rows: int = DAYS_PER_WEEK
) -> Column:
    """Return the mean over a trailing window; null unless it has ``rows`` non-null values."""
    return rolling_sum(value, series, rows) / rows


def running_total(
    value: ColumnOrName, series: WindowSpec, skip_nulls: bool = False
) -> Column:
    """Return the cumulative sum; null from the first null onward unless ``skip_nulls`` is set."""
    window = _cumulative_window(series)
    total = try_sum(value).over(window)
    return total if skip_nulls else when(bool_and(isnotnull(value)).over(window), total)


def forward_fill(value: ColumnOrName, series: WindowSpec) -> Column:
    """Return the latest non-null value up to and including the current row."""
    return last(value, ignorenulls=True).over(_cumulative_window(series))


def run_number(date: ColumnOrName, series: WindowSpec, max_gap_days: int = 1) -> Column:
    """Number the runs of a series from 0; a date gap over ``max_gap_days`` starts a new run."""
    gap_days = datediff(date, lag(date).over(series))
    return count_if(gap_days > max_gap_days).over(_cumulative_window(series))


def _cumulative_window(series: WindowSpec) -> WindowSpec:
    return series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
