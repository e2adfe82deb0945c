"""Date expressions for strings, headers and timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    next_day,
    regexp_replace,
    unix_millis,
    when,
)

from epitally.functions.core import ColumnOrName, as_column

_MILLIS_PER_DAY = 86_400_000
_MILLIS_TO_YEAR_10000 = 253_402_300_800_000
_FULL_YEAR = "(?!0000)[0-9]{4}"


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_millis_to_date(unix_millis(instant))


def week_start(date: ColumnOrName, first_day: str = "Fri") -> Column:
    """Return the first day of the reporting week containing ``date``."""
    return date_sub(next_day(date, first_day), 7)


def parse_date(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds, ``yyyy-MM-dd`` or month/day/year; return null otherwise.

    Two-digit years are interpreted as 20xx.
    """
    text = as_column(text)
    millis = text.try_cast("bigint")
    from_millis = when(millis < _MILLIS_TO_YEAR_10000, _epoch_millis_to_date(millis))
    return (
        when(text.rlike(r"^[0-9]+\z"), from_millis)
        .when(
            text.rlike(rf"^{_FULL_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
        )
        .otherwise(_parse_month_day_year(text, prefix="", separator="/"))
    )


def date_from_header(name: ColumnOrName) -> Column:
    """Parse the month_day_year suffix of a cleaned header like ``d_06_15_2020`` or ``x1_2_21``."""
    return _parse_month_day_year(as_column(name), prefix=".*?(?<![0-9])", separator="_")


def _epoch_millis_to_date(millis: Column) -> Column:
    return date_from_unix_date(floor(millis / _MILLIS_PER_DAY).cast("int"))


def _parse_month_day_year(text: Column, prefix: str, separator: str) -> Column:
    month_day = f"^{prefix}([0-9]{{1,2}}){separator}([0-9]{{1,2}}){separator}"
    long_pattern = rf"{month_day}({_FULL_YEAR})\z"
    short_pattern = rf"{month_day}([0-9]{{2}})\z"
    iso = when(
        text.rlike(long_pattern), regexp_replace(text, long_pattern, "$3-$1-$2")
    ).when(text.rlike(short_pattern), regexp_replace(text, short_pattern, "20$3-$1-$2"))
    return iso.try_cast("date")
