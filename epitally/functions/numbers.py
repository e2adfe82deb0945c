"""Numeric parsing for untrusted strings, and arithmetic that returns null instead of raising."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, try_add, try_divide, when

from epitally.functions.core import ColumnOrName, as_column

RATE_BASE = 100_000

# Sentinel used in the hospital file for values suppressed as too small to publish.
SUPPRESSED_VALUE = -999999

_DECIMAL_TEXT = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; return null if invalid.

    Stricter than a cast, which would also accept ``NaN``, ``Infinity`` and ``12d``.
    """
    text = as_column(text)
    return when(text.rlike(_DECIMAL_TEXT), text.cast("double"))


def to_count(value: ColumnOrName) -> Column:
    """Truncate a number to a bigint; return null on overflow."""
    return as_column(value).try_cast("bigint")


def count_or_zero(value: ColumnOrName) -> Column:
    """Apply ``to_count`` and replace null with 0."""
    return coalesce(to_count(value), lit(0))


def missing_to_null(value: ColumnOrName, sentinel: float = SUPPRESSED_VALUE) -> Column:
    """Replace NaN and the sentinel value with null."""
    value = as_column(value)
    return when((value != sentinel) & ~isnan(value), value)


def floor_at_zero(value: ColumnOrName) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < 0, 0).otherwise(value)


def add_measures(*values: ColumnOrName) -> Column:
    """Sum the columns; return null if any input is null or the sum overflows."""
    return reduce(try_add, map(as_column, values))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns; return null if the denominator is 0 or the result is NaN."""
    return nanvl(try_divide(numerator, denominator), lit(None))


def per_capita(
    value: ColumnOrName, population: ColumnOrName, base: int = RATE_BASE
) -> Column:
    """Return the rate per ``base`` residents, or null if the population is null or 0."""
    return try_divide(value, population) * base


def percent_to_fraction(percent: ColumnOrName) -> Column:
    """Convert a percentage (0 to 100) to a fraction (0 to 1)."""
    return as_column(percent) / 100


def to_exact_decimal(count: ColumnOrName) -> Column:
    """Cast a count to decimal to avoid rounding and overflow in multiplication."""
    return as_column(count).cast("decimal(20,0)")
