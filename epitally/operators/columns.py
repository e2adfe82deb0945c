"""Bulk column renaming and type conversion for wide tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from epitally.functions.dates import parse_date
from epitally.functions.numbers import (
    SUPPRESSED_VALUE,
    missing_to_null,
    to_count,
    to_number,
)
from epitally.functions.text import clean_names

_PARSERS_BY_TYPE: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "double": to_number,
    "bigint": lambda text: to_count(to_number(text)),
    "date": parse_date,
}


def map_columns(
    df: DataFrame,
    function: Callable[[Column], Column],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Apply ``function`` to each of the given columns, or to all columns by default."""
    names = df.columns if columns is None else columns
    return df.withColumns({name: function(_quoted_column(name)) for name in names})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to ``string``, ``double``, ``bigint`` or ``date``; bad values become null.

    Unlike a plain cast, this parses ``12.0`` as the count 12 and ``3/15/20`` as a date.
    """
    return df.withColumns(
        {
            name: _PARSERS_BY_TYPE[dtype](_quoted_column(name).cast("string"))
            for name, dtype in types.items()
        }
    )


def sentinel_to_null(df: DataFrame, sentinel: float = SUPPRESSED_VALUE) -> DataFrame:
    """Replace the sentinel and NaN with null in every numeric column."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return map_columns(df, lambda value: missing_to_null(value, sentinel), numeric_cols)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Give every column a unique snake_case name, using the same normalization as feed headers."""
    # The optimizer evaluates this over a literal row without running a job.
    headers = df.sparkSession.sql("VALUES (0)").select(clean_names(lit(df.columns)))
    return df.toDF(*headers.first()[0])


def rename_matching(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rename columns by regular expression substitution."""
    return df.toDF(*[re.sub(pattern, replacement, name) for name in df.columns])


def _quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")
