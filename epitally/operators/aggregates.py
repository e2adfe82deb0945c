"""Grouped aggregations, all of which reduce their input map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    grouping,
    lit,
    percentile_approx,
    row_number,
    when,
)

from epitally.functions.core import ColumnOrName
from epitally.functions.numbers import safe_ratio

ALL = "all"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values of a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the pooled ratio, which weights large members more than a mean of ratios does."""
    return safe_ratio(sum_or_zero(numerator), sum_or_zero(denominator))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark applies the limit within each input partition first, so even a very large group
    shuffles only a few rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", row_number().over(window)).filter(f"rank <= {limit:d}")


def best_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by ``order``, with all its columns."""
    return top_per_group(df, keys, order, 1).drop("rank")


def subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate at several named levels in one pass using grouping sets.

    ``levels`` maps a name, returned as ``level``, to the string columns it groups by in addition
    to ``within``. Columns that a level does not group by are set to ``all``.
    """
    dimensions = list(
        dict.fromkeys(column for columns in levels.values() for column in columns)
    )
    grouping_sets = [[*within, *columns] for columns in levels.values()]
    rolled_up = array(*[grouping(column) == 1 for column in dimensions]).alias(
        "_rolled_up"
    )
    totals = df.groupingSets(grouping_sets, *within, *dimensions).agg(
        rolled_up, *measures
    )

    def is_level(columns: Sequence[str]) -> Column:
        return col("_rolled_up") == lit(
            [column not in columns for column in dimensions]
        )

    level = coalesce(
        *[when(is_level(columns), name) for name, columns in levels.items()]
    )
    dimension_labels = {
        column: when(get("_rolled_up", index), ALL).otherwise(col(column))
        for index, column in enumerate(dimensions)
    }
    return (
        totals.select(level.alias("level"), "*")
        .withColumns(dimension_labels)
        .drop("_rolled_up")
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return any exact ``measures`` per group, followed by approximate quantiles such as ``p50``.

    Each quantile is an actual value from the group. Only mergeable sketches are shuffled.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_array = percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias(
        "_quantiles"
    )
    columns = {
        f"p{percentile}": get("_quantiles", index)
        for index, percentile in enumerate(percentiles)
    }
    return (
        df.groupBy(*keys)
        .agg(*measures, quantile_array)
        .withColumns(columns)
        .drop("_quantiles")
    )
