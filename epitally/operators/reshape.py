"""Pivot and unpivot tables, and densify sparse time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    length,
    lit,
    substr,
    when,
)

from epitally.functions.core import ColumnOrName, as_column
from epitally.operators.series import DAYS_PER_WEEK


def split_suffix(
    column: ColumnOrName, suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Split ``<prefix>_<suffix>`` into its two parts; both are null if no suffix matches.

    The prefix may itself contain underscores.
    """
    column = as_column(column)
    prefix_exprs, suffix_exprs = [], []
    for suffix in suffixes:
        matches = column.endswith(f"_{suffix}")
        prefix_exprs.append(
            when(matches, substr(column, lit(1), length(column) - (len(suffix) + 1)))
        )
        suffix_exprs.append(when(matches, suffix))
    return coalesce(*prefix_exprs), coalesce(*suffix_exprs)


def unpivot_split(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], entity: str
) -> DataFrame:
    """Unpivot columns named ``<entity>_<measure>`` into rows of entity, ``measure``, ``value``."""
    suffixes = tuple(f"_{measure}" for measure in measures)
    value_cols = [
        name for name in df.columns if name.endswith(suffixes) and name not in keys
    ]
    prefix, measure = split_suffix("_header", measures)
    long_df = df.unpivot(list(keys), value_cols, "_header", "value")
    return long_df.select(
        *keys, prefix.alias(entity), measure.alias("measure"), "value"
    )


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence[str],
) -> DataFrame:
    """Pivot to one column for each of ``pivot_values``, assuming one value per key and column.

    Unlike ``pivot``, this needs only one aggregation and therefore one shuffle.
    """
    agg_exprs = [
        F.max(when(col(pivot_col) == name, col(value_col))).alias(name)
        for name in pivot_values
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def weekly_to_daily(df: DataFrame, week_col: str) -> DataFrame:
    """Explode each row into seven, with ``date`` starting at ``week_col``. Values are copied."""
    daily = df.selectExpr("*", f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS _day")
    return daily.withColumn("date", date_add(week_col, "_day")).drop("_day")


def complete_grid(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    period_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Return a row per dimension member and period found in the facts of its ``within`` group.

    ``join_keys`` match members to facts; fact columns are null where there is no match. Facts
    without a member are dropped, but their periods are still included. Each member is joined to
    one array of its group's periods, whose size is bounded by the calendar.
    """
    periods = facts.select(*within, period_col).distinct()
    calendars = periods.groupBy(*within).agg(collect_list(period_col).alias(period_col))
    grid = dimension.join(calendars, list(within)).withColumn(
        period_col, explode(period_col)
    )
    return grid.join(facts, [*within, *join_keys, period_col], "left")
