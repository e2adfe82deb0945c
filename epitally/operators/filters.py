"""Row filters that go beyond a simple comparison."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit

from epitally.functions.core import ColumnOrName
from epitally.operators.joins import MAX_BROADCAST_ROWS, is_small
from epitally.storage.folders import checkpoint

MAX_LISTED_VALUES = 200


def exactly_one_null(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return whether exactly one of two values is null."""
    return isnull(first) != isnull(second)


def drop_incomplete_pairs(
    frame: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Drop rows where exactly one column of any pair is null.

    Such a row would contribute to the numerator of a pooled ratio but not its denominator, or
    vice versa. Pairs where both values are null are harmless.
    """
    return frame.filter(
        ~reduce(operator.or_, (exactly_one_null(*pair) for pair in pairs))
    )


def build_pushdown_filter(
    values_df: DataFrame, max_values: int = MAX_LISTED_VALUES
) -> Column:
    """Build an ``IN`` predicate from a single-column DataFrame so that scans can skip files.

    Falls back to an always-true predicate if there are more than ``max_values`` distinct values.
    """
    values = [row[0] for row in values_df.distinct().take(max_values + 1)]
    return (
        col(values_df.columns[0]).isin(values)
        if len(values) <= max_values
        else lit(True)
    )


def filter_by_keys(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that semi-joins its input to ``keys`` on all key columns.

    With a small key set, a large input is not shuffled, and its scan is pruned if it is partitioned
    or clustered by the first key column.
    """
    keys = checkpoint(keys.distinct())
    pushdown_filter = build_pushdown_filter(keys.select(keys.columns[0]))
    hinted_keys = broadcast(keys) if is_small(keys) else keys.hint("merge")
    return (
        lambda df: df.filter(pushdown_filter)
        .join(hinted_keys, keys.columns, "semi")
        .select(df.columns)
    )


def keep_latest(frame: DataFrame, date: str, within: Sequence[str] = ()) -> DataFrame:
    """Keep all rows with the latest date, either overall or per ``within`` group.

    The maximum dates are aggregated and joined back, so a large group never lands in a single task.
    """
    if not within:
        return frame.filter(col(date) == frame.agg(F.max(date)).scalar())
    latest_dates = frame.groupBy(*within).agg(F.max(date).alias(date))
    return frame.transform(filter_by_keys(latest_dates.select(date, *within)))


def deduplicate_by_key(
    frame: DataFrame, key: str, max_keys: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Deduplicate wide rows by non-null ``key``, assuming rows with the same key are identical.

    Duplicates are detected from the key column alone. Only duplicated rows are shuffled in full,
    unless more than ``max_keys`` keys have duplicates.
    """
    duplicate_keys = checkpoint(
        frame.groupBy(key).count().filter("count > 1").select(key)
    )
    if not is_small(duplicate_keys, max_keys):
        return frame.dropDuplicates([key])
    unique_df, duplicates_df = (
        frame.join(broadcast(duplicate_keys), key, how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key])).select(
        *frame.columns
    )
