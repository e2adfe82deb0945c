"""Helpers for combining tables beyond a plain equi-join.

Lookup tables grow with the number of states, so none is broadcast unconditionally: either Spark
decides based on its size, or ``broadcast_if_small`` checks its row count first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, lit, pmod, struct, xxhash64

from epitally.operators.aggregates import best_per_group
from epitally.operators.ordering import number_within
from epitally.storage.folders import checkpoint

MAX_BROADCAST_ROWS = 500_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension with a shuffle hash join, partitioning the result by ``keys``.

    Windows over the same keys then need no extra shuffle. The hint also prevents Spark from
    broadcasting the facts, whose size it would estimate from the compressed source pages.
    """
    return facts.join(dimension.hint("shuffle_hash"), list(keys), how)


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Count the rows of a narrow table to check whether it is small enough to broadcast."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow table and hint a broadcast join if it is small, else a sort-merge join.

    Spark assumes an aggregate of a large table is also large, and has already started shuffling
    the other side of the join by the time runtime statistics are available.
    """
    df = checkpoint(df)
    return broadcast(df) if is_small(df, max_rows) else df.hint("merge")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent AQE coalescing.

    AQE coalesces partitions by compressed size. Series rows compress about tenfold, so a coalesced
    partition would be too large to sort in memory.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with few rows per key.

    Rows are salted with a hash of ``salt_by`` to spread each key across partitions. Lookup rows are
    replicated only for the salt values that occur. ``how`` must be ``inner`` or ``left``.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), shuffle_partitions(df)))
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def align(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join several series on shared keys using null-safe equality.

    ``inner`` keeps keys found in all inputs, ``left`` those in the first, ``full`` those in any.
    """
    keyed_dfs = [df.withColumn("_key", struct(*keys)).drop(*keys) for df in dfs]
    joined = reduce(lambda left, right: left.join(right, "_key", how), keyed_dfs)
    return joined.select("_key.*", "*").drop("_key")


def join_last_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Left join to the last ``lookup`` row per key by ``order``; unmatched rows get nulls."""
    last_per_key = best_per_group(lookup, keys, [desc(column) for column in order])
    return df.join(last_per_key.drop(*order), list(keys), "left")


def find_length_mismatches(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return groups whose row counts differ between sides, as ``left_rows`` and ``right_rows``."""
    combined = union_by_name(
        [left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")]
    )
    row_counts = combined.groupBy(*keys).agg(
        count("_left").alias("left_rows"), count("_right").alias("right_rows")
    )
    return row_counts.filter("left_rows != right_rows")


def pair_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Join two DataFrames by row position within each group.

    Each side is ordered by its own ``order_col``, which is replaced by ``position``. Groups
    reported by ``find_length_mismatches`` cannot be paired safely and are dropped.
    """
    combined = union_by_name(
        df.select(
            *keys,
            order_col,
            lit(side).alias("_side"),
            struct(*df.drop(*keys, order_col).columns).alias(side),
        )
        for side, df in (("_left", left), ("_right", right))
    )
    numbered = number_within(combined, [*keys, "_side"], order_col, "position")
    pairs = numbered.groupBy(*keys, "position").agg(
        F.max("_left").alias("_left"), F.max("_right").alias("_right")
    )
    matched = pairs.join(
        find_length_mismatches(left, right, keys), list(keys), "left_anti"
    )
    return matched.select(*keys, "position", "_left.*", "_right.*")
