"""Row numbering and ranking without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from epitally.functions.core import ColumnOrName, as_column
from epitally.storage.folders import checkpoint

_INTEGERS_PER_BAND = 1 << 16
_BANDS_PER_LOG_UNIT = 64


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1; tied rows get consecutive numbers.

    The table is range-partitioned and sorted, and each partition is offset by the row counts of
    the preceding ones. Salting spreads a long run of ties across partitions. Range boundaries are
    sampled, so a checkpoint keeps the counts and row numbers consistent, even after a retry. The
    result is ordered across and within partitions and can be written without another sort.
    """
    salted = df.withColumn("_salt", spark_partition_id())
    # Set the count explicitly: ties compress so well that Spark would coalesce their partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = salted.repartitionByRange(
        num_partitions, *order_by, "_salt"
    ).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = checkpoint(sorted_df.drop("_salt").withColumns(id_cols))
    partition_stats = indexed.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    offsets, next_number = {}, 1
    for index, first_id, row_count in sorted(partition_stats):
        offsets[index] = next_number - first_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return indexed.select(
        expr(f"_id + array({offsets_sql})[_range]").alias(output_col), *df.columns
    )


def number_within(
    df: DataFrame, keys: Sequence[str], sequence_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``sequence_col``, a non-null integer unique per group."""
    bucketed = df.withColumn(
        "_band", expr(f"`{sequence_col}` div {_INTEGERS_PER_BAND}")
    )
    return _add_weighted_rank(
        bucketed, keys, [sequence_col], lit(1), output_col
    ).select(*df.columns, output_col)


def rank_descending(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Add each row's descending rank in its group, with gaps after ties; null for a null value.

    Ties are pre-aggregated to avoid skew: a value shared by most of a group is ranked only once.
    """
    with_value = df.withColumn("_value", as_column(value))
    value_counts = (
        with_value.filter("_value IS NOT NULL").groupBy(*keys, "_value").count()
    )
    bucketed = value_counts.withColumn(
        "_band", floor(asinh("_value") * -_BANDS_PER_LOG_UNIT)
    )
    ranks = _add_weighted_rank(
        bucketed, keys, [desc("_value")], col("count"), output_col
    )
    ranks = ranks.select(*keys, "_value", col(output_col).cast("int"))
    return with_value.join(ranks, [*keys, "_value"], "left").select(
        *df.columns, output_col
    )


def _add_weighted_rank(
    bucketed: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Rank as 1 plus the weight of the group's earlier rows; ``_band`` must follow ``order_by``."""
    bucket_keys = [*keys, "_band"]
    group_window = Window.partitionBy(*keys).orderBy("_band")
    sizes = bucketed.groupBy(*bucket_keys).agg(F.sum(weight).alias("_size"))
    start_ranks = sizes.withColumn(
        "_start", F.sum("_size").over(group_window) - col("_size") + 1
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offset = bucketed.withColumn(
        "_ahead", F.sum(weight).over(bucket_window) - weight
    )
    return with_offset.join(start_ranks, bucket_keys).withColumn(
        output_col, expr("_start + _ahead")
    )
