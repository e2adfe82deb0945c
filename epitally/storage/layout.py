"""Hash-partition tables by key so that selective lookups scan only a few shards.

Rows are stored in ``shard=<n>`` directories. A row's shard is the CRC-32 of its key values joined
by ``/``, modulo the shard count, so non-Spark clients can compute it too. Unlike partitioning by
state, this keeps partitions evenly sized regardless of skew between states.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from epitally.operators.joins import shuffle_partitions

SHARD_COLUMN = "shard"
MIN_SHARDS = 32


@dataclass(frozen=True)
class ShardLayout:
    """A table's lookup key (string columns) and shard count."""

    keys: tuple[str, ...]
    shards: int

    @classmethod
    def of(cls, df: DataFrame, keys: tuple[str, ...]) -> ShardLayout:
        """Create a layout sized by the shuffle partition count, a proxy for data volume."""
        return cls(keys, max(shuffle_partitions(df), MIN_SHARDS))

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` column. Null key values are excluded from the hash."""
        return df.withColumn(SHARD_COLUMN, expr(self.shard_sql(*self.keys)))

    def shard_sql(self, *key_exprs: str) -> str:
        """Return a SQL expression that computes the shard from the given key expressions."""
        return f"crc32(concat_ws('/', {', '.join(key_exprs)})) % {self.shards:d}"

    def folder_of(self, *key_values: str) -> str:
        """Return the name of the partition directory for a key."""
        return (
            f"{SHARD_COLUMN}={zlib.crc32('/'.join(key_values).encode()) % self.shards}"
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by shard to reduce the number of output files.

        A skewed shard is split across several tasks.
        """
        return self.with_shard(df).hint("rebalance", SHARD_COLUMN).drop(SHARD_COLUMN)

    def gather_series(self, df: DataFrame, series_col: str) -> DataFrame:
        """Like ``gather``, for rows that each explode into a series identified by ``series_col``.

        Write tasks sort rows after exploding them, so shuffle size does not reflect task size.
        Range partitioning instead gives each task about as many series as an average shard.
        """
        return (
            self.with_shard(df)
            .repartitionByRange(self.shards, SHARD_COLUMN, series_col)
            .drop(SHARD_COLUMN)
        )

    def lookup(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Join ``df``, which must include its ``shard`` column, to the keys in ``keys_df``.

        If ``keys_df`` has a broadcast hint, dynamic partition pruning skips all other shards at
        run time, so the caller never has to collect the keys.
        """
        # Dynamic partition pruning requires a selective predicate on the filtering side.
        sharded_keys_df = self.with_shard(keys_df).filter(col(SHARD_COLUMN) >= 0)
        return df.join(sharded_keys_df, [SHARD_COLUMN, *self.keys]).drop(SHARD_COLUMN)
