"""Bucketed storage for joining series without a shuffle.

All series in a store share the same key columns and are bucketed and sorted by that key, which
enables bucketed sort-merge joins. Each series is shuffled only once, on write, regardless of how
often it is joined or which other series are replaced.

The key is stored as a single struct so that joins are null-safe, as in ``operators.joins.align``.
Spark's null-safe equality operator would not take advantage of bucketing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from epitally.sources.tables import parse_column_types
from epitally.storage.folders import (
    SUCCESS_MARKER_OPTIONS,
    qualify_path,
    read_text,
    write_text_atomically,
)
from epitally.storage.versions import get_current_version_path, get_next_version_path

_KEY_COLUMN = "series_key"
_METADATA_FILE = "buckets.json"
_COLUMNS = ".columns"


@dataclass(frozen=True)
class SeriesStore:
    """A folder of Parquet tables with one ``key``, such as ``state string, date date``."""

    spark: SparkSession
    folder: str
    key: str
    buckets: int

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, key: str, buckets: int | None = None
    ) -> SeriesStore:
        """Open the store in ``folder``, creating it if it does not exist.

        For a new store, ``buckets`` defaults to ``spark.sql.shuffle.partitions``.
        """
        if read_text(spark, f"{folder}/{_METADATA_FILE}") is None:
            num_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            metadata_json = json.dumps({"key": key, "buckets": num_buckets})
            write_text_atomically(spark, f"{folder}/{_METADATA_FILE}", metadata_json)
        store = cls.open(spark, folder)
        if store.key.split() != key.split() or buckets not in (None, store.buckets):
            raise ValueError(
                f"{folder} holds series by ({store.key}) in {store.buckets} buckets"
            )
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> SeriesStore:
        """Open an existing store created by any Spark application."""
        metadata_json = read_text(spark, f"{folder}/{_METADATA_FILE}")
        if metadata_json is None:
            raise FileNotFoundError(f"there is no store of series in {folder}")
        return cls(spark, folder, **json.loads(metadata_json))

    def write(self, name: str, series: DataFrame) -> None:
        """Replace a series. Readers see the previous version until the write completes."""
        key_types = parse_column_types(self.key)
        key_struct = struct(
            *[
                col(column).cast(data_type).alias(column)
                for column, data_type in key_types.items()
            ]
        )
        # Repartition to match the bucketing so each bucket is written as one sorted file.
        partitioned_df = (
            series.withColumn(_KEY_COLUMN, key_struct)
            .drop(*key_types)
            .repartition(self.buckets, _KEY_COLUMN)
        )
        path = qualify_path(
            self.spark, get_next_version_path(self.spark, f"{self.folder}/{name}")
        )
        # Store the schema separately because an empty series has no files to infer it from.
        write_text_atomically(
            self.spark, f"{path}{_COLUMNS}", partitioned_df.schema.toNullable().toDDL()
        )
        with self._catalog_entry() as table_name:
            writer = partitioned_df.write.bucketBy(self.buckets, _KEY_COLUMN).sortBy(
                _KEY_COLUMN
            )
            writer.saveAsTable(
                table_name, format="parquet", path=path, **SUCCESS_MARKER_OPTIONS
            )

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of a series."""
        return self.align([name])

    def align(self, names: Sequence[str], how: str = "inner") -> DataFrame:
        """Join the named series in order on the store's key, using an inner or left join."""
        if how not in ("inner", "left"):
            raise ValueError(f"stored series are joined inner or left, not {how!r}")
        tables = [self._bucketed(name) for name in names]
        joined_df = reduce(
            lambda left, right: left.join(right.hint("merge"), _KEY_COLUMN, how), tables
        )
        return joined_df.select(f"{_KEY_COLUMN}.*", "*").drop(_KEY_COLUMN)

    def _bucketed(self, name: str) -> DataFrame:
        path = get_current_version_path(self.spark, f"{self.folder}/{name}")
        if path is None:
            raise FileNotFoundError(
                f"{name} has not been written completely in {self.folder}"
            )
        schema_ddl = read_text(self.spark, f"{path}{_COLUMNS}")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                    CLUSTERED BY ({_KEY_COLUMN}) SORTED BY ({_KEY_COLUMN}) INTO {self.buckets:d} BUCKETS
                    LOCATION :path""",
                {"path": qualify_path(self.spark, path)},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping
        it leaves the data files in place.
        """
        table_name = f"series_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
