"""Merge-on-read Parquet tables with upserts by key, whose write cost scales with the change size.

A table directory contains versioned parts: a full *snapshot* followed by incremental *changes*.
Each part is one Spark write and is visible only once complete, so after an interruption readers
see the old table or the new one, never a mix. Every file is sorted by key, so selective lookups
skip most of its data. Changes are periodically compacted into a new, globally sorted snapshot.
A table supports only one writer at a time.

Files are never deleted or overwritten. Administrators may remove abandoned parts, as well as parts
older than the latest snapshot once readers and downstream tables no longer need them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, struct
from pyspark.sql.types import StructType

from epitally.operators.filters import filter_by_keys
from epitally.storage.folders import SUCCESS_MARKER_OPTIONS, is_complete, list_names

_PART_NAME_PATTERN = re.compile(
    r"(?P<version>[0-9]{10})-(?P<kind>changes|snapshot)-[0-9a-f]+"
)


class _Part(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table where writing a key replaces all existing rows with that key."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    changes_per_snapshot: int = 16

    @cached_property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        return next((part.version for part in self._parts()), 0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._resolve(version).select(*self.columns)

    def read_with_change(self, since: int) -> DataFrame:
        """Read the table with ``change``: the last change type after ``since``, or ``unchanged``."""
        change_expr = f"if(_version > {since:d}, _change, 'unchanged') AS change"
        return self._resolve().selectExpr(*self.columns, change_expr)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same keys."""
        self._commit(df.withColumn("_change", lit("upserted")), self.version + 1)

    def with_stored(
        self, df: DataFrame, columns: Sequence[str], groups: DataFrame
    ) -> DataFrame:
        """Add a ``stored`` struct with the existing ``columns`` for each key, or null if absent.

        ``groups`` contains a subset of the key columns and must cover every row of ``df``. Its
        source should be cheap to read twice. Only those groups are looked up.
        """
        stored_df = self.read().select(*self.keys, struct(*columns).alias("stored"))
        if not self.version:
            return df.withColumn(
                "stored", lit(None).cast(stored_df.schema["stored"].dataType)
            )
        return df.join(
            stored_df.transform(filter_by_keys(groups)).distinct(),
            list(self.keys),
            "left",
        )

    def follow(
        self,
        source: KeyedTable,
        group_cols: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Incrementally refresh this table to ``transform(source)``, recomputing changed groups.

        ``transform`` must process each ``group_cols`` group independently and return one row per
        key. Only changed rows are written. The table is committed at the source's version, so if
        a run stops between the two commits, the next call catches up.
        """
        current_version = self.version
        source_version = source.version
        if current_version == source_version:
            return
        if not current_version:
            self._commit(
                transform(source.read()).withColumn("_change", lit("inserted")),
                source_version,
            )
            return
        filter_changed = filter_by_keys(
            source._touched_since(current_version, group_cols)
        )
        self.correct(
            filter_changed(self.read()),
            transform(filter_changed(source.read())),
            source_version,
        )

    def correct(
        self, stored_df: DataFrame, replacement_df: DataFrame, version: int
    ) -> None:
        """Replace the rows in ``stored_df`` with ``replacement_df``, committing only the diff."""
        values = struct(*[column for column in self.columns if column not in self.keys])
        old_df = stored_df.select(*self.keys, values.alias("_old"))
        new_df = replacement_df.select(*self.keys, values.alias("_new"))
        change_expr = """CASE WHEN _old IS NULL THEN 'inserted'
                         WHEN _new IS NULL THEN 'deleted'
                         ELSE 'updated' END AS _change"""
        diff_df = new_df.join(old_df, list(self.keys), "full").filter(
            "NOT _new <=> _old"
        )
        self._commit(diff_df.selectExpr(*self.keys, "_new.*", change_expr), version)

    def written_since(self, version: int) -> DataFrame:
        """Return all rows written after ``version`` (must be nonzero), including superseded ones."""
        newer_parts = takewhile(lambda part: part.version > version, self._parts())
        return self._load([part for part in newer_parts if part.kind == "changes"])

    def _touched_since(self, version: int, group_cols: Sequence[str]) -> DataFrame:
        """Return the groups changed after ``version``, including those that rows moved out of."""
        changes_df = self.written_since(version)
        changed_groups = changes_df.select(*group_cols)
        if not set(group_cols) <= set(self.keys):
            replaced_df = self.read(version).transform(
                filter_by_keys(changes_df.select(*self.keys))
            )
            changed_groups = changed_groups.union(replaced_df.select(*group_cols))
        return changed_groups

    def _commit(self, df: DataFrame, version: int) -> None:
        parts = self._live_parts()
        if len(parts) > self.changes_per_snapshot:
            sorted_df = self._resolve().orderBy(*self.keys)
            self._write(sorted_df, parts[0].version, "snapshot")
        versioned_df = df.withColumn("_version", lit(version).cast("bigint"))
        sorted_df = versioned_df.sortWithinPartitions(*self.keys)
        self._write(sorted_df, version, "changes" if parts else "snapshot")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        writer = df.select(*self.columns, "_version", "_change").write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.folder}/{version:010d}-{kind}-{uuid.uuid4().hex}")

    def _resolve(self, version: int | None = None) -> DataFrame:
        parts = self._live_parts(version)
        snapshot_df = self._load(parts[-1:])
        change_parts = parts[:-1]
        if not change_parts:
            return snapshot_df
        changes_df = self._load(change_parts)
        changed_keys = changes_df.select(*self.keys).distinct()
        if len(change_parts) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            changes_df = (
                changes_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        unchanged_df = snapshot_df.join(changed_keys, list(self.keys), "left_anti")
        return unchanged_df.unionByName(changes_df.filter("_change != 'deleted'"))

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _version bigint, _change string"
        )
        return reader.parquet(*[part.path for part in parts])

    def _live_parts(self, version: int | None = None) -> list[_Part]:
        """Return the parts that make up ``version``, newest first, ending with the base snapshot."""
        live_parts = []
        for part in self._parts():
            if version is None or part.version <= version:
                live_parts.append(part)
                if part.kind == "snapshot":
                    break
        return live_parts

    def _parts(self) -> Iterator[_Part]:
        """Yield committed parts, newest first; a snapshot precedes the changes it includes."""
        for name in reversed(list_names(self.spark, self.folder)):
            match = _PART_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and is_complete(self.spark, path):
                yield _Part(int(match["version"]), match["kind"], path)
