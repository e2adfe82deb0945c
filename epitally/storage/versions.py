"""Table versioning that keeps the last complete version readable while a table is replaced.

Every write goes to a new numbered directory, and readers use the latest complete one. Nothing is
renamed, so this is also safe on object stores. Old versions are never deleted automatically;
administrators may remove them once they are no longer being read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from epitally.storage.folders import is_complete, list_names

_VERSION_PATTERN = re.compile(r"version-([0-9]{10})(-.*)?")


def get_next_version_path(
    spark: SparkSession, table_path: str, label: str | None = None
) -> str:
    """Return the path for the table's next version. Assumes one writer at a time."""
    version_numbers = [int(match[1]) for match in _list_versions(spark, table_path)]
    return f"{table_path}/version-{max(version_numbers, default=0) + 1:010d}" + (
        f"-{label}" if label else ""
    )


def get_current_version_path(spark: SparkSession, table_path: str) -> str | None:
    """Return the path of the table's latest complete version, or None if there is none."""
    return next(iter_complete_versions(spark, table_path), None)


def iter_complete_versions(spark: SparkSession, table_path: str) -> Iterator[str]:
    """Iterate over the paths of the table's complete versions, newest first."""
    paths = (
        f"{table_path}/{match[0]}"
        for match in reversed(_list_versions(spark, table_path))
    )
    return (path for path in paths if is_complete(spark, path))


def _list_versions(spark: SparkSession, table_path: str) -> list[re.Match]:
    return [
        match
        for name in list_names(spark, table_path)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
