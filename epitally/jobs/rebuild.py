"""Resumable rebuild of all nine published tables in dependency order.

A table is published only once fully written, and its version is labelled with the attempt number.
Publication therefore acts as the completion marker, and a restart skips published tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs.publish import Builder
from epitally.jobs.refresh import REFRESHED_TABLES, dashboard_builders, read_archive
from epitally.jobs.together import run_concurrently
from epitally.operators.filters import keep_latest
from epitally.operators.joins import union_by_name
from epitally.plans.geography import zip_crosswalk
from epitally.plans.occupancy import county_occupancy_weekly
from epitally.storage.folders import list_names, resolve_output_dir, touch
from epitally.storage.published import TABLES, Publication, Release

_ATTEMPT_LABEL_PREFIX = "attempt-"


def rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
    lookups_only: bool = False,
) -> DataFrame:
    """Build any of the nine tables missing from ``out_dir`` and summarize the published tables.

    With ``lookups_only``, stop after the crosswalk and occupancy tables.
    """
    publication = Publication(
        spark, resolve_output_dir(spark, out_dir, "rebuild"), file_format
    )
    attempts_dir = f"{publication.folder}/_attempts"
    attempt = len(list_names(spark, attempts_dir)) + 1
    touch(spark, f"{attempts_dir}/{attempt}")

    def build_table(name: str, builder: Builder) -> None:
        publication.write(name, builder(), label=f"{_ATTEMPT_LABEL_PREFIX}{attempt}")

    for stage in _iter_build_stages(publication, data_dir, lookups_only):
        missing = [name for name in stage if not publication.has(name)]
        run_concurrently(
            spark, *[partial(build_table, name, stage[name]) for name in missing]
        )
    release = publication.release()
    return union_by_name(
        _describe_table(release, name) for name in TABLES if release.has(name)
    )


def rehearse_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: build the first three tables, then resume in the same directory."""
    out_dir = resolve_output_dir(spark, out_dir, "rebuild")
    rebuild(spark, data_dir, out_dir, lookups_only=True)
    return rebuild(spark, data_dir, out_dir)


def _iter_build_stages(
    publication: Publication, data_dir: str, lookups_only: bool
) -> Iterator[dict[str, Builder]]:
    """Yield builders in stages that read only source data and earlier stages' published tables.

    Reading the archive may copy it, so it is only read if a table that depends on it is missing.
    """
    spark = publication.spark
    read_crosswalk = partial(publication.read, "zip_crosswalk")
    read_occupancy = partial(publication.read, "county_occupancy_weekly")
    yield {
        "zip_crosswalk": partial(zip_crosswalk, spark, data_dir),
        "county_occupancy_weekly": partial(county_occupancy_weekly, spark, data_dir),
    }
    yield {
        "county_occupancy_latest": lambda: keep_latest(
            read_occupancy(), "collection_week", ["state"]
        )
    }
    if not (lookups_only or all(map(publication.has, REFRESHED_TABLES))):
        yield dashboard_builders(
            read_archive(spark, data_dir), data_dir, read_crosswalk, read_occupancy
        )


def _describe_table(release: Release, name: str) -> DataFrame:
    """Return a table's row count, state count and attempt (null if another job wrote it)."""
    label_match = re.search(rf"{_ATTEMPT_LABEL_PREFIX}([0-9]+)$", release.path(name))
    attempt = label_match[1] if label_match else "NULL"
    return release.read(name).selectExpr(
        f"'{name}' AS table_name",
        f"int({attempt}) AS attempt",
        "count(*) AS row_count",
        "count(DISTINCT state) AS state_count",
    )
