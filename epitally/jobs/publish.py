"""Standalone jobs that build and publish a single table or a group of related tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs.together import run_concurrently
from epitally.operators.filters import keep_latest
from epitally.plans import county, demographics, geography, occupancy, statewide, zips
from epitally.plans.hospitals import add_line_numbers
from epitally.sources.tables import read_table, read_tables
from epitally.sources.workbooks import get_unreadable_workbooks
from epitally.storage.files import write_issue_report, write_csv
from epitally.storage.folders import checkpoint, resolve_output_dir, release_shuffles
from epitally.storage.published import (
    TABLES,
    Publication,
    Release,
    TableVersion,
    gathered_by_county,
    gathered_histories,
)
from epitally.storage.versions import get_next_version_path

Builder = Callable[[], DataFrame]


def publish(
    name: str, df: DataFrame, out_dir: str | None, file_format: str
) -> DataFrame:
    """Replace the published table ``name`` and return its rows without recomputing them."""
    spark = df.sparkSession
    publication = Publication(
        spark, resolve_output_dir(spark, out_dir, name), file_format
    )
    if file_format == "csv":
        df = checkpoint(df)
    release = publication.write(name, df)
    return (
        df.select(*TABLES[name].columns) if file_format == "csv" else release.read(name)
    )


def publish_all(publication: Publication, builders: Mapping[str, Builder]) -> Release:
    """Build tables concurrently and commit them atomically; if any fails, none is published."""

    def stage_table(name: str) -> TableVersion:
        return publication.stage(name, builders[name]())

    try:
        versions = run_concurrently(
            publication.spark, *[partial(stage_table, name) for name in builders]
        )
    finally:
        release_shuffles(publication.spark)
    return publication.put_in_force(dict(zip(builders, versions)))


def publish_county_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the daily county panel of cases, deaths, tests, positivity and occupancy."""
    df = gathered_by_county(county.county_daily(spark, data_dir))
    return publish("county_daily", df, out_dir, file_format)


def publish_zip_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the daily ZIP panel."""
    df = zips.build_zip_panel(gathered_histories(zips.read_histories(spark, data_dir)))
    return publish("zip_daily", df, out_dir, file_format)


def publish_state_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the daily statewide panel, ordered by state and date."""
    return publish(
        "state_daily", statewide.state_daily(spark, data_dir), out_dir, file_format
    )


def publish_age_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the latest cases and deaths per age band."""
    return publish(
        "age_snapshot", demographics.age_snapshot(spark, data_dir), out_dir, file_format
    )


def publish_race_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the latest cases and deaths per race and ethnicity."""
    df = demographics.race_snapshot(spark, data_dir)
    return publish("race_snapshot", df, out_dir, file_format)


def publish_county_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish county display names and report states with mismatched label and code counts."""
    out_dir = resolve_output_dir(spark, out_dir, "county_names")
    df = geography.county_names(spark, data_dir)
    names, _ = run_concurrently(
        spark,
        lambda: publish("county_names", df, out_dir, file_format),
        lambda: report_unnamed_states(spark, data_dir, out_dir),
    )
    return names


def report_unnamed_states(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Report states that lack county display names because their label and code counts differ."""
    lookup_tables = read_tables(spark, data_dir, "county_labels", "county_codes")
    return write_issue_report(
        geography.find_name_count_mismatches(*lookup_tables), out_dir, "unnamed_states"
    )


def publish_zip_crosswalk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Publish the ZIP-to-county crosswalk."""
    return publish(
        "zip_crosswalk", geography.zip_crosswalk(spark, data_dir), out_dir, file_format
    )


def publish_latest_occupancy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Publish every county's hospital occupancy in its state's latest week."""
    df = occupancy.county_occupancy_latest(spark, data_dir)
    return publish("county_occupancy_latest", df, out_dir, file_format)


def publish_occupancy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
    states: Sequence[str] = (),
) -> DataFrame:
    """Aggregate hospital occupancy by county; publish the history and each state's latest week."""
    weekly = checkpoint(occupancy.county_occupancy_weekly(spark, data_dir, states))
    build_latest = partial(keep_latest, weekly, "collection_week", ["state"])
    publication = Publication(
        spark, resolve_output_dir(spark, out_dir, "occupancy"), file_format
    )
    builders = {
        "county_occupancy_weekly": lambda: weekly,
        "county_occupancy_latest": build_latest,
    }
    publish_all(publication, builders)
    return weekly


def publish_workbook_crosswalks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one CSV crosswalk per ZIP share workbook release, and report unreadable files."""
    out_dir = resolve_output_dir(spark, out_dir, "workbook_crosswalks")
    workbooks, county_codes = read_tables(
        spark, data_dir, "zip_workbooks", "county_codes"
    )
    sheets = checkpoint(geography.parse_share_workbooks(workbooks))

    def write_crosswalks() -> DataFrame:
        crosswalks = checkpoint(geography.crosswalks_by_release(sheets, county_codes))
        output_path = get_next_version_path(spark, f"{out_dir}/release_crosswalks.csv")
        write_csv(crosswalks, output_path, split_by=["release_date"])
        return crosswalks

    crosswalks, _ = run_concurrently(
        spark,
        write_crosswalks,
        lambda: write_issue_report(
            get_unreadable_workbooks(sheets), out_dir, "unreadable_workbooks"
        ),
    )
    return crosswalks


def export_sorted_hospitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the hospital file with line numbers, as CSV files whose names sort in line order."""
    numbered = add_line_numbers(read_table(spark, data_dir, "hospital_weeks"))
    out_dir = resolve_output_dir(spark, out_dir, "sorted_hospitals")
    write_csv(numbered, f"{out_dir}/sorted_hospitals.csv")
    return numbered
