"""Main refresh pipeline, which builds the six dashboard tables from feed pages."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_sum

from epitally.jobs.compaction import get_active_pages
from epitally.jobs.ingest import archive_pages, report_failed_pages, split_by_feed
from epitally.jobs.poll import POLITE, pull_folder
from epitally.jobs.publish import Builder, publish_all, report_unnamed_states
from epitally.jobs.together import run_concurrently
from epitally.operators.joins import union_by_name
from epitally.plans.county import county_panel, read_counties
from epitally.plans.demographics import AGE, RACE, snapshot
from epitally.plans.geography import county_names, zip_crosswalk
from epitally.plans.occupancy import county_occupancy_weekly
from epitally.plans.statewide import state_panel
from epitally.plans.zips import build_enriched_histories, build_zip_panel
from epitally.sources.cells import get_current_cells, current_records
from epitally.sources.feeds import COUNTY_FEEDS, STATE_FEEDS, ZIP_CASES
from epitally.sources.fetch import crawl
from epitally.sources.hosts import Fetcher
from epitally.sources.tables import read_table
from epitally.storage.files import write_issue_report
from epitally.storage.folders import resolve_output_dir, get_size_bytes
from epitally.storage.published import (
    TABLES,
    Publication,
    Release,
    gathered_by_county,
    gathered_histories,
)

SERVED_TABLES = (
    "county_daily",
    "zip_daily",
    "state_daily",
    "age_snapshot",
    "race_snapshot",
)
REFRESHED_TABLES = (*SERVED_TABLES, "county_names")

# Up to this size, scanning the archive once per table is faster than writing a partitioned copy.
SMALL_ARCHIVE_BYTES = 64 << 20


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page archive, partitioning it by feed if large so each table scans only its feeds."""
    pages = read_table(spark, data_dir, "feed_pages")
    is_large = (
        get_size_bytes(spark, f"{data_dir}/feed_pages.parquet") > SMALL_ARCHIVE_BYTES
    )
    return split_by_feed(pages) if is_large else pages


def dashboard_builders(
    pages: DataFrame, data_dir: str, crosswalk: Builder, occupancy: Builder
) -> dict[str, Builder]:
    """Return builders for ``REFRESHED_TABLES`` using ``pages`` and the lookups in ``data_dir``."""
    spark = pages.sparkSession
    return {
        "county_daily": lambda: county_panel(
            get_current_cells(pages, COUNTY_FEEDS),
            read_counties(spark, data_dir),
            occupancy(),
        ).transform(gathered_by_county),
        "zip_daily": lambda: build_zip_panel(
            build_enriched_histories(
                current_records(pages, [ZIP_CASES]),
                read_table(spark, data_dir, "zip_population"),
                crosswalk(),
            ).transform(gathered_histories)
        ),
        "state_daily": lambda: state_panel(current_records(pages, STATE_FEEDS)),
        "age_snapshot": lambda: snapshot(pages, AGE),
        "race_snapshot": lambda: snapshot(pages, RACE),
        "county_names": lambda: county_names(spark, data_dir),
    }


def builders_from_inputs(pages: DataFrame, data_dir: str) -> dict[str, Builder]:
    """Return ``dashboard_builders`` that recompute the crosswalk and occupancy from source data."""
    build_crosswalk = partial(zip_crosswalk, pages.sparkSession, data_dir)
    build_occupancy = partial(county_occupancy_weekly, pages.sparkSession, data_dir)
    return dashboard_builders(pages, data_dir, build_crosswalk, build_occupancy)


def refresh(
    pages: DataFrame, data_dir: str, publication: Publication, split: bool = True
) -> DataFrame:
    """Publish the six tables from ``pages``, report invalid inputs, and return a summary.

    With ``split``, pages are partitioned by feed first; otherwise every table scans all pages.
    """
    spark, pages = pages.sparkSession, split_by_feed(pages) if split else pages
    release, *_ = run_concurrently(
        spark,
        lambda: publish_all(publication, builders_from_inputs(pages, data_dir)),
        lambda: report_failed_pages(pages, publication.folder),
        lambda: report_unnamed_states(spark, data_dir, publication.folder),
    )
    return describe_by_state(release, REFRESHED_TABLES)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
    compacted_dir: str | None = None,
    plain_csv: bool = False,
) -> DataFrame:
    """Publish the six dashboard tables from the page archive and summarize them by state.

    The tables are committed atomically, so a failed run leaves the previous release intact. With
    ``compacted_dir``, pages already compacted into that directory's history tier are skipped.
    With ``plain_csv``, even large panels are not gzipped.
    """
    out_dir = resolve_output_dir(spark, out_dir, "refresh")
    publication = Publication(spark, out_dir, file_format, plain_csv)
    if compacted_dir:
        pages = get_active_pages(
            read_table(spark, data_dir, "feed_pages"), compacted_dir
        )
        return refresh(pages, data_dir, publication)
    return refresh(read_archive(spark, data_dir), data_dir, publication, split=False)


def refresh_from_services(
    spark: SparkSession,
    data_dir: str,
    service_root: str = "",
    out_dir: str | None = None,
    file_format: str = "csv",
    fetcher: Fetcher = POLITE,
    plain_csv: bool = False,
) -> DataFrame:
    """Fetch every feed in ``feed_services`` from its URL, archive the pages, and publish.

    Tables are built from all pulls archived in ``out_dir``, so a failed page falls back to the
    records from its last successful fetch. Feeds that were not fully fetched are reported as
    ``incomplete_feeds``. The raw responses of each pull are kept under ``pulls/``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "live_refresh")
    services = read_table(spark, data_dir, "feed_services")
    crawl_result = crawl(services, service_root, pull_folder(out_dir), fetcher)
    write_issue_report(crawl_result.incomplete, out_dir, "incomplete_feeds")
    pages = archive_pages(crawl_result.pages, out_dir)
    return refresh(pages, data_dir, Publication(spark, out_dir, file_format, plain_csv))


def serve_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the five served tables, register each as a SQL view, and profile its columns."""
    publication = Publication(spark, resolve_output_dir(spark, out_dir, "served"))
    builders = builders_from_inputs(read_archive(spark, data_dir), data_dir)
    release = publish_all(publication, {name: builders[name] for name in SERVED_TABLES})
    return union_by_name(
        profile_columns(release.create_view(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in SERVED_TABLES
    )


def published_table(
    spark: SparkSession,
    published_dir: str,
    name: str,
    file_format: str = "csv",
    release: int | None = None,
) -> DataFrame:
    """Read a published table by name from ``release``, defaulting to the current release."""
    return Publication(spark, published_dir, file_format).release(release).read(name)


def describe_by_state(release: Release, names: Iterable[str]) -> DataFrame:
    """Return the row count, date range and sum of cases per state for each stored table."""

    def select_summary_columns(name: str) -> DataFrame:
        columns = TABLES[name].columns
        date_expr = "date" if "date" in columns else "date(NULL)"
        cases_expr = next(
            (c for c in ("cases", "confirmed_cases") if c in columns), "bigint(NULL)"
        )
        return release.read(name).selectExpr(
            f"'{name}' AS table_name",
            "state",
            f"{date_expr} AS date",
            f"{cases_expr} AS cases",
        )

    return (
        union_by_name(map(select_summary_columns, names))
        .groupBy("table_name", "state")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            try_sum("cases").alias("cases_sum"),
        )
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its null count and sum or min/max, in a single pass."""

    def build_profile_expr(name: str, dtype: str) -> str:
        is_text = dtype in ("string", "date")
        sum_expr = "NULL" if is_text else f"sum(double({name}))"
        min_expr, max_expr = (
            f"{agg_func}({name})" if is_text else "NULL" for agg_func in ("min", "max")
        )
        return f"""named_struct(
            'column_name', '{name}', 'row_count', count(*), 'null_count', count(*) - count({name}),
            'total', double({sum_expr}),
            'min_text', string({min_expr}), 'max_text', string({max_expr}))"""

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype) for name, dtype in table.dtypes
    )
    return table.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        "inline(profiles)"
    )
