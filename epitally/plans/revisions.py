"""Revision history and point-in-time views of feed values across fetches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from epitally.functions.dates import utc_day
from epitally.functions.numbers import count_or_zero
from epitally.operators.aggregates import best_per_group, top_per_group
from epitally.operators.filters import deduplicate_by_key
from epitally.operators.joins import repartition_by_keys, join_dimension
from epitally.operators.series import (
    DAYS_PER_WEEK,
    series_window,
    increase,
    rolling_mean,
)
from epitally.plans.county import case_series, read_counties
from epitally.plans.geography import COUNTY
from epitally.sources.cells import (
    BLOCK_KEY,
    RECORD_CONTENT,
    RECORD_KEY,
    RECORD_VERSION,
    SERIES_KEY,
    extract_keyed_records,
    pack_records,
    unpivot_records,
    unpack_records,
    with_block,
)
from epitally.sources.feeds import (
    ALL_FEEDS,
    COUNTY_CASES,
    Layout,
    build_feed_predicate,
    filter_by_layout,
)
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

# Computing seven daily changes requires eight cumulative totals.
_LOOKBACK_DAYS = DAYS_PER_WEEK + 1


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of every revised feed value, with their validity intervals.

    To limit skew from frequently fetched records, unchanged fetches are deduplicated per day
    before the remaining versions are sent to a single task. All versions of a cell come from the
    same block of records, so the unpivoted cells need no shuffle.
    """
    pages = deduplicate_by_key(read_table(spark, data_dir, "feed_pages"), "page_id")
    records = with_block(extract_keyed_records(pages, ALL_FEEDS), ALL_FEEDS)
    revised = _find_revised_records(
        unpack_records(_get_changed_record_versions(pack_records(records)))
    )
    passthrough_cols = [*RECORD_VERSION, "block", "slot", "first_revised"]
    cells = unpivot_records(revised, ALL_FEEDS, passthrough_cols).filter(
        "slot >= first_revised"
    )

    cell_key = [*SERIES_KEY, "date"]
    cell_window = Window.partitionBy(*cell_key, "block").orderBy(*RECORD_VERSION)
    is_last_in_fetch = (
        ~lead("fetched_at").over(cell_window).eqNullSafe(col("fetched_at"))
    )
    deduplicated = cells.withColumn("counts", is_last_in_fetch).filter("counts")
    versions = _filter_changed_rows(deduplicated, cell_window).select(
        *cell_key,
        row_number().over(cell_window).alias("version"),
        "value",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(cell_window).alias("valid_to"),
    )
    return versions.filter("version > 1 OR valid_to IS NOT NULL")


def county_cases_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's latest case metrics as of every fetch day with their current values."""
    pages = read_table(spark, data_dir, "feed_pages")
    counties = read_counties(spark, data_dir)
    record_versions = checkpoint(record_validity_spans(pages))
    fetch_days = pages.agg(collect_set(utc_day("fetched_at"))).scalar()
    as_of_metrics = join_dimension(
        _get_latest_daily_metrics(recent_totals(record_versions, fetch_days)),
        counties,
        COUNTY,
    )
    current_cells = unpivot_records(
        record_versions.filter("until IS NULL"), [COUNTY_CASES]
    )
    current_metrics = case_series(current_cells, counties).selectExpr(
        *COUNTY, "date", "cases AS cases_now", "new_cases_avg AS new_cases_avg_now"
    )
    return as_of_metrics.join(
        current_metrics.hint("merge"), [*COUNTY, "date"], "left"
    ).selectExpr(
        "fetch_day",
        *COUNTY,
        "date",
        "cases_then",
        "new_cases_avg_then",
        "cases_now",
        "new_cases_avg_now",
        "try_subtract(cases_now, cases_then) AS revision",
    )


def record_validity_spans(pages: DataFrame) -> DataFrame:
    """Return the end-of-day versions of each case record, valid from ``since`` to ``until``."""
    records = extract_keyed_records(pages, [COUNTY_CASES]).withColumn(
        "since", utc_day("fetched_at")
    )
    newest_first = [desc(column) for column in RECORD_VERSION]
    latest_per_day = best_per_group(records, [*RECORD_KEY, "since"], newest_first)
    record_window = series_window(*RECORD_KEY, order="since")
    versions = _filter_changed_rows(latest_per_day, record_window, ["names", "texts"])
    return versions.withColumn("until", lead("since").over(record_window))


def recent_totals(record_versions: DataFrame, fetch_days: Column) -> DataFrame:
    """Return the county totals valid on each ``fetch_day`` that may be among its latest eight.

    Each version is unpivoted once. A date is pruned from fetch days on which the next eight dates
    were all present, so the row count grows linearly with fetch days rather than quadratically.
    """
    cells = unpivot_records(
        record_versions, [COUNTY_CASES], keep=["since", "until"]
    ).withColumns(
        {
            "county": col("name"),
            "cases_then": count_or_zero("value"),
            "until": coalesce("until", lit(date.max)),
        }
    )
    previous_until = lag("until").over(series_window(*COUNTY, "date", order="since"))
    presence_start = when(~previous_until.eqNullSafe(col("since")), col("since"))
    versions_by_date = (
        cells.repartition(*COUNTY)
        .withColumn("appears", presence_start)
        .groupBy(*COUNTY, "date")
        .agg(
            expr("collect_list((since, until, cases_then)) AS versions"),
            expr("max(appears) AS present_since"),
            expr("max(until) AS present_until"),
        )
    )
    lookahead_window = series_window(*COUNTY).rowsBetween(1, _LOOKBACK_DAYS)
    hidden_since = when(
        count("*").over(lookahead_window) == _LOOKBACK_DAYS,
        F.max("present_since").over(lookahead_window),
    )
    versions = versions_by_date.withColumns(
        {
            "hidden_since": hidden_since,
            "hidden_until": F.min("present_until").over(lookahead_window),
        }
    ).select("*", inline("versions"), fetch_days.alias("fetch_days"))
    eligible_days_expr = """filter(fetch_days, day ->
        day >= since AND day < until
        AND (day >= hidden_since AND day < hidden_until) IS NOT TRUE)"""
    return versions.selectExpr(
        *COUNTY, "date", "cases_then", f"explode({eligible_days_expr}) AS fetch_day"
    )


def _get_latest_daily_metrics(totals: DataFrame) -> DataFrame:
    """Return each county's latest total and rolling mean of new cases per ``fetch_day``."""
    snapshot_key = ["fetch_day", *COUNTY]
    lookback_totals = top_per_group(
        totals, snapshot_key, [desc("date")], _LOOKBACK_DAYS
    )
    changes = lookback_totals.withColumn(
        "new_cases", increase("cases_then", series_window(*snapshot_key))
    )
    means = changes.withColumn(
        "new_cases_avg_then", rolling_mean("new_cases", series_window(*snapshot_key))
    )
    return means.filter("rank = 1")


def _filter_changed_rows(
    df: DataFrame, window: WindowSpec, columns: Sequence[str] = ("value",)
) -> DataFrame:
    """Keep each window partition's first row and rows whose ``columns`` differ from the prior row."""
    values = struct(*columns)
    has_changed = ~lag(values).over(window).eqNullSafe(values)
    return df.withColumn("differs", has_changed).filter("differs").drop("differs")


def _get_changed_record_versions(records: DataFrame) -> DataFrame:
    """Drop consecutive duplicate fetches and keep only records with more than one version."""
    partitioned_by_day = repartition_by_keys(
        records.withColumn("day", utc_day("fetched_at")), [*BLOCK_KEY, "day"]
    )
    daily_window = Window.partitionBy(*BLOCK_KEY, "day", "record_key").orderBy(
        *RECORD_VERSION
    )
    daily_versions = repartition_by_keys(
        _filter_changed_rows(partitioned_by_day, daily_window, RECORD_CONTENT).drop(
            "day"
        ),
        BLOCK_KEY,
    )
    record_window = Window.partitionBy(*BLOCK_KEY, "record_key")
    versions = _filter_changed_rows(
        daily_versions, record_window.orderBy(*RECORD_VERSION), RECORD_CONTENT
    )
    with_version_count = versions.withColumn("versions", count("*").over(record_window))
    return with_version_count.filter("versions > 1").drop("versions")


def _find_revised_records(records: DataFrame) -> DataFrame:
    """Return records with conflicting versions, along with the ``first_revised`` slot.

    Most versions only append values. Comparing each version's arrays with those of the longest
    version avoids unpivoting append-only records. If the headers differ, every slot counts as
    revised. When headers contain the dates, even an appended header may restate an earlier day.
    """
    record_window = Window.partitionBy(*BLOCK_KEY, "record_key")
    longest_first = record_window.orderBy(size("texts").desc())
    has_date_headers = build_feed_predicate(
        filter_by_layout(ALL_FEEDS, Layout.DATED_COLUMNS)
    )
    first_diff_expr = f"""
        CASE WHEN NOT names <=> slice(longest.names, 1, size(texts)) THEN 0
             WHEN {has_date_headers} AND size(names) < size(longest.names) THEN 0
             WHEN NOT texts <=> slice(longest.texts, 1, size(texts))
             THEN array_position(zip_with(texts, longest.texts, (a, b) -> a <=> b), false) - 1
        END"""
    longest_version = first(struct("names", "texts")).over(longest_first)
    with_longest = records.withColumn("longest", longest_version)
    differences = with_longest.withColumn("first_revised", expr(first_diff_expr)).drop(
        "longest"
    )
    with_first_revised = differences.withColumn(
        "first_revised", F.min("first_revised").over(record_window)
    )
    return with_first_revised.filter("first_revised IS NOT NULL")
