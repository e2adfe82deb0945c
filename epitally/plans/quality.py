"""Data quality checks on the feeds, so upstream failures are not mistaken for low counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    datediff,
    explode,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_sum,
    zip_with,
)

from epitally.functions.dates import parse_date, utc_day
from epitally.functions.numbers import to_count
from epitally.functions.text import clean_names
from epitally.operators.joins import union_by_name
from epitally.plans.geography import zip_crosswalk
from epitally.sources import feeds
from epitally.sources.cells import SERIES_KEY, offset_to_date, read_cells, read_records
from epitally.sources.pages import (
    STATUS_GOOD,
    PAGE_OFFSET_KEY,
    with_attributes,
    with_status,
)
from epitally.sources.tables import read_table, read_tables

# Per measure: the statewide feed, then the county, age and race feeds that should each sum to it.
_RECONCILIATION_FEEDS = {
    "cases": (feeds.STATE_CASES, feeds.COUNTY_CASES, feeds.AGE_CASES, feeds.RACE_CASES),
    "confirmed_deaths": (
        feeds.STATE_CONFIRMED_DEATHS,
        feeds.COUNTY_CONFIRMED_DEATHS,
        feeds.AGE_CONFIRMED_DEATHS,
        feeds.RACE_CONFIRMED_DEATHS,
    ),
    "probable_deaths": (
        feeds.STATE_PROBABLE_DEATHS,
        feeds.COUNTY_PROBABLE_DEATHS,
        feeds.AGE_PROBABLE_DEATHS,
        feeds.RACE_PROBABLE_DEATHS,
    ),
}
_BREAKDOWNS = ("county", "age", "race")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``status``, ``record_count`` and ``deliveries`` count.

    ``body`` is set to null for successful pages to keep their payloads out of the shuffle.
    """
    outcomes = with_status(pages).withColumn(
        "body", expr(f"if(status = '{STATUS_GOOD}', NULL, body)")
    )
    group_cols = [*pages.columns, "status", "record_count"]
    return outcomes.groupBy(*group_cols).agg(count("*").alias("deliveries"))


def failed_pages(outcomes: DataFrame) -> DataFrame:
    """Return the failed fetches from ``page_outcomes``, including their response bodies."""
    return outcomes.filter(f"status != '{STATUS_GOOD}'").drop(
        "record_count", "deliveries"
    )


def audit_pages(outcomes: DataFrame) -> DataFrame:
    """Flag each failed fetch as ``recovered`` if a later fetch of the same page succeeded."""
    successful = outcomes.filter(f"status = '{STATUS_GOOD}'")
    latest_success = successful.groupBy(*PAGE_OFFSET_KEY).agg(
        F.max("fetched_at").alias("last_good_at")
    )
    return outcomes.join(latest_success, list(PAGE_OFFSET_KEY), "left").selectExpr(
        "page_id",
        *PAGE_OFFSET_KEY,
        "deliveries",
        "status",
        "record_count",
        f"CASE WHEN status != '{STATUS_GOOD}' THEN (last_good_at > fetched_at) IS TRUE END AS recovered",
    )


def feed_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's raw headers with their normalized names, flagging those added later.

    Pages are grouped by header list first, so each distinct list is normalized only once.
    """
    pages = with_attributes(read_table(spark, data_dir, "feed_pages")).selectExpr(
        "state",
        "feed",
        "page_id",
        "fetched_at",
        "array_distinct(array_compact(transform(attributes, a -> map_keys(a)))) AS layouts",
    )
    layouts = pages.groupBy("state", "feed", "layouts").agg(
        expr("count(DISTINCT page_id) AS page_count"),
        expr("min(fetched_at) AS first_seen"),
        expr("max(fetched_at) AS last_seen"),
    )
    header_pairs = transform(
        "layouts",
        lambda headers: zip_with(
            headers,
            clean_names(headers),
            lambda header, name: struct(
                header.alias("header"), name.alias("clean_name")
            ),
        ),
    )
    feed_start_expr = "min(CASE WHEN size(flatten(layouts)) > 0 THEN first_seen END)"
    catalog = (
        layouts.withColumn(
            "feed_start", expr(f"{feed_start_expr} OVER (PARTITION BY state, feed)")
        )
        .select("*", inline(array_distinct(flatten(header_pairs))))
        .groupBy("state", "feed", "header", "clean_name", "feed_start")
        .agg(
            expr("sum(page_count) AS page_count"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )
    added_later = utc_day("first_seen") > utc_day("feed_start")
    return catalog.withColumn("added_later", added_later).drop("feed_start")


def expected_feeds(county_codes: DataFrame) -> DataFrame:
    """Return one row per expected feed for each state in ``county_codes``."""
    feed_names = lit([feed.name for feed in feeds.ALL_FEEDS])
    return (
        county_codes.select("state").distinct().withColumn("feed", explode(feed_names))
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date range, gaps and freshness per expected state and feed, even if never fetched."""
    feed_stats = (
        read_cells(spark, data_dir, feeds.ALL_FEEDS)
        .groupBy("state", "feed")
        .agg(
            expr("count(DISTINCT name) AS name_count"),
            expr("count(*) AS cell_count"),
            expr("count_if(value IS NULL) AS null_cells"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(DISTINCT date) AS days"),
        )
    )
    expected = expected_feeds(read_table(spark, data_dir, "county_codes"))
    count_cols = ["name_count", "cell_count", "null_cells"]
    coverage = expected.join(feed_stats, ["state", "feed"], "left").fillna(
        0, count_cols
    )
    return coverage.selectExpr(
        "state",
        "feed",
        *count_cols,
        "first_date",
        "last_date",
        "int(datediff(last_date, first_date) + 1 - days) AS missing_days",
        "datediff(max(last_date) OVER (PARTITION BY state), last_date) AS days_behind",
    )


def feed_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily records whose offset-derived date differs from the date the source reports.

    A single skipped or duplicated day in the source shifts every later record of that feed.
    """
    day_feeds = feeds.filter_by_layout(feeds.ALL_FEEDS, feeds.Layout.DAY_ROWS)
    record_dates = read_records(spark, data_dir, day_feeds).select(
        "state",
        "feed",
        offset_to_date(day_feeds).alias("date"),
        parse_date("lead_text").alias("own_date"),
    )
    mismatches = record_dates.filter("NOT own_date <=> date")
    return mismatches.withColumn("drift_days", datediff("own_date", "date"))


def cumulative_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls and decreases in cumulative series, each with the previous non-null count."""
    cumulative_feeds = [feed for feed in feeds.ALL_FEEDS if feed.cumulative]
    cells = read_cells(spark, data_dir, cumulative_feeds).select(
        *SERIES_KEY, "date", to_count("value").alias("cell_count")
    )
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date)"
    with_previous = cells.selectExpr(
        "*",
        f"lag(cell_count) IGNORE NULLS {over_clause} AS previous_count",
        f"lag(if(cell_count IS NULL, NULL, date)) IGNORE NULLS {over_clause} AS previous_date",
    )
    anomalies = with_previous.filter(
        "previous_count IS NOT NULL AND (cell_count IS NULL OR cell_count < previous_count)"
    )
    return anomalies.selectExpr(
        *SERIES_KEY,
        "date",
        "if(cell_count IS NULL, 'hole', 'drop') AS kind",
        "cell_count",
        "previous_count",
        "previous_date",
    )


def state_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each statewide total against the sums of its county, age and race feeds."""
    source_feeds = [feed for group in _RECONCILIATION_FEEDS.values() for feed in group]
    total_predicate, *breakdown_predicates = (
        feeds.build_feed_predicate(group)
        for group in zip(*_RECONCILIATION_FEEDS.values())
    )
    when_clauses = " ".join(
        f"WHEN {feeds.build_feed_predicate(group)} THEN '{measure}'"
        for measure, group in _RECONCILIATION_FEEDS.items()
    )
    feed_sums = (
        read_cells(spark, data_dir, source_feeds)
        .filter(f"name = 'count' OR NOT {total_predicate}")
        .groupBy("state", "feed", "date")
        .agg(try_sum(to_count("value")).alias("amount"))
    )
    daily_totals = feed_sums.groupBy(
        "state", expr(f"CASE {when_clauses} END AS measure"), "date"
    ).agg(
        expr(f"bool_or({total_predicate}) AS has_total"),
        expr(f"max(amount) FILTER (WHERE {total_predicate}) AS state_total"),
        *[
            expr(f"max(amount) FILTER (WHERE {predicate}) AS {breakdown}_sum")
            for breakdown, predicate in zip(_BREAKDOWNS, breakdown_predicates)
        ],
    )
    gap_exprs = [
        f"state_total - {breakdown}_sum AS {breakdown}_gap" for breakdown in _BREAKDOWNS
    ]
    return (
        daily_totals.filter("has_total").drop("has_total").selectExpr("*", *gap_exprs)
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join keys missing from their lookup tables, with the number of affected rows."""
    county_codes, county_population, zip_population, hospitals, facilities = (
        read_tables(
            spark,
            data_dir,
            "county_codes",
            "county_population",
            "zip_population",
            "hospital_weeks",
            "facility_reports",
        )
    )
    county_counts = _count_by_key(
        read_cells(spark, data_dir, feeds.COUNTY_COUNT_FEEDS), "name"
    )
    zip_counts = (
        read_records(spark, data_dir, [feeds.ZIP_CASES])
        .selectExpr(
            "state", "record_key AS key_text", "bigint(size(texts)) AS affected"
        )
        .filter("affected > 0")
    )
    known_fips = county_codes.selectExpr("state", "fips AS key_text")
    missing_population = county_codes.filter("fips IS NOT NULL").join(
        county_population, ["county", "fips"], "left_anti"
    )
    checks = {
        "feed_county": _find_unmatched_keys(
            county_counts, county_codes.selectExpr("state", "county AS key_text")
        ),
        "county_population": _count_by_key(missing_population, "county"),
        "zip_population": _find_unmatched_keys(
            zip_counts, zip_population.selectExpr("zip AS key_text")
        ),
        "zip_county": _find_unmatched_keys(
            zip_counts,
            zip_crosswalk(spark, data_dir).selectExpr("state", "zip AS key_text"),
        ),
        "hospital_fips": _find_unmatched_keys(
            _count_by_key(hospitals, "fips_code"), known_fips
        ),
        "facility_fips": _find_unmatched_keys(
            _count_by_key(facilities, "fips"), known_fips
        ),
    }
    return union_by_name(
        unmatched.selectExpr(f"'{name}' AS check_name", "state", "key_text", "affected")
        for name, unmatched in checks.items()
    )


def _count_by_key(df: DataFrame, key_col: str) -> DataFrame:
    keys = df.selectExpr("state", f"{key_col} AS key_text").dropna()
    return keys.groupBy("state", "key_text").agg(count("*").alias("affected"))


def _find_unmatched_keys(key_counts: DataFrame, lookup: DataFrame) -> DataFrame:
    return key_counts.join(lookup, lookup.columns, "left_anti")
