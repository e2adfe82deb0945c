"""Daily county time series, individually and combined into one panel.

Missing counts are treated as 0 before differencing, so a gap in a cumulative feed appears as
a day without cases followed by a spike. ``quality.cumulative_anomalies`` lists such gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, max_by, when

from epitally.functions.core import alias_columns
from epitally.functions.numbers import (
    add_measures,
    count_or_zero,
    per_capita,
    percent_to_fraction,
)
from epitally.operators.joins import repartition_by_keys, join_dimension, union_by_name
from epitally.operators.reshape import split_suffix
from epitally.operators.series import (
    DAYS_PER_WEEK,
    series_window,
    increase,
    rolling_mean,
    rolling_sum,
)
from epitally.plans.geography import COUNTY, listed_counties, counties_with_population
from epitally.plans.occupancy import RATIOS, county_occupancy_weekly, daily_occupancy
from epitally.sources import feeds
from epitally.sources.cells import get_current_cells, read_cells
from epitally.sources.feeds import Feed
from epitally.sources.tables import read_tables

DAY_COLUMNS = ("state", "date", "county", "fips")
CASE_COLUMNS = (
    *DAY_COLUMNS,
    "population",
    "cases",
    "new_cases",
    "new_cases_avg",
    "new_cases_100k",
    "new_cases_100k_avg",
)
DEATH_METRICS = ("deaths", "new_deaths", "new_deaths_avg")
TEST_METRICS = ("new_tests", "new_tests_avg")

# Output column for each count feed, and for each header suffix of the positivity feed.
_COUNT_COLUMNS_BY_FEED = {
    feeds.COUNTY_CASES: "cases",
    feeds.COUNTY_CONFIRMED_DEATHS: "confirmed_deaths",
    feeds.COUNTY_PROBABLE_DEATHS: "probable_deaths",
    feeds.COUNTY_TESTS: "new_tests",
}
_POSITIVITY_COLUMNS = {"percent_positive": "pos", "rolling_avg": "pos_avg"}

PANEL_COLUMNS = (
    *CASE_COLUMNS,
    *DEATH_METRICS,
    *TEST_METRICS,
    *_POSITIVITY_COLUMNS.values(),
    *RATIOS,
)


def case_series(cells: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute ``CASE_COLUMNS`` from case feed cells for ``counties``, which include population.

    Also adds ``week_cases``, the integer sum behind both means, for exact comparisons.
    """
    daily = cells.select(
        "state",
        col("name").alias("county"),
        "date",
        count_or_zero("value").alias("cases"),
    )
    return _with_case_metrics(join_dimension(daily, counties, COUNTY))


def county_panel(
    cells: DataFrame, counties: DataFrame, weekly_occupancy: DataFrame
) -> DataFrame:
    """Build a wide table of all county metrics for the dates in the case feed.

    Each series is first computed over its own full history, so a mean may include dates
    that are not in the panel. The pivot and all windows share one shuffle by county.
    """
    daily = _pivot_by_day(cells, feeds.COUNTY_FEEDS, counties, weekly_occupancy)
    return _with_all_metrics(daily).select(*PANEL_COLUMNS)


def count_panel(
    cells: DataFrame, counties: DataFrame, weekly_occupancy: DataFrame | None = None
) -> DataFrame:
    """Build ``county_panel`` without the large positivity feed; occupancy is optional."""
    daily = _with_all_metrics(
        _pivot_by_day(cells, feeds.COUNTY_COUNT_FEEDS, counties, weekly_occupancy)
    )
    return daily.select(
        *[column for column in PANEL_COLUMNS if column in daily.columns]
    )


def read_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counties that have a case series, with their codes and populations."""
    return counties_with_population(
        *read_tables(spark, data_dir, "county_codes", "county_population")
    )


def read_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``case_series`` over the full archive."""
    cells = read_cells(spark, data_dir, [feeds.COUNTY_CASES])
    return case_series(
        repartition_by_keys(cells, ["state", "name"]), read_counties(spark, data_dir)
    )


def county_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases per county and per 100,000 residents, with their seven-day means."""
    return read_case_series(spark, data_dir).select(*CASE_COLUMNS)


def county_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed plus probable deaths, the increase and its mean, for dates in both feeds."""
    daily = _read_county_days(spark, data_dir, feeds.COUNTY_DEATH_FEEDS)
    deaths = _with_death_metrics(daily).filter("deaths IS NOT NULL")
    return deaths.select(*DAY_COLUMNS, *DEATH_METRICS)


def county_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily tests per county and their seven-day mean."""
    daily = _read_county_days(spark, data_dir, [feeds.COUNTY_TESTS])
    return _with_test_metrics(daily).select(*DAY_COLUMNS, *TEST_METRICS)


def county_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily test positivity per county and the feed's own rolling average, as fractions."""
    daily = _read_county_days(spark, data_dir, [feeds.COUNTY_POSITIVITY])
    return daily.select(*DAY_COLUMNS, *_POSITIVITY_COLUMNS.values())


def county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full county panel: cases, deaths, tests, positivity and hospital occupancy."""
    cells = read_cells(spark, data_dir, feeds.COUNTY_FEEDS)
    occupancy = county_occupancy_weekly(spark, data_dir)
    return county_panel(cells, read_counties(spark, data_dir), occupancy)


def _read_county_days(
    spark: SparkSession, data_dir: str, selected_feeds: Sequence[Feed]
) -> DataFrame:
    pages, codes = read_tables(spark, data_dir, "feed_pages", "county_codes")
    return _pivot_by_day(
        get_current_cells(pages, selected_feeds), selected_feeds, listed_counties(codes)
    )


def _pivot_by_day(
    cells: DataFrame,
    selected_feeds: Sequence[Feed],
    counties: DataFrame,
    weekly_occupancy: DataFrame | None = None,
) -> DataFrame:
    """Pivot to one row per county and date with each feed's raw value, null if it has no cell."""
    county = col("name")
    count = count_or_zero("value")
    value_exprs = {
        column: when(expr(feeds.build_feed_predicate([feed])), count)
        for feed, column in _COUNT_COLUMNS_BY_FEED.items()
        if feed in selected_feeds
    }
    if feeds.COUNTY_POSITIVITY in selected_feeds:
        is_positivity = expr(feeds.build_feed_predicate([feeds.COUNTY_POSITIVITY]))
        header_prefix, header_suffix = split_suffix("name", list(_POSITIVITY_COLUMNS))
        county = when(is_positivity, header_prefix).otherwise(county)
        for suffix, column in _POSITIVITY_COLUMNS.items():
            matches_metric = is_positivity & (header_suffix == suffix)
            value_exprs[column] = when(matches_metric, percent_to_fraction("value"))
    df = cells.select(
        "state", county.alias("county"), "date", *alias_columns(value_exprs)
    )
    agg_exprs = {column: F.max(column) for column in value_exprs}
    if weekly_occupancy is not None:
        df = union_by_name([df, daily_occupancy(weekly_occupancy).drop("fips")])
        agg_exprs.update({ratio: max_by(ratio, "collection_week") for ratio in RATIOS})
    daily = (
        repartition_by_keys(df, COUNTY)
        .groupBy(*COUNTY, "date")
        .agg(*alias_columns(agg_exprs))
    )
    return join_dimension(daily, counties, COUNTY)


def _with_all_metrics(daily: DataFrame) -> DataFrame:
    with_deaths_and_tests = _with_test_metrics(_with_death_metrics(daily))
    return _with_case_metrics(with_deaths_and_tests.filter("cases IS NOT NULL"))


def _with_case_metrics(daily: DataFrame) -> DataFrame:
    window = series_window(*COUNTY)
    with_new_cases = daily.withColumn("new_cases", increase("cases", window))
    with_week_cases = with_new_cases.withColumn(
        "week_cases", rolling_sum("new_cases", window)
    )
    mean = expr(f"week_cases / {DAYS_PER_WEEK}")
    return with_week_cases.withColumns(
        {
            "new_cases_avg": mean,
            "new_cases_100k": per_capita("new_cases", "population"),
            "new_cases_100k_avg": per_capita(mean, "population"),
        }
    )


def _with_death_metrics(daily: DataFrame) -> DataFrame:
    totals = daily.withColumn(
        "deaths", add_measures("confirmed_deaths", "probable_deaths")
    )
    flagged, window = _non_null_series(totals, "deaths")
    with_new_deaths = flagged.withColumn("new_deaths", increase("deaths", window))
    return with_new_deaths.withColumn(
        "new_deaths_avg", rolling_mean("new_deaths", window)
    )


def _with_test_metrics(daily: DataFrame) -> DataFrame:
    flagged, window = _non_null_series(daily, "new_tests")
    return flagged.withColumn("new_tests_avg", rolling_mean("new_tests", window))


def _non_null_series(daily: DataFrame, metric_col: str) -> tuple[DataFrame, WindowSpec]:
    """Flag rows with a non-null ``metric_col`` and return them with a window by county and flag."""
    flag_col = f"has_{metric_col}"
    return daily.withColumn(flag_col, isnotnull(metric_col)), series_window(
        *COUNTY, flag_col
    )
