"""Daily statewide time series, read from statewide feeds rather than aggregated from counties.

Unlike county metrics, missing counts stay null here and downward corrections stay negative.
Each series is computed over its own dates, marked by a ``has_...`` flag, so all four can share
one table and one shuffle by state. Only current records are shuffled, so even the most
frequently fetched state has just five rows per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, desc, expr, isnotnull, lit, when

from epitally.functions.core import alias_columns
from epitally.functions.numbers import percent_to_fraction, to_count
from epitally.operators.aggregates import best_per_group
from epitally.operators.series import series_window, delta, rolling_mean, running_total
from epitally.sources import feeds
from epitally.sources.cells import offset_to_date, read_records, value_at, value_by_name
from epitally.sources.feeds import Feed

STATE_DATE_KEY = ("state", "date")
CENSUS_METRICS = ("acute", "icu", "total_hospit", "total_hospit_avg")
TEST_METRICS = (
    "new_tests",
    "new_tests_avg",
    "total_tests",
    "positives",
    "pos",
    "pos_avg",
)
CASE_METRICS = ("cases", "new_cases", "avg_new_cases")
DEATH_METRICS = ("deaths", "new_deaths", "avg_new_deaths")

# Columns to extract from each feed. Census headers vary, so those values are read by position.
_METRIC_EXTRACTORS: dict[Feed, Callable[[], dict[str, Column]]] = {
    feeds.HOSPITAL_CENSUS: lambda: {
        "acute": to_count(value_at(0)),
        "icu": to_count(value_at(1)),
        "total_hospit": to_count(value_at(2)),
    },
    feeds.STATE_TESTS: lambda: {
        "has_tests": lit(True),
        "new_tests": to_count(value_by_name("number_of_tests")),
        "positives": to_count(value_by_name("number_of_positives")),
        "pos": percent_to_fraction(value_by_name("percent_positive")),
        "pos_avg": percent_to_fraction(value_by_name("rolling_avg")),
    },
    feeds.STATE_CASES: lambda: _build_total_columns("cases"),
    feeds.STATE_CONFIRMED_DEATHS: lambda: _build_total_columns("confirmed"),
    feeds.STATE_PROBABLE_DEATHS: lambda: _build_total_columns("probable"),
}


def state_panel(records: DataFrame) -> DataFrame:
    """Combine the four series into a wide table covering every date present in any of them."""
    days = _aggregate_by_day(records, feeds.STATE_FEEDS)
    for add_metrics in (
        _with_census_metrics,
        _with_test_metrics,
        _with_case_metrics,
        _with_death_metrics,
    ):
        days = add_metrics(days)
    return days.filter("has_census OR has_tests OR has_cases OR has_confirmed").select(
        *STATE_DATE_KEY, *CENSUS_METRICS, *TEST_METRICS, *CASE_METRICS, *DEATH_METRICS
    )


def get_latest_headlines(panel: DataFrame) -> DataFrame:
    """Return each state's latest panel row, with the net change in hospital patients."""
    changes = panel.withColumn(
        "hospit_change", delta("total_hospit", series_window("state"))
    )
    latest = best_per_group(changes, ["state"], [desc("date")])
    return latest.select(
        *STATE_DATE_KEY, "new_cases", "new_deaths", "total_hospit", "hospit_change"
    )


def state_hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acute, ICU, total and rolling mean total patients for days with an acute count."""
    days = _with_census_metrics(
        _read_daily_metrics(spark, data_dir, [feeds.HOSPITAL_CENSUS])
    )
    return days.filter("has_census").select(*STATE_DATE_KEY, *CENSUS_METRICS)


def state_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, seven-day mean and cumulative tests, with positives and reported positivity."""
    return _with_test_metrics(
        _read_daily_metrics(spark, data_dir, [feeds.STATE_TESTS])
    ).select(*STATE_DATE_KEY, *TEST_METRICS)


def state_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative cases, their signed daily change and its seven-day mean."""
    days = _with_case_metrics(_read_daily_metrics(spark, data_dir, [feeds.STATE_CASES]))
    return days.filter("has_cases").select(*STATE_DATE_KEY, *CASE_METRICS)


def state_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed plus any probable deaths, their daily change and its seven-day mean.

    Only dates present in the confirmed deaths feed are included.
    """
    days = _with_death_metrics(
        _read_daily_metrics(spark, data_dir, feeds.STATE_DEATH_FEEDS)
    )
    return days.filter("has_confirmed").select(*STATE_DATE_KEY, *DEATH_METRICS)


def read_cases_and_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the case and death series into one table, skipping the other statewide feeds."""
    days = _read_daily_metrics(
        spark, data_dir, [feeds.STATE_CASES, *feeds.STATE_DEATH_FEEDS]
    )
    return _with_death_metrics(_with_case_metrics(days)).select(
        *STATE_DATE_KEY, *CASE_METRICS, *DEATH_METRICS
    )


def state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statewide panel of hospitalizations, tests, cases and deaths."""
    return state_panel(read_records(spark, data_dir, feeds.STATE_FEEDS))


def daily_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest metrics. Lagging feeds yield null and are not forward-filled."""
    return get_latest_headlines(state_daily(spark, data_dir))


def _build_total_columns(metric: str) -> dict[str, Column]:
    has_count = when(array_contains("names", "count"), True)
    return {f"has_{metric}": has_count, metric: to_count(value_by_name("count"))}


def _read_daily_metrics(
    spark: SparkSession, data_dir: str, source_feeds: Sequence[Feed]
) -> DataFrame:
    return _aggregate_by_day(read_records(spark, data_dir, source_feeds), source_feeds)


def _aggregate_by_day(records: DataFrame, source_feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per state and date with each feed's metrics, null where it has no record."""
    metrics = {
        name: when(expr(feeds.build_feed_predicate([feed])), column)
        for feed in source_feeds
        for name, column in _METRIC_EXTRACTORS[feed]().items()
    }
    days = records.select(
        "state", offset_to_date(source_feeds).alias("date"), *alias_columns(metrics)
    )
    if len(source_feeds) == 1:
        return days
    aggregates = [expr(f"max({name}) AS {name}") for name in metrics]
    return days.repartition("state").groupBy(*STATE_DATE_KEY).agg(*aggregates)


def _with_census_metrics(days: DataFrame) -> DataFrame:
    has_census = isnotnull("acute")
    masked_cols = {
        name: when(has_census, col(name)) for name in ("icu", "total_hospit")
    }
    mean = rolling_mean("total_hospit", series_window("state", "has_census"))
    return days.withColumns({"has_census": has_census, **masked_cols}).withColumn(
        "total_hospit_avg", mean
    )


def _with_test_metrics(days: DataFrame) -> DataFrame:
    window = series_window("state", "has_tests")
    return days.withColumns(
        {
            "new_tests_avg": rolling_mean("new_tests", window),
            "total_tests": running_total("new_tests", window),
        }
    )


def _with_case_metrics(days: DataFrame) -> DataFrame:
    return _with_daily_changes(days, "cases", "has_cases")


def _with_death_metrics(days: DataFrame) -> DataFrame:
    totals = days.withColumn(
        "deaths", expr("try_add(confirmed, coalesce(probable, 0))")
    )
    return _with_daily_changes(totals, "deaths", "has_confirmed")


def _with_daily_changes(days: DataFrame, total_col: str, flag_col: str) -> DataFrame:
    window = series_window("state", flag_col)
    changes = days.withColumn(f"new_{total_col}", delta(total_col, window))
    return changes.withColumn(
        f"avg_new_{total_col}", rolling_mean(f"new_{total_col}", window)
    )
