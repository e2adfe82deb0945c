"""Recipes for time series: dates, deltas, rolling means and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.numbers import count_or_zero, to_count
from epitally.operators.series import (
    series_window,
    delta,
    increase,
    rolling_mean,
    running_total,
)
from epitally.plans.county_sql import WEEK_MEAN_SQL
from epitally.plans.facilities import latest_reports
from epitally.plans.facilities_sql import DEDUPLICATED_REPORTS_SQL
from epitally.plans.statewide import STATE_DATE_KEY, state_hospitalizations
from epitally.plans.statewide_sql import STATE_HOSPITALIZATIONS_SQL, STATE_WINDOW_SQL
from epitally.sources.cells import offset_to_date, read_cells, read_records
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, CURRENT_FIELDS_SQL
from epitally.sources.feeds import AGE_CASES, COUNTY_TESTS, STATE_FEEDS
from epitally.sources.tables import read_table


def derive_statewide_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date of each statewide feed record from its position."""
    records = read_records(spark, data_dir, STATE_FEEDS)
    return records.select(
        "state", "feed", "position", offset_to_date(STATE_FEEDS).alias("date")
    )


STATEWIDE_RECORD_DATES_SQL = f"""
SELECT state, feed, position, date FROM ({CURRENT_FIELDS_SQL})
WHERE header IS NULL AND (suffix(feed, '_statewide') OR feed = 'hospital_census')"""


def compute_facility_case_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed change in cases between each facility's consecutive reports."""
    keys = ("facility_id", "report_date")
    deduplicated = latest_reports(
        read_table(spark, data_dir, "facility_reports"), *keys
    )
    change = delta("cases", series_window("facility_id", order="report_date"))
    return deduplicated.select(*keys, "cases", change.alias("change"))


FACILITY_CASE_CHANGES_SQL = f"""
SELECT facility_id, report_date, cases,
    cases - lag(cases) OVER (PARTITION BY facility_id ORDER BY report_date) AS change
FROM ({DEDUPLICATED_REPORTS_SQL})"""


def compute_new_cases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new cases per age band, clamping downward corrections to 0."""
    totals = read_cells(spark, data_dir, [AGE_CASES]).withColumn(
        "cases", count_or_zero("value")
    )
    new_cases = increase("cases", series_window("state", "name"))
    return totals.select("state", "name", "date", "cases", new_cases.alias("new_cases"))


def compute_icu_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily ICU patient count and its seven-day rolling mean."""
    mean = rolling_mean("icu", series_window("state"))
    return state_hospitalizations(spark, data_dir).select(
        *STATE_DATE_KEY, "icu", mean.alias("icu_avg")
    )


ICU_ROLLING_MEAN_SQL = f"""
SELECT state, date, icu, {WEEK_MEAN_SQL.format("icu")} AS icu_avg
FROM ({STATE_HOSPITALIZATIONS_SQL}) {STATE_WINDOW_SQL}"""


def compute_cumulative_county_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two running test totals per county: one propagates nulls, the other skips them."""
    daily_tests = read_cells(spark, data_dir, [COUNTY_TESTS]).withColumn(
        "tests", to_count("value")
    )
    county_window = series_window("state", "name")
    return daily_tests.select(
        "state",
        "name",
        "date",
        running_total("tests", county_window).alias("total_tests"),
        running_total("tests", county_window, skip_nulls=True).alias("known_tests"),
    )


CUMULATIVE_COUNTY_TESTS_SQL = f"""
SELECT state, name, date,
    CASE WHEN count(amount) OVER series = count(*) OVER series
         THEN CAST(sum(amount) OVER series AS BIGINT) END AS total_tests,
    CAST(sum(amount) OVER series AS BIGINT) AS known_tests
FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'tests_by_county'
WINDOW series AS (PARTITION BY state, name ORDER BY date)"""
