"""Recipes for row-level expressions: rates, keys, dates and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, try_divide

from epitally.functions.dates import date_from_header, parse_date
from epitally.functions.labels import format_thousands, one_in_n
from epitally.functions.numbers import (
    add_measures,
    per_capita,
    percent_to_fraction,
    safe_ratio,
    to_count,
)
from epitally.functions.text import age_band_label, recode, slugify
from epitally.operators.reshape import pivot_wider
from epitally.plans.county import county_cases
from epitally.plans.county_sql import COUNTY_CASES_SQL
from epitally.plans.demographics import RACE_LABELS
from epitally.plans.demographics_sql import AGE_LABEL_SQL, RACE_LABEL_SQL
from epitally.plans.geography import COUNTY
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.plans.maps_sql import FRACTION_LABELS_SQL
from epitally.plans.occupancy import county_occupancy_weekly, with_bed_metrics
from epitally.plans.occupancy_sql import BED_METRICS_SQL, WEEKLY_OCCUPANCY_SQL
from epitally.plans.quality_sql import OWN_DATES_SQL
from epitally.sources import feeds
from epitally.sources.cells import offset_to_date, read_cells, read_records
from epitally.sources.cells_sql import CELLS_SQL, COUNTED_CELLS_SQL, CURRENT_FIELDS_SQL
from epitally.sources.tables import read_table


def compute_icu_beds_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly ICU beds per 100,000 residents for each county."""
    population = read_table(spark, data_dir, "county_population").drop("county")
    weekly = county_occupancy_weekly(spark, data_dir).join(population, "fips")
    rate = per_capita("icu_beds", "population").alias("icu_beds_100k")
    return weekly.select(*COUNTY, "collection_week", rate)


ICU_BEDS_PER_CAPITA_SQL = f"""
SELECT state, w.county, collection_week, icu_beds / nullif(population, 0) * 100000 AS icu_beds_100k
FROM ({WEEKLY_OCCUPANCY_SQL}) AS w JOIN county_population USING (fips)"""


def compute_positivity_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the percentages in the county positivity feed to fractions."""
    cells = read_cells(spark, data_dir, [feeds.COUNTY_POSITIVITY])
    return cells.select(
        "state", "name", "date", percent_to_fraction("value").alias("fraction")
    )


POSITIVITY_FRACTIONS_SQL = f"""
SELECT state, name, date, value / 100 AS fraction
FROM ({CELLS_SQL}) WHERE feed = 'positivity_by_county'"""


def compute_hospital_icu_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ICU occupancy for each hospital row; null if the hospital has no ICU beds."""
    hospitals = with_bed_metrics(read_table(spark, data_dir, "hospital_weeks"))
    ratio = safe_ratio("icu_beds_occupied", "icu_beds").alias("icu_percent_occupied")
    return hospitals.select(*HOSPITAL_WEEK, ratio)


HOSPITAL_ICU_OCCUPANCY_SQL = f"""
SELECT hospital_pk, collection_week, icu_beds_occupied / nullif(icu_beds, 0) AS icu_percent_occupied
FROM ({BED_METRICS_SQL})"""


def compute_daily_deaths_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed and probable deaths per race and day; null unless both are reported."""
    death_feeds = [feeds.RACE_CONFIRMED_DEATHS, feeds.RACE_PROBABLE_DEATHS]
    feed_names = [feed.name for feed in death_feeds]
    keys = ["state", "name", "date"]
    wide = pivot_wider(
        read_cells(spark, data_dir, death_feeds), keys, "feed", "value", feed_names
    )
    return wide.select(*keys, add_measures(*map(to_count, feed_names)).alias("deaths"))


DAILY_DEATHS_BY_RACE_SQL = f"""
SELECT state, name, date, CASE WHEN count(amount) = 2 THEN sum(amount)::BIGINT END AS deaths
FROM ({COUNTED_CELLS_SQL}) WHERE suffix(feed, '_deaths_by_race') GROUP BY state, name, date"""


def build_county_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each county display name to match the key format of the tests feed."""
    labels = read_table(spark, data_dir, "county_labels")
    return labels.select("state", "county_name", slugify("county_name").alias("slug"))


COUNTY_SLUGS_SQL = """
SELECT state, county_name,
    replace(replace(replace(lower(county_name), '.', ''), '''', ''), ' ', '_') AS slug
FROM county_labels"""


def label_age_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case totals with age band display labels."""
    cells = read_cells(spark, data_dir, [feeds.AGE_CASES])
    return cells.select("state", age_band_label("name").alias("age"), "date", "value")


LABELLED_AGE_CASES_SQL = f"""
SELECT state, {AGE_LABEL_SQL} AS age, date, value FROM ({CELLS_SQL}) WHERE feed = 'cases_by_age'"""


def label_race_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case totals with race display labels; unmapped names are left unchanged."""
    cells = read_cells(spark, data_dir, [feeds.RACE_CASES])
    return cells.select(
        "state", recode("name", RACE_LABELS).alias("race"), "date", "value"
    )


LABELLED_RACE_CASES_SQL = f"""
SELECT state, {RACE_LABEL_SQL} AS race, date, value
FROM ({CELLS_SQL}) WHERE feed = 'cases_by_race'"""


def parse_reported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date reported in each statewide record; the format varies by state."""
    records = read_records(spark, data_dir, feeds.STATE_FEEDS)
    date_columns = [
        offset_to_date(feeds.STATE_FEEDS).alias("date"),
        parse_date("lead_text").alias("own_date"),
    ]
    return records.select("state", "feed", *date_columns)


REPORTED_DATES_SQL = f"""
SELECT * FROM ({OWN_DATES_SQL}) WHERE suffix(feed, '_statewide') OR feed = 'hospital_census'"""


def parse_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from the headers of each state's tests feed; null for non-date headers."""
    records = read_records(spark, data_dir, [feeds.COUNTY_TESTS])
    headers = records.select("state", explode("names").alias("clean_name")).distinct()
    return headers.withColumn("date", date_from_header("clean_name"))


HEADER_DATES_SQL = f"""
SELECT DISTINCT state, clean_name, date
FROM ({CURRENT_FIELDS_SQL}) WHERE feed = 'tests_by_county' AND slot >= 0"""


def format_county_fraction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cumulative cases as "h in k residents" for each county and day."""
    label = one_in_n(try_divide("cases", "population")).alias("fraction_label")
    return county_cases(spark, data_dir).select(*COUNTY, "date", label)


COUNTY_FRACTION_LABELS_SQL = f"""
WITH shares AS (SELECT *, cases / nullif(population, 0) AS share FROM ({COUNTY_CASES_SQL}))
SELECT state, county, date, fraction_label
FROM shares LEFT JOIN ({FRACTION_LABELS_SQL.format("shares")}) USING (share)"""


def format_county_rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format cumulative cases per 100,000 by county and day as integers with thousands separators."""
    label = format_thousands(per_capita("cases", "population")).alias("rate_label")
    return county_cases(spark, data_dir).select(*COUNTY, "date", label)


COUNTY_RATE_LABELS_SQL = f"""
SELECT state, county, date,
    format('{{:,}}', CAST(round(cases / nullif(population, 0) * 100000) AS BIGINT)) AS rate_label
FROM ({COUNTY_CASES_SQL})"""
