"""Recipes for joins and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from epitally.functions.dates import week_start
from epitally.functions.numbers import count_or_zero
from epitally.operators.filters import filter_by_keys
from epitally.operators.joins import (
    align,
    broadcast_if_small,
    join_dimension,
    join_last_match,
)
from epitally.plans.county import DAY_COLUMNS
from epitally.plans.drilldown import DEFAULT_COUNTY, find_counties_by_name
from epitally.plans.drilldown_sql import CHOSEN_COUNTIES_SQL
from epitally.plans.geography import (
    COUNTY,
    counties_with_fips,
    listed_counties,
    assign_display_names,
    zip_crosswalk,
)
from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL, ZIP_CROSSWALK_SQL
from epitally.plans.statewide import (
    STATE_DATE_KEY,
    state_cases,
    state_deaths,
    state_tests,
)
from epitally.plans.statewide_sql import (
    STATE_CASES_SQL,
    STATE_DEATHS_SQL,
    STATE_TESTS_SQL,
)
from epitally.sources.cells import read_cells
from epitally.sources.cells_sql import WEEK_START_SQL
from epitally.sources.feeds import COUNTY_DEATH_FEEDS, Feed
from epitally.sources.tables import read_table, read_tables


def join_reports_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facility reports to their county, dropping reports with an unmatched FIPS code."""
    reports, codes = read_tables(spark, data_dir, "facility_reports", "county_codes")
    with_county = reports.join(
        broadcast_if_small(counties_with_fips(codes)), ["state", "fips"]
    )
    return with_county.select("report_id", *COUNTY, "report_date", "cases")


REPORTS_WITH_COUNTY_SQL = f"""
SELECT report_id, state, county, report_date, cases
FROM facility_reports JOIN ({COUNTIES_WITH_FIPS_SQL}) USING (state, fips)"""


def join_confirmed_and_probable_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join both county death series by day; ``unknown`` matches on its null FIPS code."""
    counties = listed_counties(read_table(spark, data_dir, "county_codes"))

    def read_death_series(feed: Feed, output_column: str) -> DataFrame:
        cells = read_cells(spark, data_dir, [feed]).withColumnRenamed("name", "county")
        with_county = join_dimension(cells, counties, COUNTY)
        return with_county.select(
            *DAY_COLUMNS, count_or_zero("value").alias(output_column)
        )

    return align(
        list(map(read_death_series, COUNTY_DEATH_FEEDS, ["confirmed", "probable"])),
        DAY_COLUMNS,
    )


def join_zips_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ZIP population rows to the crosswalk, adding each ZIP's county in each state."""
    zips = read_table(spark, data_dir, "zip_population")
    return zips.join(zip_crosswalk(spark, data_dir), "zip", "left")


ZIPS_WITH_COUNTY_SQL = (
    f"SELECT * FROM zip_population LEFT JOIN ({ZIP_CROSSWALK_SQL}) USING (zip)"
)


def enrich_state_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deaths and tests onto the statewide case series."""
    series = [
        reader(spark, data_dir) for reader in (state_cases, state_deaths, state_tests)
    ]
    return align(series, STATE_DATE_KEY, "left")


ENRICHED_STATE_CASES_SQL = f"""
SELECT * FROM ({STATE_CASES_SQL})
LEFT JOIN ({STATE_DEATHS_SQL}) USING (state, date)
LEFT JOIN ({STATE_TESTS_SQL}) USING (state, date)"""


def count_weekly_rows_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's rows by state and week, including weeks present in any source."""
    date_columns = {
        "hospital_weeks": "collection_week",
        "hospital_updates": "collection_week",
        "facility_reports": "report_date",
    }
    counts = [
        read_table(spark, data_dir, table)
        .groupBy("state", week_start(date_column).alias("week"))
        .agg(count("*").alias(table))
        for table, date_column in date_columns.items()
    ]
    return align(counts, ["state", "week"], "full")


WEEKLY_ROWS_BY_SOURCE_SQL = f"""
SELECT state, {WEEK_START_SQL.format("date")} AS week,
    nullif(count(*) FILTER (source = 1), 0) AS hospital_weeks,
    nullif(count(*) FILTER (source = 2), 0) AS hospital_updates,
    nullif(count(*) FILTER (source = 3), 0) AS facility_reports
FROM (
    SELECT 1 AS source, state, collection_week AS date FROM hospital_weeks
    UNION ALL SELECT 2, state, collection_week FROM hospital_updates
    UNION ALL SELECT 3, state, report_date FROM facility_reports
) GROUP BY 1, 2"""


def join_names_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join county display names to codes by list position, keeping the position column."""
    return assign_display_names(
        *read_tables(spark, data_dir, "county_labels", "county_codes")
    )


def filter_hospitals_by_county(
    spark: SparkSession, data_dir: str, county_name: str = DEFAULT_COUNTY
) -> DataFrame:
    """Return the hospital rows for counties with the given display name."""
    hospitals = read_table(spark, data_dir, "hospital_weeks")
    county_keys = find_counties_by_name(spark, data_dir, county_name).withColumnRenamed(
        "fips", "fips_code"
    )
    return hospitals.transform(filter_by_keys(county_keys))


HOSPITALS_BY_COUNTY_SQL = f"""
SELECT h.* FROM hospital_weeks AS h
JOIN ({CHOSEN_COUNTIES_SQL}) AS c ON c.state = h.state AND c.fips = h.fips_code"""


def get_latest_report_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each map feature to the most recently received facility report in its county."""
    features, reports = read_tables(spark, data_dir, "map_features", "facility_reports")
    joined = join_last_match(features, reports, ["fips"], ["received_at", "report_id"])
    return joined.select("feature_id", "fips", "facility_id", "report_date", "cases")


LATEST_REPORT_PER_FEATURE_SQL = """
SELECT feature_id, fips, facility_id, report_date, cases
FROM map_features LEFT JOIN facility_reports USING (fips)
QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY received_at DESC, report_id DESC) = 1"""
