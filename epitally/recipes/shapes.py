"""Recipes for pivoting, unpivoting and filling date gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from epitally.functions.dates import week_start
from epitally.functions.numbers import count_or_zero
from epitally.operators.reshape import (
    complete_grid,
    pivot_wider,
    unpivot_split,
    weekly_to_daily,
)
from epitally.plans.demographics import RACE_LABELS
from epitally.plans.geography import COUNTY, SHARE_COLUMNS, counties_with_fips
from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL
from epitally.plans.occupancy import county_occupancy_weekly
from epitally.plans.occupancy_sql import WEEKLY_OCCUPANCY_SQL
from epitally.recipes.groups import STATE_BED_TOTALS_SQL, compute_state_bed_totals
from epitally.sources.cells import read_cells
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, WEEK_START_SQL
from epitally.sources.feeds import COUNTY_CASES, RACE_CASES, ZIP_CASES, Feed
from epitally.sources.tables import read_table, read_tables


def unpivot_shares_by_address_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four address shares of each ZIP and county into rows, including nulls."""
    zip_column, fips_column, *ratio_columns = SHARE_COLUMNS
    shares = read_table(spark, data_dir, "zip_overlap")
    return shares.unpivot([zip_column, fips_column], ratio_columns, "kind", "ratio")


SHARES_BY_ADDRESS_KIND_SQL = """
SELECT * FROM zip_overlap
UNPIVOT INCLUDE NULLS (ratio FOR kind IN (res_ratio, bus_ratio, oth_ratio, tot_ratio))"""


def unpivot_occupancy_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot weekly county occupancy, splitting each column name into ward and measure."""
    weekly = county_occupancy_weekly(spark, data_dir)
    measures = ["beds", "beds_occupied", "percent_occupied"]
    return unpivot_split(weekly, [*COUNTY, "collection_week"], measures, entity="ward")


OCCUPANCY_BY_WARD_SQL = f"""
SELECT state, county, collection_week, split_part(header, '_', 1) AS ward,
    substr(header, strpos(header, '_') + 1) AS measure, value
FROM ({WEEKLY_OCCUPANCY_SQL})
UNPIVOT INCLUDE NULLS (value FOR header IN (COLUMNS('^(inpatient|icu)_')))"""


def pivot_cases_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily case totals to one column per race and ethnicity."""
    cells = read_cells(spark, data_dir, [RACE_CASES])
    return pivot_wider(cells, ["state", "date"], "name", "value", list(RACE_LABELS))


CASES_BY_RACE_WIDE_SQL = f"""
SELECT * FROM (
    SELECT state, date, name, value FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'cases_by_race'
) PIVOT (max(value) FOR name IN ('african_american', 'asian', 'white', 'hispanic', 'other'))"""


def unpivot_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the county case feed (one row per day), filling missing totals with 0."""
    return _read_case_totals(spark, data_dir, COUNTY_CASES, "county")


COUNTY_TOTALS_SQL = f"""
SELECT state, name AS county, date, coalesce(amount, 0) AS cases
FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'cases_by_county'"""


def unpivot_zip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ZIP case feed (one column per day), filling missing totals with 0."""
    return _read_case_totals(spark, data_dir, ZIP_CASES, "zip")


def upsample_state_beds_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each state's weekly bed totals for every day, for charting alongside daily series."""
    return weekly_to_daily(compute_state_bed_totals(spark, data_dir), "collection_week")


DAILY_STATE_BEDS_SQL = f"""
SELECT *, collection_week + unnest([0, 1, 2, 3, 4, 5, 6]) AS date FROM ({STATE_BED_TOTALS_SQL})"""


def build_weekly_report_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facility reports per county for each week its state reported; null if there are none."""
    reports, codes = read_tables(spark, data_dir, "facility_reports", "county_codes")
    counts = reports.groupBy(
        "state", "fips", week_start("report_date").alias("week")
    ).agg(count("*").alias("reports"))
    grid = complete_grid(
        counts, counties_with_fips(codes), ["fips"], "week", within=["state"]
    )
    return grid.select(*COUNTY, "week", "reports")


WEEKLY_REPORT_GRID_SQL = f"""
WITH counts AS (
    SELECT state, fips, {WEEK_START_SQL.format("report_date")} AS week, count(*) AS reports
    FROM facility_reports WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT state, county, week, reports
FROM ({COUNTIES_WITH_FIPS_SQL})
JOIN (SELECT DISTINCT state, week FROM counts) USING (state)
LEFT JOIN counts USING (state, fips, week)"""


def _read_case_totals(
    spark: SparkSession, data_dir: str, feed: Feed, location_column: str
) -> DataFrame:
    cells = read_cells(spark, data_dir, [feed]).withColumnRenamed(
        "name", location_column
    )
    return cells.select(
        "state", location_column, "date", count_or_zero("value").alias("cases")
    )
