"""Hospital occupancy by county, state and type, aggregated from the national capacity file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from epitally.functions.core import alias_columns
from epitally.functions.numbers import missing_to_null
from epitally.operators.aggregates import (
    quantiles,
    ratio_of_sums,
    subtotals,
    sum_or_zero,
)
from epitally.operators.filters import drop_incomplete_pairs
from epitally.operators.joins import broadcast_if_small
from epitally.operators.reshape import complete_grid, weekly_to_daily
from epitally.plans.geography import COUNTY, counties_with_fips
from epitally.sources.tables import read_table, read_tables

# Maps each bed metric to its source column in the national file.
BED_METRICS = {
    "inpatient_beds": "all_adult_hospital_inpatient_beds_7_day_avg",
    "inpatient_beds_occupied": "all_adult_hospital_inpatient_bed_occupied_7_day_avg",
    "icu_beds": "total_staffed_adult_icu_beds_7_day_avg",
    "icu_beds_occupied": "staffed_adult_icu_bed_occupancy_7_day_avg",
}
WARDS = ("inpatient", "icu")
BED_COLUMN_PAIRS = {ward: (f"{ward}_beds", f"{ward}_beds_occupied") for ward in WARDS}
RATIOS = tuple(f"{ward}_percent_occupied" for ward in WARDS)
AGGREGATE_COLUMNS = (
    *BED_COLUMN_PAIRS["inpatient"],
    RATIOS[0],
    *BED_COLUMN_PAIRS["icu"],
    RATIOS[1],
)
COUNTY_WEEK = (*COUNTY, "fips", "collection_week")


def with_bed_metrics(hospitals: DataFrame) -> DataFrame:
    """Add the ``BED_METRICS`` columns, replacing suppressed and NaN values with null."""
    return hospitals.withColumns(
        {name: missing_to_null(source) for name, source in BED_METRICS.items()}
    )


def filter_valid_reports(hospitals: DataFrame) -> DataFrame:
    """Drop reports with a null week or with exactly one null in a beds/occupied column pair."""
    reports = with_bed_metrics(hospitals.filter("collection_week IS NOT NULL"))
    return drop_incomplete_pairs(reports, BED_COLUMN_PAIRS.values()).withColumnRenamed(
        "fips_code", "fips"
    )


def occupancy_aggregates() -> list[Column]:
    """Build the expressions for ``AGGREGATE_COLUMNS``. The "percent" columns hold fractions."""
    aggregates = {}
    for (beds, occupied), ratio in zip(BED_COLUMN_PAIRS.values(), RATIOS):
        aggregates[beds], aggregates[occupied] = sum_or_zero(beds), sum_or_zero(
            occupied
        )
        aggregates[ratio] = ratio_of_sums(occupied, beds)
    return alias_columns(aggregates)


def weekly_occupancy(hospitals: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate occupancy for each county with a FIPS code, in every week its state reported.

    A county with no valid report gets nulls, which distinguishes it from one with zero beds.
    """
    aggregated = _aggregate_by_county(filter_valid_reports(hospitals))
    grid = complete_grid(
        aggregated, counties_with_fips(codes), ["fips"], "collection_week", ["state"]
    )
    return grid.select(*COUNTY_WEEK, *AGGREGATE_COLUMNS)


def county_occupancy_weekly(
    spark: SparkSession, data_dir: str, states: Sequence[str] = ()
) -> DataFrame:
    """Return weekly occupancy per county, optionally filtered to ``states``."""
    hospitals, codes = read_tables(spark, data_dir, "hospital_weeks", "county_codes")
    if states:
        hospitals = hospitals.filter(col("state").isin(*states))
    return weekly_occupancy(hospitals, codes)


def county_occupancy_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's occupancy in its state's latest week, aggregating only that week."""
    hospitals, codes = read_tables(spark, data_dir, "hospital_weeks", "county_codes")
    reports = filter_valid_reports(hospitals)
    max_week = F.max("collection_week").alias("collection_week")
    latest_weeks = broadcast_if_small(reports.groupBy("state").agg(max_week))
    aggregated = _aggregate_by_county(
        reports.join(latest_weeks, ["state", "collection_week"], "left_semi")
    )
    grid = counties_with_fips(codes).join(latest_weeks, "state")
    joined = grid.join(aggregated, ["state", "fips", "collection_week"], "left")
    return joined.select(*COUNTY_WEEK, *AGGREGATE_COLUMNS)


def daily_occupancy(weekly: DataFrame) -> DataFrame:
    """Expand each week's inpatient and ICU occupancy ratios to seven daily rows."""
    daily = weekly_to_daily(weekly, "collection_week")
    return daily.select("state", "date", "county", "fips", "collection_week", *RATIOS)


def county_occupancy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's daily occupancy for the weeks its state reported."""
    return daily_occupancy(county_occupancy_weekly(spark, data_dir))


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly occupancy by state and hospital type, with subtotals and national totals."""
    reports = filter_valid_reports(read_table(spark, data_dir, "hospital_weeks"))
    cleaned = reports.filter("state IS NOT NULL").fillna(
        {"hospital_subtype": "unknown"}
    )
    grouping_sets = {
        "state_subtype": ["state", "hospital_subtype"],
        "state": ["state"],
        "subtype": ["hospital_subtype"],
        "nation": [],
    }
    measures = [
        count_distinct("hospital_pk").alias("hospitals"),
        *occupancy_aggregates(),
    ]
    return subtotals(cleaned, grouping_sets, measures, within=["collection_week"])


def occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly quantiles of inpatient occupancy across all hospitals."""
    hospitals = with_bed_metrics(read_table(spark, data_dir, "hospital_weeks"))
    ratios = hospitals.filter(
        "collection_week IS NOT NULL AND inpatient_beds > 0 AND inpatient_beds_occupied IS NOT NULL"
    ).selectExpr("collection_week", "inpatient_beds_occupied / inpatient_beds AS ratio")
    report_count = count("*").alias("reports")
    return quantiles(
        ratios, ["collection_week"], "ratio", (10, 50, 90, 99), [report_count]
    )


def _aggregate_by_county(reports: DataFrame) -> DataFrame:
    return reports.groupBy("state", "fips", "collection_week").agg(
        *occupancy_aggregates()
    )
