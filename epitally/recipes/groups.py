"""Recipes for grouped aggregations: sums, pooled ratios and the top row per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from epitally.operators.aggregates import best_per_group, ratio_of_sums, sum_or_zero
from epitally.plans.occupancy import BED_METRICS, BED_COLUMN_PAIRS, filter_valid_reports
from epitally.plans.occupancy_sql import VALID_REPORTS_SQL
from epitally.sources.tables import read_table


def compute_state_bed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four bed metrics by state and week, returning 0 where all values are null."""
    sums = [sum_or_zero(metric).alias(metric) for metric in BED_METRICS]
    return (
        _read_usable_reports(spark, data_dir)
        .groupBy("state", "collection_week")
        .agg(*sums)
    )


STATE_BED_TOTALS_SQL = f"""
SELECT state, collection_week, coalesce(sum(COLUMNS('^(inpatient|icu)_beds')), 0)
FROM ({VALID_REPORTS_SQL}) GROUP BY state, collection_week"""


def compute_icu_occupancy_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly ICU occupancy by hospital type as total occupied beds over total beds."""
    beds_column, occupied_column = BED_COLUMN_PAIRS["icu"]
    pooled_ratio = ratio_of_sums(occupied_column, beds_column).alias(
        "icu_percent_occupied"
    )
    return (
        _read_usable_reports(spark, data_dir)
        .groupBy("hospital_subtype", "collection_week")
        .agg(pooled_ratio)
    )


ICU_OCCUPANCY_BY_TYPE_SQL = f"""
SELECT hospital_subtype, collection_week,
    sum(icu_beds_occupied) / nullif(sum(icu_beds), 0) AS icu_percent_occupied
FROM ({VALID_REPORTS_SQL}) GROUP BY ALL"""


def find_largest_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital with the most inpatient beds for each county FIPS code and week."""
    keys = ["state", "fips", "collection_week"]
    bed_counts = _read_usable_reports(spark, data_dir).select(
        *keys, "hospital_pk", "inpatient_beds"
    )
    return best_per_group(
        bed_counts, keys, [desc_nulls_last("inpatient_beds"), "hospital_pk"]
    )


LARGEST_HOSPITALS_SQL = f"""
SELECT state, fips, collection_week, hospital_pk, inpatient_beds FROM ({VALID_REPORTS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY state, fips, collection_week ORDER BY inpatient_beds DESC NULLS LAST, hospital_pk
) = 1"""


def _read_usable_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_reports(read_table(spark, data_dir, "hospital_weeks"))
