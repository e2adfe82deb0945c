"""Recipes for filtering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.operators.filters import drop_incomplete_pairs, keep_latest
from epitally.plans.demographics import BREAKDOWNS
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.plans.occupancy import BED_METRICS, BED_COLUMN_PAIRS, with_bed_metrics
from epitally.plans.occupancy_sql import BED_METRICS_SQL
from epitally.sources.cells import read_cells
from epitally.sources.cells_sql import CELLS_SQL
from epitally.sources.feeds import AGE_CASES, RACE_CASES
from epitally.sources.tables import read_table


def filter_reports_by_type(
    spark: SparkSession, data_dir: str, facility_type: str = "Nursing Home"
) -> DataFrame:
    """Return the reports for the given facility type."""
    reports = read_table(spark, data_dir, "facility_reports")
    return reports.filter(col("facility_type") == facility_type)


REPORTS_BY_TYPE_SQL = (
    "SELECT * FROM facility_reports WHERE facility_type = 'Nursing Home'"
)


def filter_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility reports with no nulls in any column."""
    return read_table(spark, data_dir, "facility_reports").dropna()


COMPLETE_REPORTS_SQL = "SELECT * FROM facility_reports WHERE COLUMNS(*) IS NOT NULL"


def filter_known_group_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily case totals by age and race, excluding groups marked unknown or unavailable."""
    unknown_pattern = "|".join(breakdown.unknown_marker for breakdown in BREAKDOWNS)
    return read_cells(spark, data_dir, [AGE_CASES, RACE_CASES]).filter(
        ~col("name").rlike(unknown_pattern)
    )


KNOWN_GROUP_CASES_SQL = f"""
SELECT * FROM ({CELLS_SQL})
WHERE feed IN ('cases_by_age', 'cases_by_race')
  AND NOT contains(name, 'unknown') AND NOT contains(name, 'not_available')"""


def filter_consistent_bed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital rows where each ward's total and occupied beds are both set or both null."""
    hospitals = with_bed_metrics(read_table(spark, data_dir, "hospital_weeks"))
    return drop_incomplete_pairs(hospitals, BED_COLUMN_PAIRS.values()).select(
        *HOSPITAL_WEEK, *BED_METRICS
    )


CONSISTENT_BED_METRICS_SQL = f"""
SELECT hospital_pk, collection_week, inpatient_beds, inpatient_beds_occupied, icu_beds,
    icu_beds_occupied
FROM ({BED_METRICS_SQL})
WHERE (inpatient_beds IS NULL) = (inpatient_beds_occupied IS NULL)
  AND (icu_beds IS NULL) = (icu_beds_occupied IS NULL)"""


def filter_latest_national_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital rows for the latest week overall; states yet to report it are omitted."""
    return keep_latest(read_table(spark, data_dir, "hospital_weeks"), "collection_week")


LATEST_NATIONAL_WEEK_SQL = """
SELECT * FROM hospital_weeks
WHERE collection_week = (SELECT max(collection_week) FROM hospital_weeks)"""
