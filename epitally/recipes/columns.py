"""Recipes for selecting, renaming, casting and filling columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, trim

from epitally.functions.numbers import safe_ratio, to_count
from epitally.operators.columns import (
    cast_columns,
    clean_column_names,
    map_columns,
    rename_matching,
    sentinel_to_null,
)
from epitally.operators.reshape import pivot_wider
from epitally.plans.demographics import GROUP, INDICATOR_LABELS, indicator_snapshot
from epitally.plans.demographics_sql import LATEST_INDICATORS_SQL
from epitally.plans.geography import SHARE_COLUMNS
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.plans.occupancy import BED_METRICS, with_bed_metrics
from epitally.plans.occupancy_sql import BED_METRICS_SQL
from epitally.sources.cells import offset_to_date, read_records, value_at
from epitally.sources.cells_sql import NUMBER_SQL
from epitally.sources.feeds import HOSPITAL_CENSUS
from epitally.sources.tables import read_table

_RATIO_COLUMNS = SHARE_COLUMNS[2:]


def select_raw_bed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four raw bed metrics of each hospital row and rename them to their short names."""
    hospitals = read_table(spark, data_dir, "hospital_weeks")
    short_names = {source: name for name, source in BED_METRICS.items()}
    return hospitals.select(*HOSPITAL_WEEK, *short_names).withColumnsRenamed(
        short_names
    )


RAW_BED_METRICS_SQL = f"""
SELECT hospital_pk, collection_week, COLUMNS('^raw_(.*)') AS '\\1' FROM ({BED_METRICS_SQL})"""


def compute_spare_icu_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of unoccupied ICU beds for each hospital row."""
    hospitals = with_bed_metrics(read_table(spark, data_dir, "hospital_weeks"))
    with_spare_beds = hospitals.withColumn(
        "spare_beds", expr("icu_beds - icu_beds_occupied")
    )
    share = safe_ratio("spare_beds", "icu_beds").alias("spare_share")
    return with_spare_beds.select(*HOSPITAL_WEEK, "spare_beds", share)


SPARE_ICU_BEDS_SQL = f"""
SELECT hospital_pk, collection_week, icu_beds - icu_beds_occupied AS spare_beds,
    spare_beds / nullif(icu_beds, 0) AS spare_share
FROM ({BED_METRICS_SQL})"""


def normalize_facility_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and collapse spaces in facility names and types by mapping one function over both."""
    text_columns = ["facility", "facility_type"]
    reports = read_table(spark, data_dir, "facility_reports").select(
        "report_id", *text_columns
    )
    return map_columns(
        reports, lambda column: regexp_replace(trim(column), " +", " "), text_columns
    )


NORMALIZED_FACILITY_TEXT_SQL = """
SELECT report_id, regexp_replace(trim(COLUMNS(['facility', 'facility_type']), ' '), ' +', ' ', 'g')
FROM facility_reports"""


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the indicators to one column per label and normalize the column names."""
    labels = list(INDICATOR_LABELS.values())
    wide = pivot_wider(
        indicator_snapshot(spark, data_dir), GROUP, "variable", "value", labels
    )
    return clean_column_names(wide)


PIVOTED_INDICATORS_SQL = f"""
SELECT state, breakdown, name AS group_name, cases AS confirmed_cases,
    confirmed AS confirmed_deaths, probable AS probable_deaths
FROM ({LATEST_INDICATORS_SQL})"""


def read_census_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read hospital census records, naming columns by position because headers vary by state."""
    records = read_records(spark, data_dir, [HOSPITAL_CENSUS])
    counts = [to_count(value_at(index)) for index in range(3)]
    unnamed = records.select("state", offset_to_date([HOSPITAL_CENSUS]), *counts)
    return unnamed.toDF("state", "date", "acute", "icu", "total_hospit")


def select_hospital_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select hospital metrics other than ``BED_METRICS``, removing ``_7_day`` from their names."""
    hospitals = read_table(spark, data_dir, "hospital_weeks")
    metrics = hospitals.select(*HOSPITAL_WEEK, hospitals.colRegex("`.*_7_day_.*`"))
    return rename_matching(
        metrics.drop(*BED_METRICS.values()), r"_7_day_(avg|sum)$", r"_\1"
    )


HOSPITAL_ACTIVITY_SQL = """
SELECT hospital_pk, collection_week, total_beds_7_day_avg AS total_beds_avg,
    confirmed_patients_7_day_avg AS confirmed_patients_avg,
    emergency_visits_7_day_sum AS emergency_visits_sum
FROM hospital_weeks"""


def cast_shares_to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast address shares to double, or null if unparseable; ZIP and FIPS codes remain strings."""
    shares = read_table(spark, data_dir, "zip_overlap")
    return cast_columns(shares, dict.fromkeys(_RATIO_COLUMNS, "double"))


NUMERIC_SHARES_SQL = f"""
SELECT zip, fips, {NUMBER_SQL.format("COLUMNS('_ratio$')")} FROM zip_overlap"""


def nullify_suppressed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all hospital metrics, replacing suppressed values with null."""
    hospitals = read_table(spark, data_dir, "hospital_weeks")
    return sentinel_to_null(
        hospitals.select(*HOSPITAL_WEEK, hospitals.colRegex("`.*_7_day_.*`"))
    )


UNSUPPRESSED_METRICS_SQL = """
SELECT hospital_pk, collection_week, nullif(nullif(COLUMNS('_7_day_'), -999999), 'NaN'::DOUBLE)
FROM hospital_weeks"""


def fill_missing_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null case and death counts in facility reports with 0."""
    reports = read_table(spark, data_dir, "facility_reports")
    return reports.select("report_id", "cases", "deaths").fillna(0, ["cases", "deaths"])


ZERO_FILLED_REPORTS_SQL = """
SELECT report_id, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
FROM facility_reports"""
