"""Estimates of hospital patients by county, which no feed reports directly.

States publish a daily statewide census, and hospitals publish a weekly average of confirmed
patients. The census is allocated to counties in proportion to those averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from epitally.operators.joins import salted_join
from epitally.plans.geography import counties_with_fips
from epitally.plans.statewide import state_hospitalizations
from epitally.sources.tables import read_tables
from epitally.storage.folders import checkpoint

CENSUS_COUNTS = ("acute", "icu", "total_hospit")

_PATIENTS_COLUMN = "confirmed_patients_7_day_avg"


def county_hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate acute, ICU and total hospital patients per county and day."""
    hospitals, codes = read_tables(spark, data_dir, "hospital_weeks", "county_codes")
    return allocate_census(state_hospitalizations(spark, data_dir), hospitals, codes)


def allocate_census(
    census: DataFrame, hospitals: DataFrame, codes: DataFrame
) -> DataFrame:
    """Allocate each state's daily census to its counties with a FIPS code, by patient ``share``.

    Shares come from the state's latest week with any patients that starts on or before the date;
    dates with no such week are dropped. A county with no report in that week gets nulls, and one
    with only invalid values gets zeros. Days and weeks are collected into arrays, bounded in size
    by the date range, to avoid shuffling daily rows.
    """
    counties = counties_with_fips(codes).join(
        _weekly_weights(hospitals), ["state", "fips"], "left"
    )
    counties = checkpoint(counties)
    weekly_totals = (
        counties.selectExpr("state", "explode(weights) AS (collection_week, weight)")
        .groupBy("state", "collection_week")
        .agg(F.sum("weight").alias("total"))
        .filter("total > 0")
        .groupBy("state")
        .agg(collect_list(struct("collection_week", "total")).alias("weeks"))
    )
    latest_week = expr("array_max(filter(weeks, week -> week.collection_week <= date))")
    daily = (
        census.join(weekly_totals, "state")
        .withColumn("week", latest_week)
        .filter("week IS NOT NULL")
    )
    day_struct = struct("date", "week.collection_week", "week.total", *CENSUS_COUNTS)
    by_state = daily.groupBy("state").agg(collect_list(day_struct).alias("days"))
    county_days = salted_join(counties, by_state, ["state"], "fips").selectExpr(
        "*", "inline(days)"
    )
    return county_days.selectExpr(
        *("state", "date", "county", "fips", "collection_week"),
        "try_element_at(weights, collection_week) / total AS share",
        *[f"{column} * share AS {column}" for column in CENSUS_COUNTS],
    )


def _weekly_weights(hospitals: DataFrame) -> DataFrame:
    """Map each reported week to its sum of valid patient averages, per state and FIPS code."""
    # Suppressed values are negative, and NaN sorts above infinity, so the range check excludes both.
    valid_patients = expr(
        f"if({_PATIENTS_COLUMN} >= 0 AND {_PATIENTS_COLUMN} < double('inf'), {_PATIENTS_COLUMN}, 0)"
    )
    return (
        hospitals.dropna(subset=["state", "fips_code", "collection_week"])
        .groupBy("state", col("fips_code").alias("fips"), "collection_week")
        .agg(F.sum(valid_patients).alias("weight"))
        .groupBy("state", "fips")
        .agg(
            expr("map_from_entries(collect_list((collection_week, weight))) AS weights")
        )
    )
