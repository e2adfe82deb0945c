"""Row-level views of the national hospital file: latest reports, quality flags and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_set,
    count,
    date_format,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from epitally.operators.aggregates import subtotals
from epitally.operators.filters import exactly_one_null, keep_latest
from epitally.operators.joins import broadcast_if_small, salted_join
from epitally.operators.ordering import number_rows
from epitally.plans.occupancy import BED_METRICS, BED_COLUMN_PAIRS, with_bed_metrics
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

HOSPITAL_WEEK = ("hospital_pk", "collection_week")
QUALITY_FLAGS = (
    "no_week",
    "unknown_county",
    "half_inpatient",
    "half_icu",
    "negative",
    "over_capacity",
    "repeated",
)

# Theta sketches with 2**13 entries are exact up to that size, with about 1% error beyond it.
_SKETCH_SIZE_LOG2 = 13


def facility_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, uncleaned hospital rows for each state's latest week."""
    return keep_latest(
        read_table(spark, data_dir, "hospital_weeks"), "collection_week", ["state"]
    )


def add_quality_flags(hospitals: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the ``QUALITY_FLAGS`` columns to every hospital row. The flags are never null."""
    known_counties = codes.selectExpr(
        "state", "fips AS fips_code", "true AS is_known"
    ).distinct()
    report_counts = hospitals.groupBy(*HOSPITAL_WEEK).agg(count("*").alias("filings"))
    enriched = (
        with_bed_metrics(hospitals)
        .join(broadcast_if_small(known_counties), ["state", "fips_code"], "left")
        .join(
            broadcast_if_small(report_counts.filter("filings > 1")),
            list(HOSPITAL_WEEK),
            "left",
        )
    )
    over_capacity = " OR ".join(
        f"{occupied} > {beds}" for beds, occupied in BED_COLUMN_PAIRS.values()
    )
    flags = {
        "no_week": isnull("collection_week"),
        "unknown_county": isnull("is_known"),
        **{
            f"half_{ward}": exactly_one_null(*pair)
            for ward, pair in BED_COLUMN_PAIRS.items()
        },
        "negative": expr(f"(least({', '.join(BED_METRICS)}) < 0) IS TRUE"),
        "over_capacity": expr(f"({over_capacity}) IS TRUE"),
        "repeated": isnotnull("filings"),
    }
    return enriched.withColumns(flags).select(*hospitals.columns, *QUALITY_FLAGS)


def add_line_numbers(hospitals: DataFrame) -> DataFrame:
    """Assign ``line_no`` by week, county, inpatient beds (descending) and hospital, nulls last."""
    reports = with_bed_metrics(hospitals).select(
        "collection_week", "fips_code", "inpatient_beds", "hospital_pk"
    )
    sort_order = [
        asc_nulls_last("collection_week"),
        asc_nulls_last("fips_code"),
        desc_nulls_last("inpatient_beds"),
        asc_nulls_last("hospital_pk"),
    ]
    return number_rows(reports, sort_order, "line_no")


def hospital_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive weeks that each hospital missed after its first report.

    Weeks with no reports in the entire state neither count as missed nor end a gap.
    """
    reports = _read_reports_with_state_and_week(spark, data_dir)
    sorted_weeks = sort_array(collect_set("collection_week"))
    by_hospital = checkpoint(
        reports.groupBy("state", "hospital_pk").agg(sorted_weeks.alias("reported"))
    )
    reported_weeks = by_hospital.select(
        "state", explode("reported").alias("collection_week")
    )
    by_state = reported_weeks.groupBy("state").agg(sorted_weeks.alias("observed"))
    # Index each report within the state's weeks. A sentinel past the end closes any trailing gap.
    indexed = salted_join(by_hospital, by_state, ["state"], "hospital_pk").selectExpr(
        "state",
        "hospital_pk",
        "observed",
        """array_append(
            transform(reported, week -> int(array_position(observed, week))), size(observed) + 1
        ) AS slots""",
    )
    intervals = indexed.selectExpr(
        "*", "posexplode(slots) AS (index, slot)"
    ).withColumn("next_slot", expr("get(slots, index + 1)"))
    return intervals.filter("next_slot - slot > 1").selectExpr(
        "state",
        "hospital_pk",
        "element_at(observed, slot + 1) AS gap_start",
        "element_at(observed, next_slot - 1) AS gap_end",
        "next_slot - slot - 1 AS weeks_missed",
        "next_slot > size(observed) AS ongoing",
    )


def distinct_reporting_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting hospitals by state and month, with totals.

    Totals union the underlying sketches, so a hospital in several groups is counted once.
    """
    reports = _read_reports_with_state_and_week(spark, data_dir)
    sketches = reports.groupBy(
        "state", trunc("collection_week", "month").alias("month")
    ).agg(
        count("*").alias("row_count"),
        theta_sketch_agg("hospital_pk", _SKETCH_SIZE_LOG2).alias("sketch"),
    )
    grouping_sets = {
        "state_month": ["state", "month"],
        "state": ["state"],
        "month": ["month"],
        "nation": [],
    }
    measures = [
        F.sum("row_count").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_LOG2)).alias(
            "hospitals"
        ),
    ]
    formatted = sketches.withColumn("month", date_format("month", "yyyy-MM"))
    return subtotals(formatted, grouping_sets, measures)


def _read_reports_with_state_and_week(spark: SparkSession, data_dir: str) -> DataFrame:
    hospitals = read_table(spark, data_dir, "hospital_weeks")
    return hospitals.filter("state IS NOT NULL AND collection_week IS NOT NULL")
