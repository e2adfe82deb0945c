"""Outbreaks in communal living facilities, based on reports that arrive every few days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    sequence,
    try_divide,
)

from epitally.operators.aggregates import best_per_group, quantiles
from epitally.operators.series import series_window, forward_fill, running_total
from epitally.plans.county import county_deaths
from epitally.plans.geography import COUNTY, county_by_fips
from epitally.sources.tables import read_table, read_tables
from epitally.storage.folders import checkpoint

# Sort columns that determine the latest report, in order of precedence.
REPORT_ORDER = ("report_date", "received_at", "report_id")

_COUNTY_KEYS = ("state", "fips")
_TOTALS = ("facilities", "cases", "deaths")


def latest_reports(reports: DataFrame, *keys: str) -> DataFrame:
    """Return the latest report per ``keys``, ignoring reports with a null ``report_date``."""
    newest_first = [desc(column) for column in REPORT_ORDER]
    return best_per_group(reports.filter("report_date IS NOT NULL"), keys, newest_first)


def facility_cases(
    spark: SparkSession, data_dir: str, county: str | None = None
) -> DataFrame:
    """Return each facility's latest counts and its county, optionally filtered by county slug."""
    reports, codes = read_tables(spark, data_dir, "facility_reports", "county_codes")
    counties = county_by_fips(codes)
    latest = latest_reports(reports, "facility_id").join(
        counties, list(_COUNTY_KEYS), "left"
    )
    if county is not None:
        latest = latest.filter(col("county") == county)
    facility_cols = (
        "facility_id",
        "facility",
        "facility_type",
        *_COUNTY_KEYS,
        "county",
    )
    return latest.select(*facility_cols, "report_date", "cases", "deaths")


def county_changes(reports: DataFrame) -> DataFrame:
    """Compute the deltas in each county's facility count, cases and deaths per report date.

    A report's counts are added to its county on its date and subtracted on the date of the
    facility's next report. Summing these deltas avoids generating a row per facility and day.
    """
    deduplicated = latest_reports(reports, "facility_id", "report_date")
    facility_window = series_window("facility_id", order="report_date")
    intervals = deduplicated.filter("state IS NOT NULL AND fips IS NOT NULL").select(
        *_COUNTY_KEYS,
        "report_date",
        lead("report_date").over(facility_window).alias("next_date"),
        coalesce(forward_fill("cases", facility_window), lit(0)).alias("cases"),
        coalesce(forward_fill("deaths", facility_window), lit(0)).alias("deaths"),
    )
    signed_entries = intervals.selectExpr(
        "*", "stack(2, report_date, 1, next_date, -1) AS (date, sign)"
    )
    return (
        signed_entries.filter("date IS NOT NULL")
        .groupBy(*_COUNTY_KEYS, "date")
        .agg(
            expr("sum(sign) AS facilities"),
            expr("sum(sign * cases) AS cases"),
            expr("sum(sign * deaths) AS deaths"),
        )
    )


def facility_county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily facility totals per county, forward-filling reports up to the last date."""
    deltas = checkpoint(county_changes(read_table(spark, data_dir, "facility_reports")))
    county_window = series_window(*_COUNTY_KEYS)
    last_date = deltas.agg(F.max("date")).scalar()
    totals = deltas.withColumns(
        {
            "next_date": lead("date").over(county_window),
            **{
                column: running_total(column, county_window, skip_nulls=True)
                for column in _TOTALS
            },
        }
    )
    date_range = sequence("date", coalesce(date_sub("next_date", 1), last_date))
    return totals.filter("facilities > 0").select(
        *_COUNTY_KEYS, explode(date_range).alias("date"), *_TOTALS
    )


def facility_death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each county's deaths that occurred in facilities, by date.

    The two sources are independent, so the share may exceed 1.
    """
    deltas = county_changes(read_table(spark, data_dir, "facility_reports")).selectExpr(
        *_COUNTY_KEYS, "date", "facilities", "deaths AS facility_deaths"
    )
    deaths = county_deaths(spark, data_dir).filter("fips IS NOT NULL")
    timeline = deaths.select(*COUNTY, "fips", "date", "deaths").unionByName(
        deltas, allowMissingColumns=True
    )
    # The default RANGE frame covers every delta up to and including the current row's date.
    running_totals = {
        column: coalesce(F.sum(column).over(series_window(*_COUNTY_KEYS)), lit(0))
        for column in ("facilities", "facility_deaths")
    }
    daily = timeline.withColumns(running_totals).filter("county IS NOT NULL")
    return daily.withColumn("facility_share", try_divide("facility_deaths", "deaths"))


def report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay quantiles per state, in seconds from the start of the report date."""
    reports = read_table(spark, data_dir, "facility_reports")
    delays = reports.filter("state IS NOT NULL AND report_date IS NOT NULL").selectExpr(
        "report_id",
        "state",
        "unix_seconds(received_at) - unix_date(report_date) * 86400L AS delay",
    )
    exact_aggs = [count("*").alias("reports"), F.max("delay").alias("max_delay")]
    return quantiles(delays.distinct(), ["state"], "delay", (50, 90, 99), exact_aggs)
