"""Daily cases by ZIP.

Each ZIP feed record holds the full history of one ZIP. Lookups are joined before unpivoting, and
daily changes are computed within the record, which avoids shuffling the daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, transform

from epitally.functions.numbers import (
    count_or_zero,
    floor_at_zero,
    per_capita,
    to_count,
    to_number,
)
from epitally.operators.aggregates import quantiles
from epitally.operators.joins import join_dimension
from epitally.operators.series import series_window, rolling_mean
from epitally.plans.geography import (
    COUNTY,
    assign_zips,
    counties_with_fips,
    zip_crosswalk,
)
from epitally.sources.cells import (
    offset_to_date,
    extract_keyed_records,
    get_latest_records,
    read_cells,
    read_records,
)
from epitally.sources.feeds import COUNTY_CASES, ZIP_CASES
from epitally.sources.tables import read_table, read_tables

ZIP = ("state", "zip")


def build_zip_histories(records: DataFrame) -> DataFrame:
    """Return one row per state and ZIP with raw daily totals (``texts``) from ``first_date`` on.

    Records truncated to the end of a history must give their start offset in ``first_slot``.
    """
    offset = "first_slot" if "first_slot" in records.columns else "0"
    first_date = offset_to_date([ZIP_CASES], offset).alias("first_date")
    return records.select("state", col("record_key").alias("zip"), first_date, "texts")


def build_enriched_histories(
    records: DataFrame, population: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Join ZIP histories to population and county (if any); drop ZIPs with no population row."""
    with_county = join_dimension(build_zip_histories(records), crosswalk, ZIP, "left")
    return with_county.join(population, "zip")


def unpivot_histories(histories: DataFrame, last_days: int | None = None) -> DataFrame:
    """Unpivot histories into ``date``, ``cases`` and ``new_cases``; a missing total counts as 0.

    If ``last_days`` is set, return only that many trailing days of each history.
    """
    skipped_expr = "0" if last_days is None else f"size(texts) - {last_days:d}"
    # Also read the last skipped day's total, which is needed to compute the next day's change.
    with_offsets = histories.selectExpr(
        "*", f"{skipped_expr} AS skipped", "greatest(skipped - 1, 0) AS unread"
    )
    totals = transform(
        expr("slice(texts, unread + 1, size(texts))"),
        lambda text: count_or_zero(to_number(text)),
    )
    return (
        with_offsets.withColumn("totals", totals)
        .selectExpr("*", "posexplode_outer(totals) AS (slot, cases)")
        .filter("unread + slot >= skipped")
        .select(
            *histories.drop("first_date", "texts").columns,
            expr("date_add(first_date, unread + slot) AS date"),
            "cases",
            floor_at_zero(expr("try_subtract(cases, get(totals, slot - 1))")).alias(
                "new_cases"
            ),
        )
    )


def build_zip_panel(histories: DataFrame, last_days: int | None = None) -> DataFrame:
    """Build the daily ZIP panel from the output of ``build_enriched_histories``."""
    rate = per_capita("cases", "population").alias("cases_per_100k")
    return unpivot_histories(histories, last_days).select(
        "state",
        "date",
        "zip",
        "cases",
        "new_cases",
        "population",
        rate,
        "fips",
        "county",
    )


def read_histories(
    spark: SparkSession, data_dir: str, last_days: int | None = None
) -> DataFrame:
    """Read the latest ZIP records from the full archive and apply ``build_enriched_histories``.

    If ``last_days`` is set, only those trailing days and the preceding total are shuffled.
    """
    raw_records = extract_keyed_records(
        read_table(spark, data_dir, "feed_pages"), [ZIP_CASES]
    )
    if last_days is not None:
        first_slot = expr(f"greatest(size(texts) - {last_days + 1:d}, 0)")
        with_offset = raw_records.withColumn("first_slot", first_slot)
        raw_records = with_offset.withColumn(
            "texts", expr("slice(texts, first_slot + 1, size(texts))")
        )
    latest_records = get_latest_records(raw_records, [ZIP_CASES])
    population = read_table(spark, data_dir, "zip_population")
    return build_enriched_histories(
        latest_records, population, zip_crosswalk(spark, data_dir)
    )


def zip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP panel: cumulative and new cases, cases per 100,000 residents, and county."""
    return build_zip_panel(read_histories(spark, data_dir))


def zip_rolling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day rolling means and new cases per 100,000 residents by ZIP and day."""
    mean = rolling_mean("new_cases", series_window(*ZIP))
    daily = zip_daily(spark, data_dir).withColumn("new_cases_avg", mean)
    return daily.select(
        *ZIP,
        "date",
        "county",
        "new_cases",
        "new_cases_avg",
        per_capita("new_cases", "population").alias("new_cases_100k"),
        per_capita("new_cases_avg", "population").alias("new_cases_100k_avg"),
    )


def zip_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile breaks of cumulative ZIP rates for each day's choropleth."""
    population = read_table(spark, data_dir, "zip_population").filter("population > 0")
    histories = build_zip_histories(read_records(spark, data_dir, [ZIP_CASES])).join(
        population, "zip"
    )
    rates = unpivot_histories(histories).select(
        "date", per_capita("cases", "population").alias("rate")
    )
    summary_aggs = [
        count("*").alias("zip_count"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    ]
    return quantiles(rates, ["date"], "rate", (20, 40, 60, 80), summary_aggs)


def zip_cases_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate county cases from ZIP cases in two ways and join the county feed's reported total.

    ``apportioned_cases`` splits each ZIP's cases by address share; ``assigned_cases`` allocates
    them all to its crosswalk county. The difference is the error introduced by the crosswalk.
    """
    overlap, codes = read_tables(spark, data_dir, "zip_overlap", "county_codes")
    share = coalesce(F.max(to_number("tot_ratio")), lit(0.0)).alias("share")
    shares = (
        overlap.groupBy("zip", "fips")
        .agg(share)
        .join(counties_with_fips(codes), "fips")
    )
    assignments = assign_zips(overlap, codes).withColumn("is_assigned", lit(True))
    county_weights = shares.join(assignments, [*ZIP, "fips", "county"], "left")
    histories = build_zip_histories(read_records(spark, data_dir, [ZIP_CASES]))
    with_weights = join_dimension(histories, county_weights, ZIP)
    estimates = (
        unpivot_histories(with_weights)
        .groupBy(*COUNTY, "fips", "date")
        .agg(
            expr("count(*) AS zip_count"),
            expr("sum(cases * share) AS apportioned_cases"),
            expr("sum(if(is_assigned, cases, 0)) AS assigned_cases"),
        )
    )
    reported = read_cells(spark, data_dir, [COUNTY_CASES]).select(
        "state",
        col("name").alias("county"),
        "date",
        to_count("value").alias("reported_cases"),
    )
    joined = estimates.join(reported.hint("merge"), [*COUNTY, "date"], "left")
    return joined.select(*estimates.columns, "reported_cases")
