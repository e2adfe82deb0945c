"""Store each county series as its own table and build panels from those tables.

A state's feeds update at different times of day, and the hospital file updates weekly. Only series
whose source changed are rebuilt, and panels are then merged from the stored buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from epitally.functions.numbers import safe_ratio
from epitally.jobs.together import run_concurrently
from epitally.plans import county
from epitally.plans.geography import COUNTY
from epitally.plans.occupancy import RATIOS, county_occupancy_daily
from epitally.storage.folders import resolve_output_dir
from epitally.storage.series_store import SeriesStore

COUNTY_DAY = "state string, county string, date date"


def _occupancy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily occupancy ratios per county, using the latest week where weeks overlap."""
    by_county_day = county_occupancy_daily(spark, data_dir).groupBy(*COUNTY, "date")
    return by_county_day.agg(
        *[max_by(ratio, "collection_week").alias(ratio) for ratio in RATIOS]
    )


SERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "cases": county.county_cases,
    "deaths": county.county_deaths,
    "tests": county.county_tests,
    "positivity": county.county_positivity,
    "occupancy": _occupancy_days,
}


def store_series(
    spark: SparkSession, data_dir: str, out_dir: str | None, series: Sequence[str]
) -> SeriesStore:
    """Build and store the selected ``SERIES`` concurrently. Only ``cases`` retains ``fips``."""
    if unknown := set(series) - set(SERIES):
        raise ValueError(
            f"{', '.join(sorted(unknown))}: the series are {', '.join(SERIES)}"
        )
    store = SeriesStore.create(
        spark, resolve_output_dir(spark, out_dir, "county_series"), COUNTY_DAY
    )

    def write_series(name: str) -> None:
        df = SERIES[name](spark, data_dir)
        store.write(name, df if name == "cases" else df.drop("fips"))

    run_concurrently(spark, *[partial(write_series, name) for name in set(series)])
    return store


def refresh_county_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    series: Sequence[str] = tuple(SERIES),
) -> DataFrame:
    """Rebuild the selected county series, then join all stored series into the county panel."""
    store = store_series(spark, data_dir, out_dir, series)
    return store.align(list(SERIES), "left").select(*county.PANEL_COLUMNS)


def county_outcome_ratios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    series: Sequence[str] = ("cases", "deaths", "tests"),
) -> DataFrame:
    """Return cumulative deaths per case and weekly tests per case for days in all three series."""
    panel = store_series(spark, data_dir, out_dir, series).align(
        ["cases", "deaths", "tests"]
    )
    return panel.select(
        *county.DAY_COLUMNS,
        "cases",
        "deaths",
        safe_ratio("deaths", "cases").alias("deaths_per_case"),
        safe_ratio("new_tests_avg", "new_cases_avg").alias("tests_per_case"),
    )


def joined_series(
    spark: SparkSession, series_dir: str, series: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join stored series, keeping the days of the first or, for ``inner``, those common to all."""
    return SeriesStore.open(spark, series_dir).align(series, how)
