"""Cases and deaths by age and by race and ethnicity."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, explode, expr, lit, struct

from epitally.functions.dates import week_start
from epitally.functions.numbers import add_measures, count_or_zero, per_capita, to_count
from epitally.functions.text import age_band_label, recode
from epitally.operators.joins import repartition_by_keys, union_by_name
from epitally.operators.reshape import pivot_wider
from epitally.operators.series import series_window, increase
from epitally.sources.cells import (
    current_records,
    offset_to_date,
    read_cells,
    value_by_name,
)
from epitally.sources.feeds import AGE_CASES, AGE_FEEDS, RACE_FEEDS, Feed
from epitally.sources.tables import read_table, read_tables

# Display labels for the three indicators and the race groups.
INDICATOR_LABELS = {
    "confirmed_cases": "Confirmed cases",
    "confirmed_deaths": "Confirmed deaths",
    "probable_deaths": "Probable deaths",
}
RACE_LABELS = {
    "african_american": "Black",
    "asian": "Asian",
    "white": "White",
    "hispanic": "Hispanic",
    "other": "Other",
}

AGE_BANDS = (
    *(f"age_{min_age}_to_{min_age + 9}" for min_age in range(0, 80, 10)),
    "age_80plus",
    "age_unknown",
)


@dataclass(frozen=True)
class Breakdown:
    """Configuration for one demographic dimension.

    ``feeds`` are in indicator order, ``count`` determines how missing values are handled,
    and groups whose name contains ``unknown_marker`` are excluded.
    """

    name: str
    feeds: tuple[Feed, Feed, Feed]
    count: Callable[[Column], Column]
    unknown_marker: str
    label: Callable[[str], Column]


AGE = Breakdown("age", AGE_FEEDS, count_or_zero, "unknown", age_band_label)
RACE = Breakdown(
    "race", RACE_FEEDS, to_count, "not_available", partial(recode, labels=RACE_LABELS)
)
BREAKDOWNS = (AGE, RACE)
GROUP = ("state", "breakdown", "group_name")


def latest_indicators(pages: DataFrame, breakdown: Breakdown) -> DataFrame:
    """Return the indicators per known group on each state's latest date common to all three feeds.

    The date is selected at record level (three records per state and day), so only that date's
    cells are unpivoted.
    """
    feed_names = [feed.name for feed in breakdown.feeds]
    records = current_records(pages, breakdown.feeds).withColumns(
        {"date": offset_to_date(breakdown.feeds), "record": struct("names", "texts")}
    )
    daily = pivot_wider(
        repartition_by_keys(records, ["state"]),
        ["state", "date"],
        "feed",
        "record",
        feed_names,
    )
    common_groups = reduce(array_intersect, [f"{name}.names" for name in feed_names])
    latest_common_date = F.max(expr("CASE WHEN size(shared) > 0 THEN date END"))
    groups = (
        daily.withColumn("shared", common_groups)
        .withColumn("last_shared", latest_common_date.over(Window.partitionBy("state")))
        .filter("date = last_shared")
        .withColumn("group_name", explode("shared"))
        .filter(~col("group_name").contains(breakdown.unknown_marker))
    )
    indicators = [
        breakdown.count(value_by_name(col("group_name"), record=name)).alias(indicator)
        for indicator, name in zip(INDICATOR_LABELS, feed_names)
    ]
    return groups.withColumn("breakdown", lit(breakdown.name)).select(
        *GROUP, *indicators
    )


def snapshot(pages: DataFrame, breakdown: Breakdown) -> DataFrame:
    """Return the latest confirmed cases and total deaths per labelled group of one breakdown."""
    return latest_indicators(pages, breakdown).select(
        "state",
        breakdown.label("group_name").alias(breakdown.name),
        "confirmed_cases",
        add_measures("confirmed_deaths", "probable_deaths").alias("deaths"),
    )


def age_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest confirmed cases and total deaths per age band."""
    return snapshot(read_table(spark, data_dir, "feed_pages"), AGE)


def race_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest confirmed cases and total deaths per race/ethnicity; null if unreported."""
    return snapshot(read_table(spark, data_dir, "feed_pages"), RACE)


def indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicators of both breakdowns in long format, labelled for bar charts."""
    pages = read_table(spark, data_dir, "feed_pages")
    wide_df = union_by_name(
        latest_indicators(pages, breakdown) for breakdown in BREAKDOWNS
    )
    long_df = wide_df.unpivot(list(GROUP), list(INDICATOR_LABELS), "variable", "value")
    return long_df.withColumn("variable", recode("variable", INDICATOR_LABELS))


def demographic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both snapshots with rates per 100,000 for each group whose population is known."""
    pages, population = read_tables(spark, data_dir, "feed_pages", "group_population")
    groups = union_by_name(
        snapshot(pages, breakdown)
        .withColumnRenamed(breakdown.name, "group_name")
        .withColumn("breakdown", lit(breakdown.name))
        for breakdown in BREAKDOWNS
    )
    return groups.join(population, list(GROUP), "left").withColumns(
        {
            "cases_per_100k": per_capita("confirmed_cases", "population"),
            "deaths_per_100k": per_capita("deaths", "population"),
        }
    )


def age_weekly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly new cases per state, with one column per age band."""
    counts = read_cells(spark, data_dir, [AGE_CASES]).withColumn(
        "cases", count_or_zero("value")
    )
    with_new_cases = counts.withColumn(
        "new_cases", increase("cases", series_window("state", "name"))
    )
    agg_exprs = [
        expr(f"sum(new_cases) FILTER (WHERE name = '{band}') AS {band}")
        for band in AGE_BANDS
    ]
    return with_new_cases.groupBy("state", week_start("date").alias("week")).agg(
        *agg_exprs
    )
