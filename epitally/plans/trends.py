"""Dashboard summary views of case incidence and trends."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lag, lead, sign, try_divide, when

from epitally.functions.core import alias_columns
from epitally.functions.dates import week_start
from epitally.functions.numbers import RATE_BASE, to_exact_decimal, per_capita
from epitally.operators.aggregates import top_per_group
from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.operators.ordering import rank_descending
from epitally.operators.series import DAYS_PER_WEEK, series_window, run_number
from epitally.plans.county import count_panel, read_case_series, read_counties
from epitally.plans.geography import COUNTY
from epitally.plans.occupancy import county_occupancy_weekly
from epitally.plans.zips import unpivot_histories, read_histories
from epitally.sources.cells import read_cells
from epitally.sources.feeds import COUNTY_COUNT_FEEDS
from epitally.storage.folders import checkpoint

# Inclusive threshold on the seven-day mean of daily new cases per 100,000 residents.
HIGH_INCIDENCE_THRESHOLD = 15
RECENT_DAYS = 14

_LOCATION_KEY = ("level", "state", "place", "fips")


def is_high_incidence(high_rate: float = HIGH_INCIDENCE_THRESHOLD) -> Column:
    """Check whether incidence is at least ``high_rate`` using exact arithmetic; null if unknown."""
    excess = (
        to_exact_decimal("week_cases") * RATE_BASE
        - to_exact_decimal("population") * _to_decimal(high_rate) * DAYS_PER_WEEK
    )
    return when(F.expr("population != 0"), sign(excess) * sign("population") >= 0)


def compare_recent_to_prior(
    daily_cases: DataFrame, days: int = RECENT_DAYS, within: Sequence[str] = ("state",)
) -> DataFrame:
    """Compare each location's new cases over the last ``days`` days with the prior period.

    The recent period ends on the latest date in each ``within`` group. ``daily_cases`` only needs
    each location's last ``2 * days`` rows, since earlier rows cannot fall in either period. All
    columns except ``date`` and ``new_cases`` form the location's grouping key.
    """
    location_cols = daily_cases.drop("date", "new_cases").columns
    daily_cases = checkpoint(daily_cases)
    last_dates = daily_cases.groupBy(*within).agg(F.max("date").alias("last_date"))
    with_period = daily_cases.join(
        broadcast_if_small(last_dates), list(within)
    ).selectExpr("*", f"datediff(last_date, date) div {days:d} AS span")
    period_totals = with_period.groupBy(*location_cols).agg(
        F.expr("try_sum(new_cases) FILTER (WHERE span = 0) AS recent_cases"),
        F.expr("try_sum(new_cases) FILTER (WHERE span = 1) AS prior_cases"),
    )
    return period_totals.selectExpr(
        "*",
        "recent_cases - prior_cases AS change",
        "try_divide(recent_cases - prior_cases, prior_cases) AS change_ratio",
    )


def get_recent_zip_days(histories: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return each ZIP's last ``2 * days`` daily rows, as input for ``compare_recent_to_prior``."""
    return unpivot_histories(histories, last_days=2 * days).drop("cases")


def read_recent_zip_days(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Read ZIP histories from the whole archive and apply ``get_recent_zip_days``."""
    return get_recent_zip_days(
        read_histories(spark, data_dir, last_days=2 * days), days
    )


def recent_change(
    spark: SparkSession, data_dir: str, days: int = RECENT_DAYS
) -> DataFrame:
    """Compare new cases in the last ``days`` days with the prior period, per county and ZIP."""
    counties = top_per_group(
        read_case_series(spark, data_dir), COUNTY, [desc("date")], 2 * days
    )
    locations = _union_counties_and_zips(
        counties, read_recent_zip_days(spark, data_dir, days)
    )
    daily_cases = locations.select(*_LOCATION_KEY, "date", "new_cases")
    return compare_recent_to_prior(daily_cases, days, within=["level", "state"])


def top_zips_per_county(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each county's top ZIPs by recent cases per capita, breaking ties by lowest ZIP."""
    candidates = compare_recent_to_prior(read_recent_zip_days(spark, data_dir)).filter(
        "recent_cases IS NOT NULL AND county IS NOT NULL AND population > 0"
    )
    order_by = [try_divide("recent_cases", "population").desc(), "zip"]
    rate = per_capita("recent_cases", "population").alias("recent_100k")
    top_zips = top_per_group(candidates, COUNTY, order_by, limit)
    return top_zips.select(*COUNTY, "rank", "zip", "population", "recent_cases", rate)


def trend_class(
    spark: SparkSession,
    data_dir: str,
    high_rate: float = HIGH_INCIDENCE_THRESHOLD,
    days: int = RECENT_DAYS,
    steady_band: float = 0.1,
) -> DataFrame:
    """Classify daily county incidence as low or high, and as increasing, steady or decreasing.

    A rate is steady if its relative change from ``days`` rows earlier is within ``steady_band``.
    A county's population is constant, so integer weekly counts are compared to avoid rounding.
    """
    window = series_window(*COUNTY)
    weekly_cases = to_exact_decimal("week_cases") * sign("population").cast("tinyint")
    with_previous = read_case_series(spark, data_dir).withColumns(
        {
            "rate": col("new_cases_100k_avg"),
            "earlier_rate": lag("new_cases_100k_avg", days).over(window),
            "is_high": is_high_incidence(high_rate),
            "now": weekly_cases,
            "earlier": lag(weekly_cases, days).over(window),
        }
    )
    tolerance = _to_decimal(steady_band)
    return with_previous.selectExpr(
        *COUNTY,
        "fips",
        "date",
        "rate",
        "earlier_rate",
        "CASE is_high WHEN true THEN 'high' WHEN false THEN 'low' END AS level",
        f"""CASE WHEN rate IS NULL OR earlier_rate IS NULL THEN NULL
                 WHEN now > earlier * {1 + tolerance:f} THEN 'increasing'
                 WHEN now < earlier * {1 - tolerance:f} THEN 'decreasing'
                 ELSE 'steady' END AS direction""",
    )


def high_incidence_spells(
    spark: SparkSession, data_dir: str, high_rate: float = HIGH_INCIDENCE_THRESHOLD
) -> DataFrame:
    """Summarize each run of consecutive calendar days with high incidence in a county."""
    window = series_window(*COUNTY)
    is_last = isnull(lead("date").over(window))
    high_incidence_days = (
        read_case_series(spark, data_dir)
        .withColumn("is_last", is_last)
        .filter(is_high_incidence(high_rate))
        .withColumn("spell", run_number("date", window))
    )
    metric_exprs = {
        "start_date": "min(date)",
        "end_date": "max(date)",
        "days": "int(count(*))",
        "new_cases": "try_sum(new_cases)",
        "peak_rate": "max(new_cases_100k_avg)",
        "peak_date": "min_by(date, struct(-week_cases, date))",
        "ongoing": "bool_or(is_last)",
    }
    aggregates = alias_columns(
        {name: F.expr(expr) for name, expr in metric_exprs.items()}
    )
    return high_incidence_days.groupBy(*COUNTY, "spell").agg(*aggregates).drop("spell")


def cumulative_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases, deaths and tests to date for every county, and cases for every ZIP."""
    cells = read_cells(spark, data_dir, COUNTY_COUNT_FEEDS)
    counties = (
        count_panel(cells, read_counties(spark, data_dir))
        .groupBy(*COUNTY, "fips", "population")
        .agg(
            F.expr("max(date) AS date"),
            F.expr("max_by(cases, date) AS cases"),
            F.expr("max_by(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths"),
            F.expr("try_sum(new_tests) AS tests"),
        )
    )
    locations = _union_counties_and_zips(
        counties, unpivot_histories(read_histories(spark, data_dir), last_days=1)
    )
    as_of = col("date").alias("as_of")
    rate = per_capita("cases", "population").alias("cases_per_100k")
    return locations.select(
        *_LOCATION_KEY, "population", as_of, "cases", rate, "deaths", "tests"
    )


def county_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly county cases, deaths, tests and ICU occupancy, with in-state case rate rank."""
    sum_cols = ("new_cases", "new_deaths", "new_tests")
    cells = read_cells(spark, data_dir, COUNTY_COUNT_FEEDS)
    weekly_metrics = (
        count_panel(
            cells,
            read_counties(spark, data_dir),
            county_occupancy_weekly(spark, data_dir),
        )
        .groupBy(*COUNTY, "population", week_start("date").alias("week"))
        .agg(
            F.expr("int(count(*)) AS days"),
            *[F.expr(f"try_sum({name}) AS {name}") for name in sum_cols],
            F.expr("avg(icu_percent_occupied) AS icu_percent_occupied"),
        )
    )
    cases_per_capita = try_divide("new_cases", "population")
    ranked = rank_descending(
        checkpoint(weekly_metrics), ["state", "week"], cases_per_capita, "state_rank"
    )
    rate = per_capita("new_cases", "population").alias("new_cases_100k")
    return ranked.select(
        *COUNTY, "week", "days", *sum_cols, rate, "icu_percent_occupied", "state_rank"
    )


def _union_counties_and_zips(counties: DataFrame, zips: DataFrame) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{level}' AS level", f"{level} AS place", "*")
        for level, df in (("county", counties), ("zip", zips))
    )


def _to_decimal(number: float) -> Decimal:
    """Convert a float to ``Decimal`` via ``str`` to avoid floating-point representation error."""
    return Decimal(str(number))
