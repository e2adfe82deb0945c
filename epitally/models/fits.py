"""Closed-form fits, computed for all counties or states at once using grouped aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, date_add, expr, log1p, unix_date

from epitally.functions.dates import week_start
from epitally.functions.numbers import to_count
from epitally.operators.aggregates import best_per_group
from epitally.operators.isotonic import fit_isotonic
from epitally.operators.series import DAYS_PER_WEEK, series_window
from epitally.plans.county import county_cases
from epitally.plans.geography import COUNTY
from epitally.plans.statewide import read_cases_and_deaths
from epitally.sources.cells import SERIES_KEY, read_cells
from epitally.sources.feeds import COUNTY_CASES, ZIP_CASES


def county_growth_rate(
    spark: SparkSession, data_dir: str, weeks: int = 4, min_points: int = 14
) -> DataFrame:
    """Fit each county's exponential growth in new cases over the ``weeks`` ending each Friday.

    The fit is a least-squares regression of ``ln(1 + new_cases)`` on days relative to that Friday:
    ``growth_rate`` is the daily slope and ``log_level`` is the intercept (the Friday's value).
    """
    week_ending = week_start(date_add("date", DAYS_PER_WEEK - 1))
    daily = county_cases(spark, data_dir).select(
        *COUNTY,
        col("date").alias("day"),
        log1p("new_cases").alias("level"),
        week_ending.alias("friday"),
    )
    points = daily.selectExpr(
        "*", f"explode(sequence(0, {weeks - 1:d})) AS weeks_on"
    ).withColumn("date", expr(f"date_add(friday, {DAYS_PER_WEEK} * weeks_on)"))
    fits = points.groupBy(*COUNTY, "date").agg(
        expr("bool_or(day = date) AS has_friday"),
        expr("int(count(level)) AS points"),
        expr("regr_slope(level, datediff(day, date)) AS growth_rate"),
        expr("regr_intercept(level, datediff(day, date)) AS log_level"),
    )
    return fits.filter(f"has_friday AND points >= {min_points:d}").drop("has_friday")


def case_death_lag(
    spark: SparkSession, data_dir: str, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Estimate each state's case-to-death lag in days and its deaths-per-case ratio.

    The selected lag maximizes the correlation between the two seven-day averages. The ratio is the
    regression slope of deaths on cases at that lag.
    """
    daily = read_cases_and_deaths(spark, data_dir).withColumn("day", unix_date("date"))
    lookahead_window = series_window("state", order="day").rangeBetween(0, max_lag)
    future_deaths = collect_list(
        expr("struct(day AS later_day, avg_new_deaths AS y)")
    ).over(lookahead_window)
    pairs = daily.select(
        "state", "day", col("avg_new_cases").alias("x"), future_deaths.alias("later")
    )
    lag_stats = (
        pairs.selectExpr("state", "day", "x", "inline(later)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("state", expr("later_day - day AS lag_days"))
        .agg(
            expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
            expr("int(count(*)) AS pairs"),
            expr(
                "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))) AS correlation"
            ),
            expr("try_divide(covar_pop(x, y), var_pop(x)) AS deaths_per_case"),
        )
    )
    valid_lags = lag_stats.filter(f"both_vary AND pairs >= {min_pairs:d}").drop(
        "both_vary"
    )
    return best_per_group(
        valid_lags, ["state"], [F.round("correlation", 9).desc(), "lag_days"]
    )


def monotone_case_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative county and ZIP cases with their isotonic (non-decreasing) fit."""
    cells = read_cells(spark, data_dir, [COUNTY_CASES, ZIP_CASES])
    counts = cells.withColumn("cases", to_count("value")).filter("cases IS NOT NULL")
    return fit_isotonic(counts, SERIES_KEY, "date", "cases", "repaired_cases")
