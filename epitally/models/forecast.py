"""Forecast next week's new cases per county.

The model predicts log growth from the recent growth of the county and of its state. State-level
trends persist, whereas a county's deviations from them are mostly reporting noise and tend to
revert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit, unix_date

from epitally.functions.dates import week_start
from epitally.functions.numbers import floor_at_zero, to_count
from epitally.models.training import first_test_date, fit_linear, report_score
from epitally.operators.joins import join_dimension
from epitally.operators.series import DAYS_PER_WEEK, series_window, value_at_day_offset
from epitally.plans.geography import COUNTY, listed_counties
from epitally.sources.cells import read_cells
from epitally.sources.feeds import COUNTY_CASES
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

# Added to weekly counts before taking logs, so going from 0 to 2 cases is not extreme growth.
_SMOOTHING_PSEUDOCOUNT = 3
_LAST_DAYS = 3


def _log_growth_sql(current: str, previous: str) -> str:
    """Return SQL for log growth, 0 if null and clipped to [-1, 1] so a backlog cannot dominate."""
    log_ratio = f"ln(({current} + {_SMOOTHING_PSEUDOCOUNT}) / ({previous} + {_SMOOTHING_PSEUDOCOUNT}))"
    return f"greatest(-1d, least(1d, coalesce({log_ratio}, 0d)))"


_TRENDS = {
    "growth": _log_growth_sql("this_week", "last_week"),
    "earlier_growth": _log_growth_sql("last_week", "week_before"),
    "late_growth": _log_growth_sql(
        f"last_days * {DAYS_PER_WEEK} / {_LAST_DAYS}", "this_week"
    ),
}
_FEATURES = [*_TRENDS, *(f"state_{trend}" for trend in _TRENDS)]


def weekly_cases(cells: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Return weekly cases per county and Friday, with lags and next week's count as ``actual``."""
    totals = cells.select(
        "state",
        col("name").alias("county"),
        "date",
        unix_date("date").alias("day"),
        datediff("date", week_start("date")).alias("weekday"),
        to_count("value").alias("total"),
    )
    boundary_totals = totals.filter(
        f"total IS NOT NULL AND weekday IN (0, {DAYS_PER_WEEK - _LAST_DAYS})"
    )
    county_totals = join_dimension(
        boundary_totals,
        listed_counties(county_codes).filter("fips IS NOT NULL"),
        COUNTY,
    )
    window = series_window(*COUNTY, order="day")
    new_cases = {
        name: floor_at_zero(col("total") - value_at_day_offset("total", window, -days))
        for name, days in (("this_week", DAYS_PER_WEEK), ("last_days", _LAST_DAYS))
    }
    shifted_cases = {
        name: value_at_day_offset("this_week", window, weeks * DAYS_PER_WEEK)
        for name, weeks in (("actual", 1), ("last_week", -1), ("week_before", -2))
    }
    fridays = county_totals.withColumns(new_cases).filter(
        "weekday = 0 AND this_week IS NOT NULL"
    )
    return fridays.withColumns(shifted_cases).select(
        *COUNTY, "date", *new_cases, *shifted_cases
    )


def forecast_cases(weekly_df: DataFrame, test_weeks: int = 8) -> DataFrame:
    """Hold out the last ``test_weeks`` of ``weekly_cases`` and predict them from earlier weeks."""
    trend_exprs = [f"{trend} AS {name}" for name, trend in _TRENDS.items()]
    weekly_df = checkpoint(
        weekly_df.selectExpr(
            "*", *trend_exprs, f"sqrt(this_week + {_SMOOTHING_PSEUDOCOUNT}) AS weight"
        )
    )
    state_trends = weekly_df.groupBy("state", "date").agg(
        *[
            expr(f"sum(weight * {name}) / sum(weight) AS state_{name}")
            for name in _TRENDS
        ]
    )
    examples = checkpoint(
        weekly_df.filter("actual IS NOT NULL").join(state_trends, ["state", "date"])
    )
    is_test = col("date") >= first_test_date(examples, "date", test_weeks)
    target = expr(_log_growth_sql("actual", "this_week"))
    predicted_growth = fit_linear(
        examples.filter(~is_test), _FEATURES, target, col("weight"), lit(0.0)
    )
    forecast_sql = f"(this_week + {_SMOOTHING_PSEUDOCOUNT}) * exp(greatest(-1d, least(1d, expected))) - {_SMOOTHING_PSEUDOCOUNT}"
    return (
        examples.filter(is_test)
        .withColumn("expected", predicted_growth)
        .selectExpr(
            *COUNTY,
            "date",
            "this_week",
            "actual",
            f"greatest({forecast_sql}, 0d) AS predicted",
        )
    )


def county_case_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast the last eight weeks and report the error against a persistence baseline."""
    cells = read_cells(spark, data_dir, [COUNTY_CASES])
    predictions = forecast_cases(
        weekly_cases(cells, read_table(spark, data_dir, "county_codes"))
    )
    report_score(
        predictions,
        "abs(predicted - actual)",
        "abs(this_week - actual)",
        "case_forecast",
        out_dir,
    )
    return predictions
