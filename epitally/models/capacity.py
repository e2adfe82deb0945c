"""Hospital capacity models: next-week ICU strain prediction and inpatient occupancy imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    date_add,
    expr,
    isnotnull,
    isnull,
    lit,
)

from epitally.models.training import (
    first_test_date,
    fit_linear,
    fit_logistic,
    report_score,
)
from epitally.operators.joins import is_small
from epitally.operators.series import DAYS_PER_WEEK, series_window, value_at_day_offset
from epitally.plans.geography import COUNTY
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.plans.occupancy import county_occupancy_weekly, with_bed_metrics
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

STRAIN_THRESHOLD = 0.85

_STRAIN_FEATURES = ("icu_load", "inpatient_load", "recent_load", "usual_load")

# Proxy measures of hospital load, often available when occupancy is missing.
_SIGNALS = {
    "icu": "try_divide(icu_beds_occupied, icu_beds)",
    "confirmed": "try_divide(confirmed_patients_7_day_avg, inpatient_beds)",
}


def _load(ratio: str, max_ratio: float = 1.2) -> str:
    """Build SQL to clean a reported ratio: null if negative or NaN, capped at ``max_ratio``."""
    return f"CASE WHEN nanvl({ratio}, NULL) >= 0 THEN least({ratio}, {max_ratio}d) END"


def predict_strain(
    weekly: DataFrame, strain_threshold: float = STRAIN_THRESHOLD, test_weeks: int = 8
) -> DataFrame:
    """Predict the ``probability`` that a county's ICUs are ``strained`` a week after each test week.

    Fits a logistic regression on the county's current load and its four-week rolling and
    expanding means. ``base_rate`` is the fraction of training examples that are strained.
    """
    icu_load = f"coalesce({_load('icu_percent_occupied')}, 0d)"
    loads = weekly.filter("icu_percent_occupied IS NOT NULL").selectExpr(
        *COUNTY,
        "collection_week",
        "icu_percent_occupied",
        "unix_date(collection_week) AS day",
        f"{icu_load} AS icu_load",
        f"coalesce({_load('inpatient_percent_occupied')}, {icu_load}) AS inpatient_load",
    )
    window = series_window(*COUNTY, order="day")
    window_columns = {
        "strained": F.round(
            value_at_day_offset("icu_percent_occupied", window, DAYS_PER_WEEK), 6
        )
        >= strain_threshold,
        "recent_load": avg("icu_load").over(window.rangeBetween(-3 * DAYS_PER_WEEK, 0)),
        "usual_load": avg("icu_load").over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    examples = checkpoint(
        loads.withColumns(window_columns).filter("strained IS NOT NULL")
    )
    cutoff = first_test_date(examples, "collection_week", test_weeks)
    # Labels arrive a week later. To avoid leakage, train only on those known by the first test week.
    training = examples.filter(date_add("collection_week", DAYS_PER_WEEK) <= cutoff)
    probability, base_rate = fit_logistic(training, _STRAIN_FEATURES, "strained")
    return examples.filter(col("collection_week") >= cutoff).select(
        *COUNTY,
        "collection_week",
        "icu_percent_occupied",
        "strained",
        probability.alias("probability"),
        lit(base_rate).alias("base_rate"),
    )


def icu_strain_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict ICU strain for the last eight weeks; report the Brier score against the base rate."""
    predictions = predict_strain(county_occupancy_weekly(spark, data_dir))
    loss, baseline = (
        f"pow({column} - int(strained), 2)" for column in ("probability", "base_rate")
    )
    report_score(predictions, loss, baseline, "icu_strain", out_dir)
    return predictions.drop("base_rate")


def impute_occupancy(hospitals: DataFrame, test_weeks: int = 4) -> DataFrame:
    """Return an ``estimate`` of occupied inpatient beds for missing values and the test weeks.

    The estimate is the hospital's baseline occupancy, adjusted by how far its ICU load and
    confirmed patients deviate from their means. The baseline is smoothed by counting the overall
    ratio as one extra week, so a new hospital falls back to that ratio. ``naive`` uses the overall
    ratio alone.
    """
    hospital_weeks = (
        with_bed_metrics(hospitals)
        .filter("collection_week IS NOT NULL AND inpatient_beds > 0")
        .selectExpr(
            *HOSPITAL_WEEK,
            "inpatient_beds",
            "inpatient_beds_occupied AS observed",
            f"{_load('try_divide(inpatient_beds_occupied, inpatient_beds)', 1.0)} AS occupancy",
            *[f"{_load(ratio)} AS {name}" for name, ratio in _SIGNALS.items()],
        )
    )
    is_training = col("collection_week") < first_test_date(
        hospital_weeks, "collection_week", test_weeks
    )
    baselines = checkpoint(
        _compute_hospital_baselines(
            hospital_weeks.filter(is_training & isnotnull("observed"))
        )
    )
    overall_ratio_sql = _load("try_divide(sum(all_observed), sum(all_beds))", 1.0)
    overall_ratio = baselines.selectExpr(
        f"coalesce({overall_ratio_sql}, 0.5d)"
    ).first()[0]
    features = {
        "usual": expr("coalesce((all_occupancy + overall) / (weeks + 1), overall)"),
        **{
            f"extra_{name}": expr(f"coalesce({name} - usual_{name}, 0d)")
            for name in _SIGNALS
        },
    }
    examples = (
        hospital_weeks.join(
            broadcast(baselines) if is_small(baselines) else baselines,
            "hospital_pk",
            "left",
        )
        .withColumn("overall", lit(overall_ratio))
        .withColumns(features)
    )
    training = examples.filter(is_training & isnotnull("occupancy"))
    ratio = fit_linear(
        training, list(features), col("occupancy"), lit(1.0), col("usual")
    )
    return (
        examples.filter(~is_training | isnull("observed"))
        .withColumn("ratio", ratio)
        .selectExpr(
            *HOSPITAL_WEEK,
            "inpatient_beds",
            "observed",
            "observed IS NOT NULL AS is_test",
            "if(ratio > 0, least(ratio, 1d) * inpatient_beds, 0d) AS estimate",
            "overall * inpatient_beds AS naive",
        )
    )


def occupancy_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing inpatient occupancy; report the error against an overall-ratio baseline."""
    estimates = checkpoint(
        impute_occupancy(read_table(spark, data_dir, "hospital_weeks"))
    )
    loss, baseline = (f"abs({column} - observed)" for column in ("estimate", "naive"))
    report_score(
        estimates.filter("is_test"), loss, baseline, "occupancy_imputation", out_dir
    )
    return estimates.drop("naive")


def _compute_hospital_baselines(observed_weeks: DataFrame) -> DataFrame:
    """Aggregate occupancy totals and signal means per hospital."""
    return observed_weeks.groupBy("hospital_pk").agg(
        expr("sum(observed) AS all_observed"),
        expr("sum(inpatient_beds) AS all_beds"),
        expr("sum(occupancy) AS all_occupancy"),
        expr("count(occupancy) AS weeks"),
        *[expr(f"avg({name}) AS usual_{name}") for name in _SIGNALS],
    )
