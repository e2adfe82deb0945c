"""Shared model helpers: time-based train/test splits, MLlib fitting and baseline comparison."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, exp, expr, lit

from epitally.storage.files import overwrite_parquet
from epitally.storage.folders import resolve_output_dir

# Just enough regularization for a unique, finite solution with collinear or separable features.
_RIDGE_PENALTY = 1e-4

log = logging.getLogger(__name__)


def first_test_date(examples: DataFrame, date_col: str, test_periods: int) -> Column:
    """Return the earliest of the last ``test_periods`` distinct dates as a literal, or null."""
    test_dates = (
        examples.select(date_col).distinct().orderBy(desc(date_col)).take(test_periods)
    )
    return lit(test_dates[-1][0] if test_dates else None).cast("date")


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    target: Column,
    weight: Column,
    default: Column,
) -> Column:
    """Predict ``target`` by weighted least squares; return ``default`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return default
    examples = _assemble_features(train_df, features).withColumns(
        {"label": target, "weight": weight}
    )
    model = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    ).fit(examples)
    return _linear_predictor(model, features)


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> tuple[Column, float]:
    """Fit a logistic regression and return its probability column and the training positive rate.

    ``label_col`` is boolean. Unless both classes occur, the probability is just the positive rate.
    """
    examples = _assemble_features(train_df, features).withColumn(
        "label", col(label_col).cast("double")
    )
    positive_rate = examples.selectExpr("coalesce(avg(label), 0.5d)").first()[0]
    if positive_rate in (0, 1) or examples.isEmpty():
        return lit(positive_rate), positive_rate
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, features))), positive_rate


def report_score(
    predictions: DataFrame,
    loss: str,
    baseline_loss: str,
    model_name: str,
    out_dir: str | None,
) -> None:
    """Write and log the mean test loss of a model and its baseline."""
    score = predictions.selectExpr(
        "count(*) AS test_rows",
        f"avg({loss}) AS loss",
        f"avg({baseline_loss}) AS baseline_loss",
    )
    report_dir = f"{resolve_output_dir(predictions.sparkSession, out_dir, model_name)}/reports/{model_name}_score"
    log.info(
        "%s: %s", model_name, overwrite_parquet(score, report_dir).first().asDict()
    )


def _assemble_features(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return a fitted model's margin as a SQL expression, so scoring needs no feature vectors."""
    weights = [float(model.intercept), *map(float, model.coefficients.toArray())]
    if not all(map(math.isfinite, weights)):
        raise ArithmeticError(
            f"the fit over {', '.join(features)} is not finite: {weights}"
        )
    return expr(" + ".join(f"{w!r}d * {x}" for w, x in zip(weights, ["1", *features])))
