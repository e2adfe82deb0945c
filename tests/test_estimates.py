"""Tests for approximate aggregates against exact results, and for models on held-out weeks."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from epitally.models import capacity, curves, fits, forecast
from epitally.models.examples_sql import (
    FORECAST_WEEKS_SQL,
    IMPUTED_ROWS_SQL,
    STRAIN_WEEKS_SQL,
)
from epitally.plans import (
    county_sql,
    facilities,
    hospitals,
    occupancy,
    occupancy_sql,
    zips,
    zips_sql,
)
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, WEEK_START_SQL
from tests.compare import (
    assert_matches_sql,
    assert_same_frame,
    run_query,
    collect_sorted_rows,
)
from tests.inputs import make_arrow_table, make_hospital_row

FRIDAYS = [date(2020, 3, 6) + timedelta(7 * week) for week in range(24)]

VALUES_BY_GROUP_SQL = {
    occupancy.occupancy_quantiles: f"""
        SELECT collection_week, inpatient_beds_occupied / inpatient_beds
        FROM ({occupancy_sql.BED_METRICS_SQL}) WHERE inpatient_beds > 0""",
    zips.zip_rate_breaks: f"""
        SELECT date, cases / population * 100000
        FROM ({zips_sql.ZIP_COUNTS_SQL}) JOIN zip_population USING (zip) WHERE population > 0""",
    facilities.report_delay_quantiles: """
        SELECT state, floor(epoch(received_at) - epoch(report_date))
        FROM (SELECT DISTINCT * FROM facility_reports)""",
}


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.mark.parametrize("tables", ["messy_dir", "large_dir"])
@pytest.mark.parametrize("summary", VALUES_BY_GROUP_SQL)
def test_approx_quantiles_are_within_rank_tolerance(spark, request, summary, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_query(
        data_dir,
        f"""SELECT k, list(v ORDER BY v) AS v FROM ({VALUES_BY_GROUP_SQL[summary]}) AS t(k, v)
            WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY k""",
    )
    groups = dict(zip(exact["k"].to_pylist(), exact["v"].to_pylist()))
    actual = summary(spark, data_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        values = groups[row[0]]
        for name, value in list(row.asDict().items())[2:]:
            if name.startswith(("min_", "max_")):
                assert value == values[0 if name.startswith("min_") else -1]
                continue
            quantile = int(name.removeprefix("p")) / 100
            assert value in values
            assert bisect_right(values, value) >= math.floor(
                (quantile - 0.01) * len(values)
            )
            assert bisect_left(values, value) < math.ceil(
                (quantile + 0.01) * len(values)
            )


def test_approx_distinct_hospital_counts_ignore_duplicates(spark, tmp_path):
    reports_df = spark.range(120_000).selectExpr(
        "id % 30000 AS hospital_pk",
        "if(id < 60000, DATE '2020-03-27', DATE '2020-04-03') AS collection_week",
        "CASE WHEN id < 5 THEN 'B' WHEN id > 5 THEN 'A' END AS state",
    )
    estimates = []
    for name, df in {
        "once": reports_df,
        "repeated": reports_df.union(reports_df).repartition(3),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}/hospital_weeks.parquet")
        estimates.append(
            collect_sorted_rows(
                hospitals.distinct_reporting_hospitals(spark, f"{tmp_path}/{name}")
            )
        )
    baseline, duplicated = estimates
    assert duplicated == [
        (*group, 2 * row_count, estimate) for *group, row_count, estimate in baseline
    ]
    assert len(baseline) == 8
    assert ("nation", "all", "all", 119_999) in [row[:4] for row in baseline]
    for _, state, _, _, estimate in baseline:
        assert estimate == (5 if state == "B" else pytest.approx(30_000, rel=0.05))


@pytest.mark.parametrize(
    ("model", "loss", "most_of_baseline"),
    [
        (forecast.county_case_forecast, "abs(predicted - actual)", 1.0),
        (capacity.icu_strain_prediction, "pow(probability - int(strained), 2)", 0.8),
        (capacity.occupancy_imputation, "abs(estimate - observed)", 0.8),
    ],
)
def test_models_outperform_baselines(
    spark, large_dir, tmp_path, model, loss, most_of_baseline
):
    predictions_df = model(spark, large_dir, tmp_path)
    score = spark.read.parquet(f"{tmp_path}/reports/*_score").first()
    assert score.test_rows >= 1000
    assert score.loss == pytest.approx(predictions_df.agg(avg(expr(loss))).first()[0])
    assert score.loss < most_of_baseline * score.baseline_loss


@pytest.mark.parametrize(
    ("model", "sql", "prediction", "ceiling"),
    [
        (forecast.county_case_forecast, FORECAST_WEEKS_SQL, "predicted", "1e9"),
        (capacity.icu_strain_prediction, STRAIN_WEEKS_SQL, "probability", "1"),
        (capacity.occupancy_imputation, IMPUTED_ROWS_SQL, "estimate", "inpatient_beds"),
    ],
)
def test_models_return_expected_rows_with_predictions_in_range(
    spark, messy_dir, model, sql, prediction, ceiling
):
    predictions_df = model(spark, messy_dir)
    assert_matches_sql(predictions_df.drop(prediction), messy_dir, sql)
    assert collect_sorted_rows(
        predictions_df.selectExpr(f"{prediction} BETWEEN 0 AND {ceiling}").distinct()
    ) == [(True,)]


def test_forecast_does_not_leak_future_data(spark):
    rng = Random(10)
    totals = [
        ("A", name, day, float(100 * week + rng.randrange(90)))
        for name in ("north", "south")
        for week, day in enumerate(FRIDAYS)
    ]
    cells_df = spark.createDataFrame(
        totals, "state string, name string, date date, value double"
    )
    codes_df = cells_df.selectExpr("state", "name AS county", "name AS fips")
    first_test_week = FRIDAYS[-9]
    perturbed_df = cells_df.withColumn(
        "value", expr(f"if(date > '{first_test_week}', value * 5, value)")
    )
    before_df, after_df = (
        forecast.forecast_cases(forecast.weekly_cases(df, codes_df))
        .where(col("date") == first_test_week)
        .drop("actual")
        for df in (cells_df, perturbed_df)
    )
    assert before_df.count() == 2
    assert_same_frame(before_df, after_df)


def test_hospital_models_do_not_leak_held_out_data(spark):
    def make_hospital_weeks(holdout_shift):
        rng = Random(11)
        reports = []
        for key in range(6):
            for week in FRIDAYS:
                occupied = 70 + 4 * key + rng.randrange(10)
                shifted = occupied - holdout_shift * (week >= FRIDAYS[-4])
                reports.append(
                    make_hospital_row(
                        key, week, [100.0, shifted, 100.0, occupied], str(key)
                    )
                )
        unseen_hospital = make_hospital_row(99, FRIDAYS[-1], [50.0, None, None, None])
        return spark.createDataFrame(
            make_arrow_table("hospital_weeks", [*reports, unseen_hospital])
        )

    before_df, after_df = (
        capacity.impute_occupancy(make_hospital_weeks(shift)).drop("observed")
        for shift in (0, 30)
    )
    assert_same_frame(before_df, after_df)
    assert 35 < before_df.where("hospital_pk = 99").first().estimate < 50

    def predict_strain_before_shift(shift):
        weekly_df = occupancy.with_bed_metrics(make_hospital_weeks(shift)).selectExpr(
            "state",
            "fips_code AS county",
            "collection_week",
            *[
                f"inpatient_beds_occupied / 100 AS {ratio}"
                for ratio in occupancy.RATIOS
            ],
        )
        predictions_df = capacity.predict_strain(weekly_df)
        return predictions_df.where(col("collection_week") < FRIDAYS[-4]).drop(
            "strained"
        )

    assert_same_frame(predict_strain_before_shift(0), predict_strain_before_shift(30))


def test_clusters_are_compact_with_exact_centroid_distances(spark, large_dir, tmp_path):
    levels_pdf = run_query(
        large_dir,
        f"""SELECT state, county, {WEEK_START_SQL.format("date")} AS week,
                ln(1 + median(new_cases_100k)) AS level
            FROM ({county_sql.COUNTY_CASES_SQL})
            WHERE new_cases_100k IS NOT NULL AND population > 0 GROUP BY ALL""",
    ).to_pandas()
    wide_pdf = levels_pdf.pivot(
        index=["state", "county"], columns="week", values="level"
    ).fillna(0)
    actual_pdf = curves.county_curve_clusters(spark, large_dir, tmp_path).toPandas()
    assert len(actual_pdf) == len(wide_pdf)
    actual_pdf = actual_pdf.set_index(["state", "county"]).loc[wide_pdf.index]
    points = wide_pdf.to_numpy()
    labels = actual_pdf["cluster"].to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual_pdf["distance"], distances[range(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (actual_pdf["distance"] ** 2).sum() <= 0.8 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    stored_centroids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mean_curves.parquet")
    )
    np.testing.assert_allclose(
        [level for _, _, level in stored_centroids], centroids.ravel()
    )


def test_repaired_series_are_non_decreasing_and_preserve_sums(spark, messy_dir):
    repaired_df = fits.monotone_case_repair(spark, messy_dir)
    expected_sql = f"""
        SELECT state, feed, name, date, amount AS cases FROM ({COUNTED_CELLS_SQL})
        WHERE feed IN ('cases_by_county', 'cases_by_zip') AND amount IS NOT NULL"""
    assert_matches_sql(repaired_df.drop("repaired_cases"), messy_dir, expected_sql)
    for _, series in (
        repaired_df.toPandas().sort_values("date").groupby(["state", "feed", "name"])
    ):
        assert series["repaired_cases"].is_monotonic_increasing
        assert series["repaired_cases"].sum() == pytest.approx(series["cases"].sum())
