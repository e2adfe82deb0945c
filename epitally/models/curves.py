"""Cluster counties by the similarity of their epidemic curves."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    median,
    sort_array,
    struct,
)

from epitally.functions.dates import week_start
from epitally.plans.county import county_cases
from epitally.plans.geography import COUNTY
from epitally.storage.files import overwrite_parquet
from epitally.storage.folders import checkpoint, resolve_output_dir

_SEED = 0


def weekly_curves(cases: DataFrame) -> DataFrame:
    """Build each county's ``curve`` of ``ln(1 + median daily rate)`` over ``weeks``.

    Missing weeks are filled with 0. The median is robust to single-day reporting backlogs, and the
    log transform keeps peak size from outweighing timing.
    """
    valid_cases = cases.filter("new_cases_100k IS NOT NULL AND population > 0")
    log_rates = valid_cases.groupBy(*COUNTY, week_start("date").alias("week")).agg(
        log1p(median("new_cases_100k")).alias("level")
    )
    by_week = map_from_entries(collect_list(struct("week", "level"))).alias("by_week")
    counties = checkpoint(log_rates.groupBy(*COUNTY).agg(by_week))
    calendar = counties.select(explode(map_keys("by_week")).alias("week"))
    weeks = calendar.agg(sort_array(collect_set("week"))).scalar()
    return counties.withColumn("weeks", weeks).selectExpr(
        *COUNTY,
        "weeks",
        "transform(weeks, week -> coalesce(by_week[week], 0d)) AS curve",
    )


def cluster_curves(curves: DataFrame, clusters: int) -> DataFrame:
    """Add each curve's k-means ``cluster``."""
    curves = checkpoint(curves)
    if curves.isEmpty():
        return curves.withColumn("cluster", lit(None).cast("int"))
    vectors = curves.withColumn("features", array_to_vector("curve"))
    model = KMeans(k=clusters, seed=_SEED, predictionCol="cluster").fit(vectors)
    return model.transform(vectors).drop("features")


def county_curve_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster counties by their case curves and write each cluster's mean curve to Parquet.

    ``distance`` is the Euclidean distance between a county's curve and its cluster's mean curve.
    """
    assignments = cluster_curves(weekly_curves(county_cases(spark, data_dir)), clusters)
    points = assignments.selectExpr(
        "cluster", "inline(arrays_zip(weeks, curve)) AS (week, level)"
    )
    means = overwrite_parquet(
        points.groupBy("cluster", "week").agg(avg("level").alias("level")),
        f"{resolve_output_dir(spark, out_dir, 'curve_clusters')}/mean_curves.parquet",
    )
    mean_curve = expr(
        "sort_array(collect_list(struct(week, level))).level AS mean_curve"
    )
    centroids = broadcast(means.groupBy("cluster").agg(mean_curve))
    squared_diffs = "zip_with(curve, mean_curve, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(centroids, "cluster").selectExpr(
        *COUNTY,
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0d, (total, x) -> total + x)) AS distance",
    )
