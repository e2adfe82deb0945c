"""County map metrics and analyses based on county adjacency.

The map is modelled as a bipartite graph, with an edge from each county to each of its border
segments. The graph stays linear in the input size even when many counties share a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from epitally.functions.dates import week_start
from epitally.functions.labels import format_thousands, one_in_n
from epitally.functions.numbers import RATE_BASE, per_capita
from epitally.operators.components import connected_components
from epitally.operators.graph import EDGES_PER_TILE, TiledGraph
from epitally.operators.joins import broadcast_if_small, join_last_match, salted_join
from epitally.operators.smoothing import smooth_over_neighbours
from epitally.plans.county import county_cases, read_case_series
from epitally.plans.geography import COUNTY
from epitally.plans.occupancy import COUNTY_WEEK, county_occupancy_weekly
from epitally.plans.trends import HIGH_INCIDENCE_THRESHOLD, is_high_incidence
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint

SPARE_ICU_BEDS = 50

# County IDs sort before segment IDs, so the minimum vertex of any component is a county.
_COUNTY_VERTEX = "concat('c', fips) AS vertex"
_SEGMENT_VERTEX = "concat('s', link) AS other"


def county_segments(features: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``fips`` and border segment (``link``), ignoring arc direction."""
    arcs = features.filter("fips IS NOT NULL").selectExpr(
        "fips", "explode(arcs) AS arc"
    )
    segments = arcs.filter("arc IS NOT NULL").selectExpr(
        "fips", "if(arc < 0, ~arc, arc) AS link"
    )
    return segments.distinct()


def border_edges(features: DataFrame) -> DataFrame:
    """Build the edges from each county (``vertex``) to its shared border segments (``other``)."""
    segments = checkpoint(county_segments(features))
    shared_segments = (
        segments.groupBy("link").count().filter("count > 1").select("link")
    )
    edges = segments.join(broadcast_if_small(shared_segments), "link", "left_semi")
    return edges.selectExpr(_COUNTY_VERTEX, _SEGMENT_VERTEX)


def map_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map feature's latest cases per 100,000, as a number and two tooltip labels."""
    rates = county_cases(spark, data_dir).select(
        "fips",
        "date",
        *COUNTY,
        per_capita("cases", "population").alias("cases_per_100k"),
    )
    features = read_table(spark, data_dir, "map_features")
    return join_last_match(features, rates, ["fips"], ["date", *COUNTY]).select(
        "feature_id",
        "fips",
        col("name").alias("county_name"),
        "cases_per_100k",
        format_thousands("cases_per_100k").alias("rate_label"),
        one_in_n(col("cases_per_100k") / RATE_BASE).alias("fraction_label"),
    )


def hotspot_clusters(
    spark: SparkSession, data_dir: str, high_rate: float = HIGH_INCIDENCE_THRESHOLD
) -> DataFrame:
    """Find the connected components of adjacent high-incidence counties for each Friday."""
    hotspots = _filter_fridays(read_case_series(spark, data_dir)).filter(
        is_high_incidence(high_rate)
    )
    hotspots = checkpoint(
        hotspots.selectExpr("date", *COUNTY, "fips", "population", _COUNTY_VERTEX)
    )
    edges = border_edges(read_table(spark, data_dir, "map_features"))
    components = connected_components(
        hotspots.join(edges.hint("merge"), "vertex"), ["date"]
    )
    members = hotspots.join(
        components.hint("merge"), ["date", "vertex"], "left"
    ).withColumn("cluster_fips", expr("substr(coalesce(component, vertex), 2)"))
    members = checkpoint(members)
    clusters = members.groupBy("date", "cluster_fips").agg(
        expr("count(*) AS counties"),
        expr("sum(population) AS residents"),
        expr("bool_or(fips != cluster_fips) AS is_linked"),
    )
    # Sharing a FIPS code does not by itself make counties adjacent.
    return salted_join(members, clusters, ["date", "cluster_fips"], "fips").selectExpr(
        "date",
        *COUNTY,
        "fips",
        "cluster_fips",
        "if(is_linked, counties, 1) AS cluster_size",
        "if(is_linked, residents, population) AS cluster_population",
    )


def nearest_icu_capacity(
    spark: SparkSession,
    data_dir: str,
    spare_beds: float = SPARE_ICU_BEDS,
    edges_per_tile: int = EDGES_PER_TILE,
) -> DataFrame:
    """For each county and week, find the nearest county with spare ICU beds, by borders crossed."""
    has_capacity = F.round(expr("icu_beds - icu_beds_occupied"), 3) >= spare_beds
    weekly = county_occupancy_weekly(spark, data_dir).withColumn(
        "has_room", has_capacity
    )
    weekly = checkpoint(weekly.selectExpr(*COUNTY_WEEK, "has_room", _COUNTY_VERTEX))
    edges = border_edges(read_table(spark, data_dir, "map_features"))
    graph = TiledGraph.cut(edges, edges_per_tile)
    nearest = graph.nearest_sources(weekly.filter("has_room"), "collection_week")
    # Each border crossing traverses two edges: county to segment, then segment to county.
    return weekly.join(
        nearest.hint("merge"), ["collection_week", "vertex"], "left"
    ).selectExpr(
        *COUNTY_WEEK, "substr(source, 2) AS nearest_fips", "int(steps div 2) AS hops"
    )


def smoothed_county_rates(
    spark: SparkSession, data_dir: str, tolerance: float = 5e-5
) -> DataFrame:
    """Smooth each Friday's county rates, weighted 50/50 with their neighbours', until convergence."""
    fridays = _filter_fridays(county_cases(spark, data_dir)).filter(
        "new_cases_100k_avg IS NOT NULL"
    )
    rates = fridays.selectExpr("date", *COUNTY, "fips", "new_cases_100k_avg AS rate")
    segments = county_segments(read_table(spark, data_dir, "map_features"))
    smoothed = smooth_over_neighbours(
        rates, segments, "date", "fips", "rate", tolerance
    )
    return smoothed.withColumnRenamed("smoothed", "smoothed_rate")


def _filter_fridays(daily: DataFrame) -> DataFrame:
    return daily.filter(col("date") == week_start("date"))
