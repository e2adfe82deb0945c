"""Multi-source shortest paths on large undirected graphs.

Running one Spark job per hop would take as many jobs as the longest path has edges. Instead, edges
are partitioned into *tiles* of bounded size. Each task searches its whole tile, then tiles exchange
updated labels for their shared vertices until convergence. Tiling follows connectivity rather than
vertex ids, so a path crosses few tiles. The result is independent of the partitioning, and the
edges of a high-degree vertex may span several tiles.

A *scope* column, such as a week, separates independent problems within a single run.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from epitally.operators.aggregates import best_per_group
from epitally.operators.joins import union_by_name
from epitally.storage.folders import checkpoint, materialize_to_parquet

EDGES_PER_TILE = 100_000

# A tile's scopes are hashed across this many tasks, each with one copy of the tile's edges.
_LANES = 16

# Each pass writes only the labels it changed. These deltas are compacted after this many passes.
_PASSES_PER_MERGE = 16


@dataclass(frozen=True)
class TiledGraph:
    """A graph whose ``edges``, between ``vertex`` and ``other``, each belong to one ``tile``."""

    edges: DataFrame

    @classmethod
    def cut(cls, edges: DataFrame, edges_per_tile: int = EDGES_PER_TILE) -> TiledGraph:
        """Partition edges by connected region into tiles of about ``edges_per_tile``."""
        edges = checkpoint(edges.withColumn("tile", lit(0)))
        num_tiles = math.ceil(edges.count() / edges_per_tile)
        if num_tiles <= 1:
            return cls(edges)
        region_edges = checkpoint(
            edges.join(_build_region_hierarchy(edges).hint("merge"), "vertex", "left")
        )
        region_edges = region_edges.join(
            _choose_tile_depth(region_edges, edges_per_tile), "regions", "left"
        )
        # If even the finest region is too large, distribute its edges by hash.
        partition_exprs = (
            "coalesce(slice(regions, 1, depth), regions)",
            "if(depth IS NULL, hash(vertex, other), 0)",
        )
        partitioned = region_edges.repartitionByRange(
            num_tiles, *map(expr, partition_exprs)
        ).select("vertex", "other")
        return cls(checkpoint(partitioned.withColumn("tile", spark_partition_id())))

    def nearest_sources(self, sources: DataFrame, scope: str) -> DataFrame:
        """Return the nearest ``source`` and its distance in ``steps`` for each reachable vertex.

        ``sources`` has ``scope`` and ``vertex`` columns. Ties are broken by the smallest source.
        """
        endpoints = self.edges.selectExpr(
            "tile", "explode(array(vertex, other)) AS vertex"
        )
        vertex_tiles = checkpoint(endpoints.distinct()).hint("merge")

        def propagate_to_tiles(labels: DataFrame) -> DataFrame:
            scope_bucket = pmod(F.hash(scope), _LANES)
            return materialize_to_parquet(
                labels.join(vertex_tiles, "vertex").withColumn("lane", scope_bucket),
                "labels",
            )

        # ``found_in`` is the tile that improved a label; only other tiles need to process it.
        labels = sources.selectExpr(
            scope, "vertex", "0 AS steps", "vertex AS source"
        ).distinct()
        deltas = [propagate_to_tiles(labels.withColumn("found_in", lit(-1)))]
        while not (updates := deltas[-1].where("found_in != tile")).isEmpty():
            if len(deltas) > _PASSES_PER_MERGE:
                deltas = [
                    materialize_to_parquet(
                        _keep_nearest_labels(union_by_name(deltas), scope, "tile"),
                        "labels",
                    )
                ]
            deltas.append(
                propagate_to_tiles(self._search(union_by_name(deltas), updates, scope))
            )
        return _keep_nearest_labels(
            union_by_name([labels, *deltas]).select(labels.columns), scope
        )

    def _search(self, labels: DataFrame, updates: DataFrame, scope: str) -> DataFrame:
        """Run one search pass over the tiles with ``updates`` and return the improved labels."""
        active_tiles = updates.select(scope, "tile", "lane").distinct()
        edges = self.edges.join(
            active_tiles.drop(scope).distinct().hint("merge"), "tile"
        )
        search_input = union_by_name(
            [
                edges,
                labels.join(active_tiles.hint("merge"), active_tiles.columns, "semi"),
            ]
        )
        label_schema = labels.select(
            scope, "vertex", "steps", "source", "found_in"
        ).schema
        return search_input.groupBy("tile", "lane").applyInPandas(
            lambda pdf: _search_tile(pdf, scope), label_schema
        )


def _keep_nearest_labels(labels: DataFrame, *group_cols: str) -> DataFrame:
    return best_per_group(labels, [*group_cols, "vertex"], ["steps", "source"])


def _build_region_hierarchy(edges: DataFrame) -> DataFrame:
    """Return the nested ``regions`` containing each ``vertex``, from coarsest to finest.

    Each vertex is assigned the minimum hash among itself and its neighbours as its region. This
    coarsening step roughly halves the graph and is repeated until no edges remain.
    """
    links = edges.selectExpr(
        "stack(2, vertex, other, other, vertex) AS (vertex, other)"
    )
    levels = []
    while not (
        links := materialize_to_parquet(
            links.where("vertex != other").distinct(), "links"
        )
    ).isEmpty():
        hashes = [
            xxhash64(endpoint, lit(len(levels))) for endpoint in ("vertex", "other")
        ]
        assignments = links.groupBy("vertex").agg(F.min(least(*hashes)).alias("region"))
        levels.append(checkpoint(assignments).hint("merge"))
        links = links.join(levels[-1], "vertex").join(
            levels[-1].toDF("other", "beside"), "other"
        )
        links = links.selectExpr("region AS vertex", "beside AS other")
    if not levels:
        return edges.selectExpr("vertex", "array(0L) AS regions").distinct()
    regions = levels.pop().selectExpr("vertex", "array(region) AS regions")
    for level in reversed(levels):
        regions = level.join(
            regions.toDF("region", "wider"), "region", "left"
        ).selectExpr(
            "vertex", "array_append(coalesce(wider, array()), region) AS regions"
        )
    return regions


def _choose_tile_depth(edges: DataFrame, max_edges: int) -> DataFrame:
    """For each ``regions`` path, find the ``depth`` of the coarsest region within ``max_edges``."""
    exploded = edges.groupBy("regions").count().select("*", posexplode("regions"))
    eligible = (
        exploded.groupBy("col").sum("count").where(col("sum(count)") <= max_edges)
    )
    eligible = exploded.join(checkpoint(eligible).hint("merge"), "col", "semi")
    return checkpoint(
        eligible.groupBy("regions").agg(expr("min(pos) + 1 AS depth"))
    ).hint("merge")


def _search_tile(pdf: pd.DataFrame, scope: str) -> pd.DataFrame:
    """Return one tile's improved labels for each scope, given its edge rows and label rows."""
    is_edge = pdf["other"].notna()
    adjacency, updates = defaultdict(list), []
    for vertex, neighbour in zip(pdf["vertex"][is_edge], pdf["other"][is_edge]):
        adjacency[vertex].append(neighbour)
        adjacency[neighbour].append(vertex)
    labels_desc = pdf[~is_edge].sort_values(["steps", "source"], ascending=False)
    for scope_value, group in labels_desc.groupby(scope):
        labels = dict(
            zip(group["vertex"], zip(group["steps"].astype(int), group["source"]))
        )
        updates += [(scope_value, *label) for label in _relax_labels(adjacency, labels)]
    result = pd.DataFrame(updates, columns=[scope, "vertex", "steps", "source"])
    return result.assign(found_in=pdf["tile"].iloc[0])


def _relax_labels(
    adjacency: dict[str, list[str]], labels: dict[str, tuple[int, str]]
) -> list[tuple[str, int, str]]:
    """Run Dijkstra's algorithm from a tile's current labels and return new or improved labels."""
    queue = [(*label, vertex) for vertex, label in labels.items()]
    heapq.heapify(queue)
    settled: dict[str, tuple[int, str]] = {}
    while queue:
        steps, source, vertex = heapq.heappop(queue)
        if vertex in settled:
            continue
        settled[vertex] = (steps, source)
        for neighbour in adjacency[vertex]:
            if neighbour not in settled:
                heapq.heappush(queue, (steps + 1, source, neighbour))
    return [
        (vertex, *label)
        for vertex, label in settled.items()
        if label != labels.get(vertex)
    ]
