"""Tests for graph operators against brute force, using tiles much smaller than the graph."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random
from unittest import mock

import numpy as np
import pytest

from epitally.operators import components
from epitally.operators.graph import TiledGraph
from epitally.operators.smoothing import smooth_over_neighbours, find_neighbourhoods
from epitally.plans import maps, maps_sql
from tests.compare import run_query, collect_sorted_rows


def random_graph() -> list[tuple[str, str]]:
    """Build a graph with a long path, a hub with a third of all edges, and some random edges."""
    rng = Random(5)
    path_edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(150)]
    hub_edges = [("hub", f"h{spoke:03d}") for spoke in range(90)]
    random_edges = [
        (f"l{rng.randrange(40)}", f"l{rng.randrange(40)}") for _ in range(25)
    ]
    return [*path_edges, *hub_edges, *random_edges, ("c150", "h007")]


def shortest_distances(source: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    bidirectional_edges = edges + [edge[::-1] for edge in edges]
    distances, frontier = {source: 0}, {source}
    while frontier:
        distance = max(distances.values()) + 1
        frontier = {b for a, b in bidirectional_edges if a in frontier} - set(distances)
        distances.update(dict.fromkeys(frontier, distance))
    return distances


def reference_smoothing(
    values: list[tuple[str, float]], neighbours: set[tuple[str, str]]
):
    """Return each row's neighbour count and smoothed value by solving the linear system."""
    adjacency = np.array(
        [[(a, b) in neighbours for b, _ in values] for a, _ in values], float
    )
    counts = adjacency.sum(axis=1)
    weights = np.where(
        counts[:, None] > 0, adjacency / counts.clip(1)[:, None], np.eye(len(values))
    )
    raw_values = np.array([value for _, value in values])
    return counts, np.linalg.solve(np.eye(len(values)) - weights / 2, raw_values / 2)


@pytest.mark.parametrize("edges_per_tile", [70, 1000])
def test_nearest_sources(spark, edges_per_tile):
    edges = random_graph()
    sources = [
        (1, "c000"),
        (2, "c010"),
        (2, "c020"),
        (2, "h050"),
        (2, "l3"),
        (2, "alone"),
    ]
    expected = {}
    for week, source in sources:
        for vertex, distance in shortest_distances(source, edges).items():
            label = (distance, source)
            expected[week, vertex] = min(expected.get((week, vertex), label), label)
    graph = TiledGraph.cut(
        spark.createDataFrame(edges, ["vertex", "other"]), edges_per_tile
    )
    result_df = graph.nearest_sources(
        spark.createDataFrame(sources, ["week", "vertex"]), "week"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*key, *label) for key, label in expected.items()
    )


@pytest.mark.parametrize("links_per_merge", [20, 1000])
def test_connected_components(spark, links_per_merge):
    graphs = {1: random_graph(), 2: Random(6).sample(random_graph(), 220)}
    expected = {
        (week, vertex, min(shortest_distances(vertex, edges)))
        for week, edges in graphs.items()
        for vertex in {endpoint for edge in edges for endpoint in edge}
    }
    weekly_edges = [(week, *edge) for week, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(weekly_edges, ["week", "vertex", "other"])
    result_df = components.connected_components(edges_df, ["week"], links_per_merge)
    assert collect_sorted_rows(result_df) == sorted(
        row for row in expected if row[1] != row[2]
    )


def make_shuffled_path_graph(spark, length: int):
    """Return the vertices in path order and the edge DataFrame of a path with shuffled IDs."""
    vertices = [
        f"{vertex_id:05d}"
        for vertex_id in Random(15).sample(range(length + 1), length + 1)
    ]
    return vertices, spark.createDataFrame(
        sorted(pairwise(vertices)), ["vertex", "other"]
    )


def test_connected_components_converges_in_few_iterations_on_long_path(spark):
    _, edges_df = make_shuffled_path_graph(spark, 2000)
    with mock.patch.object(
        components, "_downward", wraps=components._downward
    ) as iteration_spy:
        result_df = components.connected_components(edges_df, links_per_merge=50)
    assert collect_sorted_rows(result_df.groupBy("component").count()) == [
        ("00000", 2000)
    ]
    assert iteration_spy.call_count <= 14


def test_path_search_iterations_scale_with_tiles_not_edges(spark):
    vertices, edges_df = make_shuffled_path_graph(spark, 600)
    graph = TiledGraph.cut(edges_df, edges_per_tile=100)
    sources_df = spark.createDataFrame([(1, vertices[0])], ["week", "vertex"])
    with mock.patch.object(TiledGraph, "_search", wraps=graph._search) as iteration_spy:
        result_df = graph.nearest_sources(sources_df, "week")
    assert collect_sorted_rows(result_df, "steps", "vertex") == list(
        enumerate(vertices)
    )
    assert iteration_spy.call_count <= 20


def test_neighbourhood_rows_scale_linearly_when_all_nodes_share_a_link(spark):
    def count_neighbourhood_rows(node_count: int) -> int:
        links_df = spark.range(node_count).selectExpr(
            "string(id) AS node", "explode(array(-1, -2 - id % 2, id div 3)) AS link"
        )
        neighbourhoods = find_neighbourhoods(links_df)
        return neighbourhoods.senders.count() + neighbourhoods.hearers.count()

    assert count_neighbourhood_rows(1200) == 4 * count_neighbourhood_rows(300)


@pytest.mark.parametrize("crowds", [[], [range(0, 20), range(15, 24), range(30, 33)]])
def test_smoothing_solves_the_linear_system(spark, crowds):
    rng = Random(7)
    nodes_by_link = [[i, i + 1] for i in range(45)] + [[3, 4], [2, 40], [50], *crowds]
    links = [
        (f"n{node}", link) for link, nodes in enumerate(nodes_by_link) for node in nodes
    ]
    pairs = {
        (f"n{a}", f"n{b}") for nodes in nodes_by_link for a, b in combinations(nodes, 2)
    }
    neighbours = pairs | {pair[::-1] for pair in pairs}
    values = [
        (day, f"n{node}", rng.choice([0.0, 3.5, 40.0, 25_000.0]))
        for day in (1, 2)
        for node in [*rng.sample(range(52), 44), 4, 4, 35]
    ]
    smoothed_df = smooth_over_neighbours(
        spark.createDataFrame(values, ["day", "place", "rate"]),
        spark.createDataFrame(links, ["place", "link"]),
        "day",
        "place",
        "rate",
        tolerance=1e-5,
    )
    actual = collect_sorted_rows(smoothed_df)
    assert [row[:3] for row in actual] == sorted(values)
    for day in (1, 2):
        _, places, rates, counts, smoothed_rates = zip(
            *[row for row in actual if row[0] == day]
        )
        expected_counts, expected = reference_smoothing(
            list(zip(places, rates)), neighbours
        )
        assert list(counts) == list(expected_counts)
        np.testing.assert_allclose(smoothed_rates, expected, rtol=0, atol=1e-5)


def test_smoothed_county_rates(spark, messy_dir):
    pairs = run_query(messy_dir, maps_sql.NEIGHBOURS_SQL).to_pylist()
    neighbours = {(pair["fips"], pair["neighbour"]) for pair in pairs}
    rows_by_date = defaultdict(list)
    for row in maps.smoothed_county_rates(spark, messy_dir).collect():
        rows_by_date[row.date].append(row)
    assert {day.strftime("%A") for day in rows_by_date} == {"Friday"}
    for rows in rows_by_date.values():
        expected_counts, expected = reference_smoothing(
            [(row.fips, row.rate) for row in rows], neighbours
        )
        assert [row.neighbour_count for row in rows] == list(expected_counts)
        np.testing.assert_allclose(
            [row.smoothed_rate for row in rows], expected, atol=5e-5
        )
