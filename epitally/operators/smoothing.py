"""Spatial smoothing: average each value with the mean of its neighbours' smoothed values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, struct

from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.storage.folders import checkpoint

# An accelerated iteration reduces the error by this factor; a plain Jacobi iteration halves it.
_CONVERGENCE_FACTOR = 2 + math.sqrt(3)
_ITERATIONS_PER_CHECKPOINT = 7
_MAX_CHECKPOINTS = 12
_SUM_COLUMNS = ("members", "own", "current", "previous")


@dataclass(frozen=True)
class Neighbourhoods:
    """Message-passing adjacency tables that avoid listing every node pair of a high-degree link.

    A *clique* (flagged ``is_crowd``) is the nodes of one such link, excluding those on certain
    higher-degree links. It is aggregated once and then acts as a single ``sender``. ``senders``
    maps nodes to themselves and to their cliques, and is None if there are no cliques. ``hearers``
    maps each sender to its receiving nodes, with a ``sign`` that weights the message. A node's
    message to itself has sign 0, or -1 to subtract its own contribution from a clique.
    """

    senders: DataFrame | None
    hearers: DataFrame


def smooth_over_neighbours(
    df: DataFrame,
    links: DataFrame,
    group_col: str,
    node_col: str,
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """Solve ``smoothed = value / 2 + mean(neighbours' smoothed) / 2`` per ``group_col`` value.

    ``links`` holds distinct pairs of ``node_col`` and ``link``; different nodes that share a link
    are neighbours. Adds ``neighbour_count`` and ``smoothed``, which equals ``value_col`` for a row
    without neighbours and is otherwise within ``tolerance`` of the exact solution.

    Uses Jacobi iteration with Chebyshev acceleration (Golub and Varga, 1961). One more plain
    Jacobi step would at least halve the error, so the size of that step bounds the remaining error.
    """
    df = checkpoint(df)
    neighbourhoods = find_neighbourhoods(links.withColumnRenamed(node_col, "node"))
    state = df.groupBy(group_col, col(node_col).alias("node")).agg(
        count("*").alias("members"),
        *[F.sum(value_col).alias(name) for name in _SUM_COLUMNS[1:]],
    )
    weights = _chebyshev_weights()
    num_iterations = _ITERATIONS_PER_CHECKPOINT
    for _ in range(_MAX_CHECKPOINTS):
        for weight in islice(weights, num_iterations):
            state = _run_iteration(state, neighbourhoods, group_col, weight)
        state = checkpoint(state)
        error = state.agg(F.max("error")).first()[0] or 0.0
        if error <= tolerance:
            break
        remaining_iterations = math.ceil(
            math.log(error / tolerance, _CONVERGENCE_FACTOR)
        )
        num_iterations = min(remaining_iterations + 1, _ITERATIONS_PER_CHECKPOINT)
    else:
        raise ArithmeticError(f"smoothing did not settle: an error of {error} is left")
    converged = state.selectExpr(
        group_col, f"node AS {node_col}", "heard", "around"
    ).hint("merge")
    # The exact solution lies within the input range, so clamp any overshoot to that range.
    bounds = df.groupBy(group_col).agg(
        F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    )
    smoothed_sql = f"coalesce(({value_col} + around) / 2, {value_col})"
    return (
        df.join(converged, [group_col, node_col], "left")
        .join(bounds, group_col, "left")
        .selectExpr(
            *df.columns,
            "int(coalesce(heard, 0)) AS neighbour_count",
            f"greatest(lowest, least(highest, {smoothed_sql})) AS smoothed",
        )
    )


def _chebyshev_weights() -> Iterator[float]:
    """Yield the relaxation weights for an iteration matrix with eigenvalues in [-1/2, 1/2]."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - weight / 16)
        yield weight


def _run_iteration(
    state: DataFrame, neighbourhoods: Neighbourhoods, group_col: str, weight: float
) -> DataFrame:
    """Run one round of message passing. ``state`` holds sums per group and node."""
    if neighbourhoods.senders is None:
        messages = state.withColumnRenamed("node", "sender")
    else:
        sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
        messages = (
            state.join(neighbourhoods.senders, "node")
            .groupBy(group_col, "sender", "is_crowd")
            .agg(*sum_exprs)
        )
    join_keys = [
        column for column in ("sender", "is_crowd") if column in messages.columns
    ]
    aggregated = (
        messages.join(neighbourhoods.hearers, join_keys)
        .groupBy(group_col, "node")
        .agg(
            *[
                expr(f"max({name}) FILTER (WHERE sign < 1) AS {name}")
                for name in _SUM_COLUMNS
            ],
            expr("sum(sign * members) AS heard"),
            expr("try_divide(sum(sign * current), sum(sign * members)) AS around"),
        )
    )
    jacobi_sql = "coalesce((own + members * around) / 2, own)"
    return aggregated.filter("members IS NOT NULL").selectExpr(
        group_col,
        "node",
        "members",
        "own",
        f"previous + {weight!r}d * ({jacobi_sql} - previous) AS current",
        "current AS previous",
        "heard",
        "around",
        # Exclude floating-point rounding noise from the error.
        f"(abs({jacobi_sql} - current) - 1e-12d * abs(current)) / members AS error",
    )


def find_neighbourhoods(links: DataFrame) -> Neighbourhoods:
    """Build adjacency tables from distinct (``node``, ``link``) rows. A normal link has 2 nodes."""
    link_stats = checkpoint(
        links.groupBy("link")
        .agg(
            count("*").alias("nodes"),
            F.min("node").alias("low"),
            F.max("node").alias("high"),
        )
        .filter("nodes > 1")
    )
    edges = link_stats.filter("nodes = 2").selectExpr(
        "stack(4, low, high, 1, high, low, 1, low, low, 0, high, high, 0) AS (sender, node, sign)"
    )
    clique_links = link_stats.filter("nodes > 2")
    if clique_links.isEmpty():
        return Neighbourhoods(None, broadcast_if_small(edges.distinct()))
    return _build_clique_neighbourhoods(edges, links, clique_links)


def _build_clique_neighbourhoods(
    edges: DataFrame, links: DataFrame, clique_links: DataFrame
) -> Neighbourhoods:
    """Build adjacency tables when some links are shared by more than two nodes.

    A node receives from every node on its highest-degree link, then from each further link minus
    the nodes on earlier ones. This avoids double counting, and larger links produce fewer cliques.
    """
    memberships = links.join(
        broadcast_if_small(clique_links.select("link", "nodes")), "link"
    )
    largest_first = sort_array(collect_list(struct("nodes", "link")), asc=False)["link"]
    members = checkpoint(memberships.groupBy("node").agg(largest_first.alias("links")))
    ranked_links = members.selectExpr("*", "posexplode(links) AS (index, link)")
    clique_receivers = ranked_links.selectExpr(
        "node",
        "link",
        "slice(links, 1, index) AS without",
        "sha2(to_json(slice(links, 1, index + 1)), 256) AS sender",
    )
    cliques = broadcast_if_small(clique_receivers.drop("node").distinct())
    clique_senders = ranked_links.join(cliques, "link").filter(
        "NOT arrays_overlap(links, without)"
    )
    non_clique_edges = (
        edges.join(members.selectExpr("node", "links AS node_links"), "node", "left")
        .join(
            members.selectExpr("node AS sender", "links AS sender_links"),
            "sender",
            "left",
        )
        .filter("arrays_overlap(node_links, sender_links) IS NOT TRUE")
    )
    receivers = union_by_name(
        [
            non_clique_edges.selectExpr(
                "sender", "false AS is_crowd", "node", "sign"
            ).distinct(),
            members.selectExpr(
                "node AS sender", "false AS is_crowd", "node", "-1 AS sign"
            ),
            clique_receivers.selectExpr(
                "sender", "true AS is_crowd", "node", "1 AS sign"
            ),
        ]
    )
    senders = union_by_name(
        [
            links.selectExpr("node", "node AS sender", "false AS is_crowd").distinct(),
            clique_senders.selectExpr("node", "sender", "true AS is_crowd"),
        ]
    )
    return Neighbourhoods(broadcast_if_small(senders), broadcast_if_small(receivers))
