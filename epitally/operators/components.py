"""Connected components, in a number of iterations logarithmic in the longest path.

Every link points from a vertex to a smaller one, its *parent*. In each iteration, every task first
contracts its local components. Each link is then repointed to the minimum parents of its endpoints
(pointer jumping), which halves the depth of every tree. The number of links never grows, and the
vertex ordering does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.storage.folders import checkpoint, materialize_to_parquet

LINKS_PER_MERGE = 500_000


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Label each endpoint of the ``(vertex, other)`` edges with its component's minimum vertex.

    Returns ``scope``, ``vertex`` and ``component`` for every vertex except those minimum ones. The
    ``scope`` columns separate independent graphs. Edges containing a null are ignored.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _contract_to_stars(chunk, scope)
            for chunk in _chunks(batches, links_per_merge)
        )

    links = _downward(
        edges.select(*scope, "vertex", "other").dropna(), scope, "vertex", "other"
    )
    while True:
        links = materialize_to_parquet(links, "links")
        # Larger partitions let each task contract more of the graph locally.
        coalesced = links.coalesce(links.count() // links_per_merge + 1)
        links = checkpoint(coalesced.mapInPandas(contract_partition, links.schema))
        # Checkpoint the aggregate so the joins use a plain shuffle, which Spark splits if skewed.
        min_parents = checkpoint(
            links.groupBy(*scope, "vertex").agg(F.min("parent"))
        ).hint("merge")
        with_parents = checkpoint(
            links.join(
                min_parents.toDF(*scope, "vertex", "least"), [*scope, "vertex"]
            ).join(
                min_parents.toDF(*scope, "parent", "above"), [*scope, "parent"], "left"
            )
        )
        if with_parents.where("parent != least OR above IS NOT NULL").isEmpty():
            return links.withColumnRenamed("parent", "component")
        endpoints = ("if(parent = least, vertex, least)", "coalesce(above, parent)")
        links = _downward(with_parents, scope, *endpoints).distinct()


def _downward(rows: DataFrame, scope: Sequence[str], one: str, other: str) -> DataFrame:
    """Link the larger of two endpoint expressions to the smaller, dropping self-loops."""
    endpoints = (
        f"greatest({one}, {other}) AS vertex",
        f"least({one}, {other}) AS parent",
    )
    return rows.selectExpr(*scope, *endpoints).where("vertex != parent")


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Rebatch the input into chunks of ``size`` rows; the last chunk may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pd.concat([buffer, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None and len(buffer):
        yield buffer


def _contract_to_stars(links: pd.DataFrame, scope: Sequence[str]) -> pd.DataFrame:
    """Link each vertex directly to the minimum vertex in its component, preserving connectivity."""
    key_cols = [*scope, "vertex"]
    endpoints = pd.concat(
        [links[key_cols], links[[*scope, "parent"]].set_axis(key_cols, axis=1)]
    )
    vertex_ids = endpoints.groupby(key_cols, sort=True).ngroup().to_numpy()
    vertices = endpoints.iloc[np.unique(vertex_ids, return_index=True)[1]]
    roots = label_components(*np.split(vertex_ids, 2), len(vertices))
    stars = vertices.assign(parent=vertices["vertex"].to_numpy()[roots])
    return stars[roots != np.arange(len(roots))]


def label_components(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum id in each vertex's component, for ``count`` vertices numbered from 0."""
    roots = np.arange(count)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
