"""Compare the vectors in each leaf in bounded-size tiles, without emitting a row per pair.

Each tile outputs two values per vector: its link count and the minimum id it is connected to in
that tile. Two vectors may share several leaves, so their link is counted only in the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epitally.llm.projection_trees import as_matrix
from epitally.operators.components import label_components

# A leaf is partitioned into ``blocks``. The first ``loose`` blocks hold the vectors outside its
# ``core`` (its largest clique). Each pair of blocks forms a tile, unless both are in the core.
_BLOCK = """
    CASE WHEN clique = leaf.core THEN leaf.loose + pmod(xxhash64(serial), leaf.blocks - leaf.loose)
         ELSE pmod(xxhash64(serial), leaf.loose) END"""
_PARTNERS = "if(block < leaf.loose, leaf.blocks, leaf.loose)"


def compare_leaves(seated: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``links`` count and minimum connected id (``other``) per ``serial`` and tile.

    ``seated`` has one row per distinct vector: ``serial``, ``id``, ``copies``, ``vector``,
    ``clique`` and its ``leaves`` in ascending order. Pairs within a clique are excluded.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    vector_columns = ("serial", "id", "copies", "clique", "vector")
    assignments = seated.selectExpr(
        *vector_columns, "leaves.node AS nodes", "posexplode(leaves) AS (turn, leaf)"
    )
    blocked = assignments.selectExpr("*", f"{_BLOCK} AS block").filter(
        f"{_PARTNERS} > 0"
    )
    tiled = blocked.selectExpr(
        "*", f"explode(sequence(0, {_PARTNERS} - 1)) AS partner"
    ).selectExpr(
        "leaf.node",
        "least(block, partner) AS first",
        "greatest(block, partner) AS second",
        "block",
        "slice(nodes, 1, turn) AS earlier",
        *vector_columns,
    )
    schema = "serial long, links long, id long, other long"
    return tiled.groupBy("node", "first", "second").applyInArrow(compare, schema)


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    first_block = tile["first"][0].as_py()
    second_block = tile["second"][0].as_py()
    rows = np.flatnonzero(block == first_block)
    columns = np.flatnonzero(block == second_block)
    matrix, norms = as_matrix(tile["vector"])
    is_similar = (
        matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        >= min_cosine
    )
    match_rows, match_columns = np.nonzero(
        np.triu(is_similar, 1) if first_block == second_block else is_similar
    )
    left = rows[match_rows]
    right = columns[match_columns]
    if len(left):
        cliques = tile["clique"].fill_null(-1).to_numpy()
        already_counted = (cliques[left] == cliques[right]) & (cliques[left] >= 0)
        already_counted |= _share_earlier_leaf(
            tile["earlier"].combine_chunks(), left, right
        )
        left = left[~already_counted]
        right = right[~already_counted]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        link_counts,
        np.concatenate([left, right]),
        copies[np.concatenate([right, left])],
    )
    component_ids = ids[label_components(left, right, len(ids))]
    result = pa.table(
        {
            "serial": tile["serial"],
            "links": link_counts,
            "id": ids,
            "other": component_ids,
        }
    )
    return result.filter(link_counts > 0)


def _share_earlier_leaf(
    earlier_leaves: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each pair of rows shares an earlier leaf. Row sets are stored as bitsets."""
    row_indices = pc.list_parent_indices(earlier_leaves).to_numpy()
    leaves, leaf_indices = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    bitset_words = len(earlier_leaves) // 64 + 1
    members = np.zeros((len(leaves), bitset_words), np.int64)
    np.bitwise_or.at(members, (leaf_indices, row_indices // 64), 1 << row_indices % 64)
    cooccurrence = np.zeros((len(earlier_leaves), bitset_words), np.int64)
    np.bitwise_or.at(cooccurrence, row_indices, members[leaf_indices])
    return cooccurrence[left, right // 64] >> right % 64 & 1 == 1
