"""Tiled counting of adjacent pairs in streams of frequency-ranked ids.

A *stream* holds the ids of consecutive words or phrases, with ``GAP`` marking boundaries that no
phrase may cross. The matrix of id pairs is partitioned into tiles. Because ids are ranked by
frequency, pairs concentrate in the tiles near the origin. These dense tiles are counted by direct
addressing with ``np.bincount``. The sparse remainder is counted by sorting coordinates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import find_sorted

GAP = -1
TILE_SIDE = 256

# A tile is dense if it has at least one pair per this many cells, which bounds counter memory.
CELLS_PER_PAIR = 16

# Number of tiles per axis that can be dense. Tiles beyond it share an overflow row or column.
_GRID_SIDE = 255

_TILE_CELLS = TILE_SIDE * TILE_SIDE


class PairCounts(NamedTuple):
    """Distinct id pairs in ascending order, with their occurrence counts."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray


def compact_stream(stream: np.ndarray) -> np.ndarray:
    """Drop isolated ids and collapse consecutive gaps, preserving all adjacent pairs."""
    pair_mask = _is_pair(stream)
    keep_mask = np.zeros(len(stream), bool)
    keep_mask[:-1] = pair_mask
    keep_mask[1:] |= pair_mask
    keep_mask[2:] |= pair_mask[:-1]
    return stream[keep_mask]


def count_pairs(stream: np.ndarray) -> PairCounts:
    """Count the adjacent pairs of a stream."""
    ids, ranks = _local_ranks(stream)
    pair_mask = _is_pair(stream)
    left = ranks[:-1][pair_mask]
    right = ranks[1:][pair_mask]
    tiles = _assign_tiles(left, right)
    dense_tile_ids = dense_tiles(tiles)
    tile_slots = np.full((_GRID_SIDE + 1) ** 2, -1)
    tile_slots[dense_tile_ids] = np.arange(len(dense_tile_ids))
    pair_slots = tile_slots[tiles]
    is_dense = pair_slots >= 0

    cells = left[is_dense] % TILE_SIDE * TILE_SIDE + right[is_dense] % TILE_SIDE
    dense_counts = np.bincount(pair_slots[is_dense] * _TILE_CELLS + cells)
    nonzero_cells = np.flatnonzero(dense_counts)
    tile_row, tile_column = np.divmod(
        dense_tile_ids[nonzero_cells // _TILE_CELLS], _GRID_SIDE + 1
    )
    row, column = np.divmod(nonzero_cells % _TILE_CELLS, TILE_SIDE)
    dense_keys = (
        (tile_row * TILE_SIDE + row) * len(ids) + tile_column * TILE_SIDE + column
    )

    sparse_keys, sparse_counts = np.unique(
        left[~is_dense] * len(ids) + right[~is_dense], return_counts=True
    )
    keys = np.concatenate([dense_keys, sparse_keys])
    order = np.argsort(keys, kind="stable")
    left, right = np.divmod(keys[order], max(len(ids), 1))
    return PairCounts(
        ids[left],
        ids[right],
        np.concatenate([dense_counts[nonzero_cells], sparse_counts])[order],
    )


def dense_tiles(tiles: np.ndarray) -> np.ndarray:
    """Return the tiles dense enough for per-cell counters, given each pair's tile id."""
    side = _GRID_SIDE + 1
    pair_counts = np.bincount(tiles, minlength=side * side).reshape(side, side)
    pair_counts[_GRID_SIDE, :] = pair_counts[:, _GRID_SIDE] = 0
    return np.flatnonzero(pair_counts * CELLS_PER_PAIR >= _TILE_CELLS)


def replace_pairs(
    stream: np.ndarray, left: np.ndarray, right: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Map adjacent pairs to ``pair_ids``, or to gaps if unlisted. Listed pairs must all occur."""
    ids, ranks = _local_ranks(stream)
    lookup_keys = np.searchsorted(ids, left) * len(ids) + np.searchsorted(ids, right)
    order = np.argsort(lookup_keys)
    pair_mask = _is_pair(stream)
    match_indices = find_sorted(
        lookup_keys[order], ranks[:-1][pair_mask] * len(ids) + ranks[1:][pair_mask]
    )
    pair_stream = np.full(len(pair_mask), GAP)
    pair_stream[pair_mask] = np.append(pair_ids[order], GAP)[match_indices]
    return compact_stream(pair_stream)


def _is_pair(stream: np.ndarray) -> np.ndarray:
    return (stream[:-1] != GAP) & (stream[1:] != GAP)


def _assign_tiles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    row, column = (
        np.minimum(ranks // TILE_SIDE, _GRID_SIDE) for ranks in (left, right)
    )
    return row * (_GRID_SIDE + 1) + column


def _local_ranks(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stream's sorted distinct ids and each element's index into them.

    Local ranks preserve frequency order, and two fit in one integer regardless of corpus size.
    """
    encoded = pa.array(stream).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    ids = np.sort(dictionary[dictionary != GAP])
    return ids, np.searchsorted(ids, dictionary)[encoded.indices.to_numpy()]
