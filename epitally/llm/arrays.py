"""NumPy helpers for ragged arrays: many short lists stored as a flat array plus offsets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    non_empty = np.diff(offsets) > 0
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return the offsets of runs of equal values, also splitting at ``offsets`` if given."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    if not len(sorted_keys):
        return np.zeros(values.shape, np.int64)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(
        sorted_keys.take(indices, mode="clip") == values, indices, len(sorted_keys)
    )
