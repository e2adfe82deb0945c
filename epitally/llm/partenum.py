"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Two sets that meet a Jaccard threshold have a bounded Hamming distance. The domain is split into
groups of ``PARTS`` partitions, with enough groups that some must contain at most ``FREE_PARTS``
differing elements. Each subset of a group's partitions that omits ``FREE_PARTS`` of them yields a
signature: a hash of the set's elements in that subset. Similar sets therefore always share a
signature.

The number of groups depends on set size, so sizes are bucketed into bands. A pair is matched in
the band of its smaller set, so a set also gets signatures in the band below if it could match there.

With a few extra groups, similar sets share several signatures. A set may then drop all but one of
that number, provided that all sets drop signatures in the same order. This pruning budget
(``spares``) is used first on subsets where the set has no elements, since all such sets would
collide there. The remaining budget lets the join skip signatures of common boilerplate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from epitally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from epitally.llm.shingles import ShingleSets

PARTS = 3
FREE_PARTS = 1

# Narrower bands put more sets into two bands; wider ones give their small sets more signatures.
BAND_RATIO = 1.6

# Extra groups beyond the minimum for correctness: a fraction of it, plus a constant for small sets.
SLACK_FRACTION = 0.15
SLACK_GROUPS = 2

_SUBSETS = list(combinations(range(PARTS), PARTS - FREE_PARTS))


@dataclass(frozen=True)
class Signatures:
    """Parallel arrays of each signature's hash and its set's index, band and pruning budget."""

    values: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    spares: np.ndarray


class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``min_percent`` percent."""

    def __init__(self, min_percent: int) -> None:
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")
        self.percent = min_percent
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                max(
                    int(upper_bounds[-1] * BAND_RATIO),
                    100 * upper_bounds[-1] // min_percent,
                )
                + 1
            )
        self.tops = np.array(upper_bounds)
        min_groups = self._max_differences(
            self.tops, 100 * self.tops // min_percent
        ) / (FREE_PARTS + 1)
        self.groups = (
            np.ceil(min_groups * (1 + SLACK_FRACTION)).astype(np.int64) + SLACK_GROUPS
        )

    def sign(self, sets: ShingleSets) -> Signatures:
        """Compute the signatures of all sets. Empty sets produce none."""
        set_indices, bands, max_distances = self._entries(sets.sizes)
        group_counts = self.groups[bands]
        sizes = sets.sizes[set_indices]
        group_offsets = lengths_to_offsets(group_counts)

        shingles = sets.hashes[concat_ranges(sets.offsets[set_indices], sizes)]
        partition_ids = (shingles >> 33).view(np.int64) * np.repeat(
            group_counts * PARTS, sizes
        ) >> 31
        hash_sums = np.zeros(group_offsets[-1] * PARTS, np.uint64)
        np.add.at(
            hash_sums,
            np.repeat(group_offsets[:-1] * PARTS, sizes) + partition_ids,
            shingles,
        )
        partition_hashes = hash_sums.reshape(-1, PARTS).T
        subset_hashes = np.stack(
            [sum(partition_hashes[list(subset)]) for subset in _SUBSETS], axis=1
        ).ravel()

        signature_offsets = group_offsets * len(_SUBSETS)
        entry_indices = offsets_to_parent_indices(signature_offsets)
        prune_budgets = _min_shared_signatures(group_counts, max_distances) - 1
        empty_indices = np.flatnonzero(subset_hashes == 0)
        n_empty = np.diff(np.searchsorted(empty_indices, signature_offsets))
        keep_mask = np.ones(len(subset_hashes), bool)
        keep_mask[
            empty_indices[
                concat_ranges(0, n_empty) < prune_budgets[entry_indices[empty_indices]]
            ]
        ] = False
        subset_salts = splitmix64(
            concat_ranges(bands << 40, np.diff(signature_offsets))
        )
        entry_indices = entry_indices[keep_mask]
        remaining_budgets = (prune_budgets - n_empty).clip(min=0)
        values = splitmix64((subset_hashes + subset_salts)[keep_mask])
        return Signatures(
            values,
            set_indices[entry_indices],
            bands[entry_indices],
            remaining_budgets[entry_indices],
        )

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band and maximum Hamming distance for each band assignment."""
        nonempty = np.flatnonzero(sizes)
        bands = np.searchsorted(self.tops, sizes[nonempty])
        in_lower_band = self.percent * sizes[nonempty] <= 100 * self.tops[bands - 1]
        set_indices = np.concatenate([nonempty, nonempty[in_lower_band]])
        max_match_sizes = np.concatenate(
            [100 * sizes[nonempty] // self.percent, self.tops[bands[in_lower_band] - 1]]
        )
        bands = np.concatenate([bands, bands[in_lower_band] - 1])
        return (
            set_indices,
            bands,
            self._max_differences(sizes[set_indices], max_match_sizes),
        )

    def _max_differences(
        self, sizes: np.ndarray, match_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 - self.percent) * (sizes + match_sizes) // (100 + self.percent)


def _min_shared_signatures(
    group_counts: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Count the shared signatures in the worst case: differences spread evenly across groups."""
    shared_counts = np.array(
        [
            math.comb(PARTS - n_diffs, PARTS - FREE_PARTS)
            for n_diffs in range(FREE_PARTS + 2)
        ]
    )
    per_group, remainder = np.divmod(distances, group_counts)
    return (
        remainder * shared_counts[per_group + 1]
        + (group_counts - remainder) * shared_counts[per_group]
    )
