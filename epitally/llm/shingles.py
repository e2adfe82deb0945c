"""Word shingle sets for a batch of texts, stored as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from epitally.llm.arrays import (
    find_sorted,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets as a flat array of ``hashes``, sorted per set and delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles; a shorter text yields one shingle.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text without words
        yields an empty set.
        """
        word_hashes, word_counts = _hash_words(texts)
        starts = lengths_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        window_hashes = padded.copy()
        for step in range(1, width):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes[:-step] += padded[step:]
        n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = splitmix64(window_hashes[concat_ranges(starts[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        run_starts = run_offsets(hashes, offsets)
        return cls(hashes[run_starts[:-1]], np.searchsorted(run_starts, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def digests(self) -> np.ndarray:
        """Return each set's 128-bit digest as two 64-bit integers."""
        digest_bytes = b"".join(xxhash.xxh3_128_digest(shingles) for shingles in self)
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces empty words, which must be dropped.
    codes = encoded.indices.to_numpy()
    non_empty = np.flatnonzero(pc.binary_length(encoded.dictionary).to_numpy()[codes])
    return hashes[codes[non_empty]], np.diff(
        np.searchsorted(non_empty, word_lists.offsets.to_numpy())
    )


class SetBlock:
    """A bounded number of sets stored as a bit matrix, for vectorised comparison with a probe set."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.shingles, codes, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Frequent shingles get adjacent bits, so a near-duplicate touches few rows.
        self.bits = np.empty(len(doc_freqs), np.uint64)
        self.bits[np.argsort(-doc_freqs)] = np.arange(len(doc_freqs))
        self.matrix = np.zeros((len(doc_freqs) // 64 + 1, len(sets)), np.uint64)
        bits = self.bits[codes]
        set_indices = np.repeat(np.arange(len(sets)), self.sizes)
        np.add.at(self.matrix, (bits >> 6, set_indices), 1 << (bits & 63))

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with ``shingles``, which must be distinct."""
        positions = np.searchsorted(self.shingles, shingles)
        bits = self.bits[
            positions[self.shingles.take(positions, mode="clip") == shingles]
        ]
        probe_mask = np.zeros(len(self.matrix), np.uint64)
        np.add.at(probe_mask, bits >> 6, 1 << (bits & 63))
        rows = np.flatnonzero(probe_mask)
        return np.bitwise_count(self.matrix[rows] & probe_mask[rows, None]).sum(
            axis=0, dtype=np.int64
        )


class ShingleDictionary:
    """A dictionary encoding built from a sample of shingle sets, used to compress similar sets.

    Shingles that occur in the same sets get consecutive IDs, so a template or boilerplate passage
    encodes as one range. The IDs do not depend on the order of the sample.
    """

    def __init__(self, sample: list[np.ndarray]) -> None:
        all_shingles = np.concatenate([np.zeros(0, np.uint64), *sample])
        self._shingles, codes = np.unique(all_shingles, return_inverse=True)
        set_hashes = splitmix64(
            np.array([shingles.sum() for shingles in sample], np.uint64)
        )
        membership_hashes = np.zeros(len(self._shingles), np.uint64)
        np.add.at(
            membership_hashes,
            codes,
            np.repeat(set_hashes, [len(shingles) for shingles in sample]),
        )
        self._numbers = np.argsort(np.argsort(membership_hashes, kind="stable"))

    def abridge(self, shingles: np.ndarray) -> bytes:
        """Encode a set as a boundary count, its ID range boundaries, then out-of-dictionary hashes."""
        positions = find_sorted(self._shingles, shingles)
        is_known = positions < len(self._shingles)
        ids = self._numbers[positions[is_known]]
        boundaries = np.setxor1d(ids, ids + 1, assume_unique=True)
        return (
            np.int32([len(boundaries), *boundaries]).tobytes()
            + shingles[~is_known].tobytes()
        )

    @staticmethod
    def expand(encoded: bytes) -> np.ndarray:
        """Decode a set to IDs and hashes, preserving overlaps with sets from the same dictionary."""
        values = np.frombuffer(encoded, np.int32)
        boundaries, unknown_hashes = np.split(values[1:], values[:1])
        ids = concat_ranges(boundaries[::2], boundaries[1::2] - boundaries[::2])
        return np.concatenate([ids.view(np.uint64), unknown_hashes.view(np.uint64)])
