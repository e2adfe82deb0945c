"""A minimal perfect hash function over SHA-256 digests, using about three bits per digest.

Digests are hashed into a bit array. Those that do not collide set their bit; the rest are rehashed
into a smaller array at the next level. A digest's slot is its rank: the number of set bits before
its own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import splitmix64, lengths_to_offsets


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as each level's width and the packed ``bits`` of all levels."""

    widths: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """Build a hash mapping distinct digests (rows of 64-bit words) to slots 0 to n - 1."""
        widths, levels = [], []
        while len(digests):
            width = 8 * (len(digests) // 8 + 1)
            positions = _hash_positions(digests, len(levels), width)
            is_unique = np.bincount(positions, minlength=width) == 1
            if not is_unique.any() and len(np.unique(digests, axis=0)) < len(digests):
                raise ValueError("the digests are not distinct")
            widths.append(width)
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            digests = digests[~is_unique[positions]]
        return cls(widths, b"".join(levels))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up each digest's slot. A non-member gets either -1 or the slot of a member."""
        packed = np.frombuffer(self.bits, np.uint8)
        rank_offsets = lengths_to_offsets(np.bitwise_count(packed))
        slots = np.full(len(digests), -1)
        unresolved = np.arange(len(digests))
        for level, (width, start) in enumerate(
            zip(self.widths, lengths_to_offsets(self.widths))
        ):
            byte, bit = np.divmod(
                start + _hash_positions(digests[unresolved], level, width), 8
            )
            is_set = (packed[byte] >> bit) & 1 == 1
            ranks = rank_offsets[byte] + np.bitwise_count(
                packed[byte] & ((1 << bit) - 1)
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _hash_positions(digests: np.ndarray, level: int, width: int) -> np.ndarray:
    """Hash each digest to a position in the given level, using all of the digest's bits."""
    hashes = np.full(len(digests), level + 1, np.uint64)
    for word in digests.T:
        hashes = splitmix64(hashes + word)
    return (hashes % width).astype(np.int64)
