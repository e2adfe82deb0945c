"""Random-projection spill trees whose splits are derived from their node ids.

Each node splits its vectors by a random hyperplane through the origin, and vectors close to the
hyperplane go to both children. A node's id is a hash of its path and seeds its hyperplane, so there
is no model to fit or broadcast, and any task can route any vector further down any tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.arrays import splitmix64

# Approximate number of vector components per batch during tree traversal.
_COMPONENTS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Forest:
    """Parameters of a forest that finds pairs with a cosine similarity of at least ``min_cosine``.

    ``recall`` is the target probability that a pair exactly at the threshold shares a leaf; more
    similar pairs have higher recall. ``spill`` is the margin around a hyperplane within which a
    vector goes to both children, as a fraction of the distance between such a pair. Nodes with more
    than ``leaf_size`` vectors are split.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    spill: float = 0.25
    leaf_size: int = 512
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        if not (0 <= self.spill <= 0.5 and self.leaf_size >= 2):
            raise ValueError(
                "spill must lie from 0 to 0.5, and a leaf must hold two vectors"
            )

    @property
    def margin(self) -> float:
        """The largest absolute projection that spills. Unit vector projections have variance 1."""
        return self.spill * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def shrinkage(self) -> float:
        """The average ratio of a node's vector count to that of each child."""
        return 1 / NormalDist().cdf(self.margin)

    def levels_for(self, num_vectors: int) -> int:
        """Return the depth at which evenly distributed vectors fill about half of each leaf."""
        return math.ceil(
            math.log(max(2 * num_vectors / self.leaf_size, 1), self.shrinkage)
        )

    def trees_for(self, depth: int) -> int:
        """Return the number of trees of this depth needed to reach the target ``recall``."""
        normal, band_width = NormalDist(), 2 * self.spill
        p_no_spill = (
            normal.pdf(band_width) - band_width * normal.cdf(-band_width)
        ) / normal.pdf(0)
        p_separated = math.acos(self.min_cosine) / math.pi * p_no_spill
        p_miss = 1 - (1 - p_separated) ** depth
        return math.ceil(math.log(1 - self.recall) / math.log(p_miss)) if p_miss else 1

    def descend(
        self, vectors: pa.Array, nodes: np.ndarray, levels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route each vector ``levels`` down from its node. Yield row indices and end node ids."""
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims).tolist():
            same_dim_rows = np.flatnonzero(dims == dim)
            batch_size = max(_COMPONENTS_PER_BATCH // dim, 1)
            for rows in np.split(
                same_dim_rows, range(batch_size, len(same_dim_rows), batch_size)
            ):
                matrix, norms = as_matrix(vectors.take(rows))
                unit_vectors = (matrix / norms[:, None]).astype(np.float32)
                for indices, end_nodes in self._descend_units(
                    unit_vectors, nodes[rows], levels[rows]
                ):
                    yield rows[indices], end_nodes

    def _descend_units(
        self, unit_vectors: np.ndarray, nodes: np.ndarray, levels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(len(unit_vectors))
        for level in range(levels.max() + 1):
            is_done = levels[rows] == level
            if is_done.any():
                yield rows[is_done], nodes[is_done]
            rows, nodes = rows[~is_done], nodes[~is_done]
            unique_nodes, inverse = np.unique(nodes, return_inverse=True)
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                _normals(unique_nodes, unit_vectors.shape[1])[inverse],
            )
            below = projections <= self.margin
            above = projections > -self.margin
            rows = np.concatenate([rows[below], rows[above]])
            nodes = splitmix64(
                np.concatenate([nodes[below] ^ 1, nodes[above] ^ 2])
            ).view(np.int64)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a float64 matrix and return it with its row norms.

    Each row is scaled by a power of two, which prevents overflow and underflow when squaring and
    does not affect cosine similarity.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)


def _normals(nodes: np.ndarray, dim: int) -> np.ndarray:
    """Generate each node's hyperplane normal, with N(0, 1) components via Box-Muller."""
    bits = splitmix64(splitmix64(nodes)[:, None] + np.arange(dim, dtype=np.uint64))
    radius, angle = (
        (half.astype(np.float32) + 1) / 2**32 for half in np.divmod(bits, 2**32)
    )
    return np.sqrt(-2 * np.log(radius)) * np.cos(2 * math.pi * angle)
