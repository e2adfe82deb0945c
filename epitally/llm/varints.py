"""Varint (LEB128) encoding of lists of non-negative integers, at seven bits per byte.

Ranks and counts are mostly small, so this takes a quarter of the space of ``array<long>``. Encoding
is vectorized over the whole column, regardless of how short its lists are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import lengths_to_offsets

_CONTINUATION_BIT = 128


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each list delimited by ``offsets`` as a binary value; the default is a single list."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        active = np.flatnonzero(has_more)
        values = values[active] >> 7
        positions = positions[active] + 1
    byte_offsets = starts[[0, -1] if offsets is None else offsets].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat integer array and its list offsets."""
    encoded_lists = packed.to_pylist()
    data = np.frombuffer(b"".join(encoded_lists), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[ends].astype(np.int64)
    pending = np.arange(len(ends))
    positions = ends - 1
    while len(active := np.flatnonzero(data[positions] >= _CONTINUATION_BIT)):
        pending = pending[active]
        positions = positions[active]
        values[pending] = values[pending] << 7 | data[positions] - _CONTINUATION_BIT
        positions -= 1
    return values, np.searchsorted(
        ends, lengths_to_offsets(list(map(len, encoded_lists)))
    )
