"""Tokenize a batch of texts into words, with their Unicode scripts and code point offsets.

Words are dictionary-encoded, so operators do expensive work once per distinct word in a batch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import (
    list_sums,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# The Unicode blocks containing each script's letters, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFB00, 0xFB06)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3005), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1 and follow the order above. These sentinel ids cover all other characters.
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = OTHER_SCRIPT + 1

_ENCODING = "utf-32-le"


def script_number(character: str) -> int:
    """Return the script id of a character."""
    if not character.isalpha():
        return _MARK if unicodedata.category(character).startswith("M") else NO_LETTER
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(first <= ord(character) <= last for first, last in blocks):
            return script_id
    return OTHER_SCRIPT


@dataclass(frozen=True)
class Strings:
    """Strings stored as a flat array of code ``points``, delimited by ``offsets``."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Strings:
        """Pack Python strings."""
        points = np.frombuffer("".join(texts).encode(_ENCODING), np.uint32)
        return cls(points, lengths_to_offsets([len(text) for text in texts]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string."""
        return np.diff(self.offsets)

    def to_list(self) -> list[str]:
        """Unpack into Python strings."""
        joined = self.points.tobytes().decode(_ENCODING)
        offsets = self.offsets.tolist()
        return [joined[start:stop] for start, stop in zip(offsets, offsets[1:])]

    def per_character(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        present = np.zeros(self.points.max(initial=0) + 1, bool)
        present[self.points] = True
        lookup = np.zeros(len(present), dtype)
        lookup[present] = [
            func(chr(point)) for point in np.flatnonzero(present).tolist()
        ]
        return lookup[self.points]

    def distinct_pieces(
        self, boundaries: np.ndarray, mask: np.ndarray | None = None
    ) -> tuple[Strings, np.ndarray]:
        """Dictionary-encode the substrings between ``boundaries``, optionally filtered by ``mask``.

        Returns the distinct substrings and the dictionary index of each selected substring.
        """
        buffers = [
            None,
            pa.py_buffer(boundaries * self.points.itemsize),
            pa.py_buffer(self.points),
        ]
        substrings = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = (
            substrings if mask is None else substrings.filter(mask)
        ).dictionary_encode()
        _, offset_buffer, data_buffer = encoded.dictionary.buffers()
        offsets = (
            np.frombuffer(offset_buffer, np.int64, len(encoded.dictionary) + 1)
            // self.points.itemsize
        )
        points = np.frombuffer(data_buffer or b"", np.uint32, offsets[-1])
        return Strings(points, offsets), encoded.indices.to_numpy()

    def hashes(self, first: int | None = None, last: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each string, or of its ``first`` or ``last`` N characters."""
        lengths = self.lengths.clip(max=first or last)
        starts = self.offsets[1:] - lengths if last else self.offsets[:-1]
        indexed_points = self.points[concat_ranges(starts, lengths)] + (
            concat_ranges(1, lengths) << 32
        )
        return list_sums(splitmix64(indexed_points), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. A word is a run of same-script letters and their combining marks.

    Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``. For each word, ``codes``
    holds its index in the lowercased ``vocabulary``, and ``starts`` and ``ends`` hold its span
    within its own text.
    """

    vocabulary: Strings
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        """Tokenize texts into words."""
        strings = Strings.of(texts)
        scripts = _attach_marks(
            strings.per_character(script_number, np.uint8), strings.offsets
        )
        boundaries = run_offsets(scripts, strings.offsets)
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        distinct_words, codes = strings.distinct_pieces(boundaries, is_word)
        lowercased = distinct_words.per_character(
            lambda char: ord(char.lower()[0]), np.uint32
        )
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        offsets = np.searchsorted(starts, strings.offsets)
        text_starts = np.repeat(strings.offsets[:-1], np.diff(offsets))
        vocabulary = Strings(lowercased, distinct_words.offsets)
        return cls(vocabulary, codes, offsets, starts - text_starts, ends - text_starts)

    @cached_property
    def scripts(self) -> np.ndarray:
        """The script id of each vocabulary entry."""
        return self.vocabulary.per_character(script_number, np.uint8)[
            self.vocabulary.offsets[:-1]
        ]


def _attach_marks(scripts: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Assign each combining mark the script of the preceding character in the same text."""
    if not (scripts == _MARK).any():
        return scripts
    boundaries = run_offsets(scripts, text_offsets)
    run_scripts = scripts[boundaries[:-1]]
    previous = np.where(
        np.isin(boundaries[:-1], text_offsets), NO_LETTER, np.roll(run_scripts, 1)
    )
    return np.repeat(
        np.where(run_scripts == _MARK, previous, run_scripts), np.diff(boundaries)
    )
