"""Byte-level BPE encoding and decoding, vectorized by splitting at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Text is split
between all such pairs. The resulting fragments are short and independent, so merges are applied to
all fragments of a batch at once, and the token ids are then reassembled in order.

The vocabulary is read from a ``tokenizers`` JSON file. That library runs the normalizer and
pre-tokenizer so that they use the same Unicode tables; this module applies the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epitally.llm.arrays import find_sorted, lengths_to_offsets, run_offsets
from epitally.llm.batches import map_values, sanitize_text
from epitally.llm.words import Strings

# Approximate size limit of each task's word-to-ids cache. The cache is cleared once it is exceeded.
REMEMBERED_BYTES = 24 << 20

# Letters up to Latin Extended-B, except U+0130, which lowercases to a letter and a combining mark.
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x250)))).replace("İ", "")


class MergeTable:
    """Merge rules for a BPE model that represents each byte as one character."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = ByteLevel.alphabet()
        code_points = [ord(symbol) for symbol in alphabet]
        self.inner_ids, self.final_ids = np.zeros((2, max(code_points) + 1), np.int64)
        self.inner_ids[code_points] = [vocabulary[symbol] for symbol in alphabet]
        self.final_ids[code_points] = [
            vocabulary[symbol + suffix] for symbol in alphabet
        ]

        self.adjacent = np.zeros((max(code_points) + 1,) * 2, bool)
        stripped_tokens = (token.removesuffix(suffix) for token in vocabulary)
        for left, right in {
            pair for token in stripped_tokens for pair in zip(token, token[1:])
        }:
            self.adjacent[ord(left), ord(right)] = True

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        id_triples = [
            [vocabulary[token] for token in (*pair, "".join(pair))] for pair in merges
        ]
        left_ids, right_ids, self.merged_ids = (
            np.array(id_triples, np.int64).reshape(-1, 3).T
        )
        if len(np.unique(self.merged_ids)) < len(merges):
            raise ValueError(
                "a token of this vocabulary is made by more than one merge"
            )
        self.no_merge = len(merges)
        self.pairs, ranks = np.unique(left_ids << 32 | right_ids, return_index=True)
        self.ranks = np.append(ranks, self.no_merge)

    def fragment_offsets(self, pieces: Strings) -> np.ndarray:
        """Return guaranteed token boundaries: between pieces and between unmergeable bytes."""
        is_boundary = np.ones(len(pieces.points) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[pieces.points[:-1], pieces.points[1:]]
        is_boundary[pieces.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, pieces: Strings) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all pieces as a flat array, with the offsets of each piece."""
        ids = self.inner_ids[pieces.points]
        last_pos = pieces.offsets[1:] - 1
        ids[last_pos] = self.final_ids[pieces.points[last_pos]]
        bounds = self.fragment_offsets(pieces)

        # Store each token at its first byte's position. Fully merged fragments become inactive.
        pos = np.arange(len(ids))
        fragment = np.repeat(bounds[:-1], np.diff(bounds))
        rank = np.empty(len(ids), np.int64)
        stale = pos
        while len(pos):
            right = (stale + 1).clip(max=len(pos) - 1)
            pair_rank = self.ranks[
                find_sorted(self.pairs, ids[pos[stale]] << 32 | ids[pos[right]])
            ]
            same_fragment = (right > stale) & (fragment[right] == fragment[stale])
            rank[stale] = np.where(same_fragment, pair_rank, self.no_merge)

            runs = run_offsets(fragment)
            min_rank = np.repeat(np.minimum.reduceat(rank, runs[:-1]), np.diff(runs))
            is_active = min_rank < self.no_merge
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (rank == min_rank))
            )
            ids[pos[merge_indices]] = self.merged_ids[rank[merge_indices]]
            ids[pos[merge_indices + 1]] = -1
            is_active[merge_indices + 1] = False
            changed = np.zeros(len(pos), bool)
            changed[merge_indices] = changed[merge_indices - 1] = True
            remaining = np.flatnonzero(is_active)
            pos = pos[remaining]
            fragment = fragment[remaining]
            rank = rank[remaining]
            stale = np.flatnonzero(changed[remaining])
        token_starts = np.flatnonzero(ids >= 0)
        return ids[token_starts].astype(np.int32), np.searchsorted(
            token_starts, pieces.offsets
        )


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    runs = run_offsets(indices - np.arange(len(indices)))
    return indices[(indices - np.repeat(indices[runs[:-1]], np.diff(runs))) & 1 == 0]


class BpeCodec:
    """Batch encoder and decoder that matches the ``tokenizers`` library for a tokenizer file.

    Added tokens are recognized in the text but never inserted. Truncation and padding are not
    applied. Tokenizer files that specify anything other than byte-level BPE are rejected.
    """

    def __init__(self, tokenizer_path: str) -> None:
        content = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(config)
        self.merges = MergeTable(config["model"])
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.decoder = tokenizer.decoder
        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self.added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        self.tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in ids], pa.string()
        )
        self.plain_word, self.plain_spellings = self._plain_words()
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        strings = Strings.of(texts.to_pylist())
        flags = strings.per_character(_word_boundary_flags, np.uint8)
        is_boundary = np.zeros(len(flags) + 1, bool)
        is_boundary[1:-1] = flags[:-1] & (flags[1:] >> 2)
        is_boundary[strings.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words, codes = strings.distinct_pieces(word_offsets)
        ids_per_word = self._recall(pa.array(words.to_list(), pa.string())).take(codes)
        offsets = ids_per_word.offsets.take(
            np.searchsorted(word_offsets, strings.offsets)
        )
        return pa.ListArray.from_arrays(offsets, ids_per_word.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, skipping unknown ids and treating null lists as empty."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat_tokens = self.tokens.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self.tokens)))
        )
        valid_indices = np.flatnonzero(
            flat_tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = np.searchsorted(
            valid_indices,
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), flat_tokens.drop_null()
        )
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self.decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into pieces with one character per byte."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """Build the regex and per-letter translation table for the single-piece word fast path.

        Calling ``tokenizers`` is the most expensive step, so pre-tokenize each Latin letter once
        and check that runs of letters stay in one piece. If they do not, disable the fast path.
        """
        char_map = {
            ord(letter): "".join(self._pieces(letter)) for letter in f" {_LATIN}"
        }
        probe = "".join(f"{letter}a{letter}A" for letter in _LATIN)
        enabled = all(
            self._pieces(s) == [s.translate(char_map)] for s in (probe, f" {probe}")
        )
        enabled &= not any(token.strip().isalpha() for token in self.added_ids)
        return re.compile(f" ?[{_LATIN}]+" if enabled else "(?!)"), char_map

    def _forget_words(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words in the task's cache, encoding only cache misses."""
        if self.words.nbytes + self.word_ids.nbytes > REMEMBERED_BYTES:
            self._forget_words()
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, misses])
        self.word_ids = pa.concat_arrays(
            [self.word_ids, self._encode_words(misses.to_pylist())]
        )
        return self.word_ids.take(indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces = []
        word_offsets = []
        added_id_by_piece = {}
        for word in words:
            word_offsets.append(len(pieces))
            if self.plain_word.fullmatch(word):
                pieces.append(word.translate(self.plain_spellings))
                continue
            for part in self.added.split(word):
                if part in self.added_ids:
                    # Use an arbitrary one-byte placeholder for the added token during merging.
                    added_id_by_piece[len(pieces)] = self.added_ids[part]
                    pieces.append("!")
                else:
                    pieces += self._pieces(part)
        word_offsets.append(len(pieces))
        ids, offsets = self.merges.encode(Strings.of(pieces))
        ids[offsets[list(added_id_by_piece)]] = list(added_id_by_piece.values())
        return pa.ListArray.from_arrays(
            pa.array(offsets[word_offsets], pa.int32()), ids
        )


def _word_boundary_flags(character: str) -> int:
    """Return bit flags: a word ends where the low two bits overlap the next character's high two.

    Pre-tokenizers never join non-whitespace to following whitespace, or a letter to a period or
    comma. Only Latin letters are guaranteed not to end in a combining mark after normalization.
    """
    end_flags = (not character.isspace()) | (character in _LATIN) << 1
    return end_flags | (character in " \n") << 2 | (character in ".,") << 3


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE is supported")
    options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in options if model.get(name) or last_step.get(name)]
    unsupported += [
        name for name in flags if any(token[name] for token in config["added_tokens"])
    ]
    added_tokens = (token["content"] for token in config["added_tokens"])
    unsupported += [content for content in added_tokens if set(content) & set(" \n.,")]
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


def encode(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize the ``text`` of each row, returning the ``keep`` columns and the token ``ids``.

    Null or empty text yields no ids, and long text is never truncated. Identical pairs merge
    leftmost first. Duplicate rows and null document ids pass through, other columns are ignored,
    and empty input returns no rows.
    """
    codec = BpeCodec(tokenizer_path)
    return map_values(
        docs,
        keep,
        sanitize_text(),
        lambda texts: [codec.encode(texts)],
        "ids array<int>",
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` of each row, returning the ``keep`` columns and the ``decoded`` text.

    Special tokens are included. Null arrays yield empty text, and null or unknown ids are skipped.
    """
    codec = BpeCodec(tokenizer_path)
    ids = col("ids").cast("array<int>")
    return map_values(
        encoded, keep, ids, lambda batch: [codec.decode(batch)], "decoded string"
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to show each text as a model would receive it."""
    codec = BpeCodec(tokenizer_path)

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_values(
        docs, keep, sanitize_text(), encode_decode, "ids array<int>, decoded string"
    )
