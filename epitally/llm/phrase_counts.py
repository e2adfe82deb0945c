"""Exact counts of all frequent phrases (n-grams) in a corpus, computed one length at a time.

The texts are read once and split into single-language blocks of a few megabytes. Frequent words are
ranked by count, and each block is encoded as a stream of those ranks. ``pair_tiles`` counts the
pairs in each block, and the partial counts are summed across blocks. The frequent pairs are then
ranked and replace the words in the streams, so the same step yields the next length: an n-gram is
the pair of its two overlapping (n-1)-grams.

The vocabulary is never broadcast. Each block receives only the ranks of the frequent words or pairs
it contains. Even a hot phrase contributes just one entry per block, which limits skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit

from epitally.llm.arrays import list_sums, splitmix64, lengths_to_offsets, run_offsets
from epitally.llm.batches import split_batches, sanitize_text
from epitally.llm.pair_tiles import GAP, compact_stream, count_pairs, replace_pairs
from epitally.llm.varints import pack, unpack
from epitally.operators.ordering import number_rows
from epitally.storage.folders import release_shuffles, materialize_to_parquet

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 6 << 20

# Approximate maximum number of entries per aggregation shard; determines the number of shards.
ENTRIES_PER_SHARD = 1_500_000

# Byte classes: _BLANK delimits words; _STOP delimits words and also ends a phrase.
_WORD, _BLANK, _STOP = range(3)
_BYTE_KINDS = np.full(256, _WORD, np.uint8)
_BYTE_KINDS[list(b" \t")] = _BLANK
_BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = _STOP

_STREAM_SCHEMA = "block long, length long, stream binary"
_BLOCK_SCHEMA = f"{_STREAM_SCHEMA}, lang string, n long, words string, counts binary"
_SHARDED_SCHEMA = "shard long, numbers binary, block long"
_TOTAL_SCHEMA = "count long, blocks array<long>"


class PhraseCounts(NamedTuple):
    """The total word count ``n`` per ``lang``, and a table of frequent phrases per phrase length.

    Each table in ``levels`` has an ``id``, the zero-based rank by descending ``count``. The first
    also has ``lang`` and ``word``. The others have ``left`` and ``right``: the ids, in the previous
    level, of the phrase's prefix (without its last word) and suffix (without its first).
    """

    totals: DataFrame
    levels: list[DataFrame]


def count_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> PhraseCounts:
    """Count phrases per ``lang`` with up to ``max_words`` words and ``min_count`` or more hits."""
    lang = coalesce(F.col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    blocks = materialize_to_parquet(
        texts.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA),
        "word-blocks",
    )
    words = _frequent_words(blocks, min_count)
    levels = [_assign_rank_ids(words, "lang", "word")]
    ranks = words.join(levels[0].hint("merge"), ["lang", "word"]).select(
        "codes", "id", "blocks"
    )
    streams = blocks.select("block", "stream")
    rewrite_fn = _rank_words
    while len(levels) < max_words:
        streams = _rewrite_streams(streams, ranks, rewrite_fn)
        pairs = _frequent_pairs(streams, min_count)
        levels.append(_assign_rank_ids(pairs, "left", "right"))
        ranks = pairs.join(levels[-1].hint("merge"), ["left", "right"])
        ranks = ranks.select("left", "right", "id", "blocks")
        rewrite_fn = replace_pairs
    return PhraseCounts(blocks.groupBy("lang").agg(F.sum("n").alias("n")), levels)


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block as distinct ``words``, their ``counts`` and a code stream."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in split_batches(batches, block_bytes):
        for lang in batch["lang"].unique():
            tokens, is_segment_start = _tokenize(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            encoded = tokens.dictionary_encode()
            words = encoded.dictionary.cast(pa.string())
            codes = encoded.indices.to_numpy()
            stream = compact_stream(
                np.insert(codes, np.flatnonzero(is_segment_start), GAP)
            )
            metadata = {
                "lang": [lang],
                "n": [len(codes)],
                "words": _join_words(words, np.array([0, len(words)])),
                "counts": pack(np.bincount(codes)),
            }
            yield pa.record_batch(_stream_row(next(block_ids), stream) | metadata)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased tokens and a mask of those that start a text or follow a ``_STOP``."""
    lowercased = pc.ascii_lower(texts).cast(pa.large_string())
    _, offsets_buffer, data = lowercased.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(lowercased) + 1)
    kinds = _BYTE_KINDS[np.frombuffer(data or b"", np.uint8, text_offsets[-1])]
    run_bounds = run_offsets(kinds, text_offsets)
    kinds = kinds[run_bounds[:-1]]
    runs = pa.Array.from_buffers(
        pa.large_string(), len(kinds), [None, pa.py_buffer(run_bounds), data]
    )
    is_word = kinds == _WORD
    is_boundary = np.append(kinds == _STOP, True)
    is_boundary[np.searchsorted(run_bounds, text_offsets)] = True
    segment_ids = np.cumsum(is_boundary[:-1], dtype=np.int32)[is_word]
    return runs.filter(is_word), np.diff(segment_ids, prepend=0) != 0


def _frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent words with their ``count``, ``blocks`` and per-block ``codes``."""
    num_shards = _compute_num_shards(blocks, "n")

    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            words = pc.split_pattern(block["words"], " ").flatten()
            hashes = hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
            columns = [np.arange(len(words)), unpack(block["counts"])[0]]
            sharded, order, offsets = _pack_by_key(
                "shard", hashes % num_shards, columns
            )
            metadata = {
                name: pa.repeat(block[name][0], len(offsets) - 1)
                for name in ("block", "lang")
            }
            yield pa.record_batch(
                sharded | metadata | {"words": _join_words(words.take(order), offsets)}
            )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        (codes, counts), block_ids = _entries(shard, 2)
        words = pc.split_pattern(shard["words"].combine_chunks(), " ").flatten()
        keys = words.dictionary_encode().indices.to_numpy()
        indices, offsets, totals = _aggregate_frequent_keys(
            [keys], counts, block_ids, min_count
        )
        lang = pa.repeat(shard["lang"][0], len(offsets) - 1)
        key_columns = {"lang": lang, "word": words.take(indices[offsets[:-1]])}
        return pa.table(
            key_columns | totals | {"codes": _lists(codes[indices], offsets)}
        )

    non_empty = blocks.where("n > 0").select("block", "lang", "counts", "words")
    sharded = non_empty.mapInArrow(
        shard_counts, f"{_SHARDED_SCHEMA}, lang string, words string"
    ).groupBy("lang", "shard")
    schema = f"lang string, word string, {_TOTAL_SCHEMA}, codes array<long>"
    return _materialize_step(
        sharded.applyInArrow(aggregate_shard, schema), "frequent-words"
    )


def _frequent_pairs(streams: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent (``left``, ``right``) pairs with their ``count`` and ``blocks``."""
    num_shards = _compute_num_shards(streams, "length")

    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            pairs = count_pairs(_unpack_stream(block))
            # Hash-partition the pairs so that even the densest tile is spread across all shards.
            hashes = splitmix64(splitmix64(pairs.left) + pairs.right.astype(np.uint64))
            sharded, _, offsets = _pack_by_key("shard", hashes % num_shards, pairs)
            yield pa.record_batch(
                sharded | {"block": pa.repeat(block["block"][0], len(offsets) - 1)}
            )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        (left, right, counts), block_ids = _entries(shard, 3)
        indices, offsets, totals = _aggregate_frequent_keys(
            [left, right], counts, block_ids, min_count
        )
        first_indices = indices[offsets[:-1]]
        return pa.table(
            {"left": left[first_indices], "right": right[first_indices]} | totals
        )

    sharded = (
        streams.where("length > 0")
        .mapInArrow(shard_counts, _SHARDED_SCHEMA)
        .groupBy("shard")
    )
    schema = f"left long, right long, {_TOTAL_SCHEMA}"
    return _materialize_step(
        sharded.applyInArrow(aggregate_shard, schema), "frequent-pairs"
    )


def _assign_rank_ids(counts: DataFrame, *keys: str) -> DataFrame:
    ranked = number_rows(counts.select(*keys, "count"), [desc("count"), *keys], "id")
    return ranked.withColumn("id", F.col("id") - 1)


def _rewrite_streams(
    streams: DataFrame, ranks: DataFrame, rewrite_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Route each row of ``ranks`` to its ``blocks``, then rewrite and materialize the streams.

    ``rewrite_fn`` receives a block's stream followed by the other columns of ``ranks``. List
    columns must hold one value per block.
    """
    num_columns = len(ranks.columns) - 1

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENTRIES_PER_SHARD):
            row_indices = pc.list_parent_indices(batch["blocks"])
            *columns, block_ids = (
                (
                    col.flatten()
                    if pa.types.is_list(col.type)
                    else col.take(row_indices)
                ).to_numpy()
                for col in batch.columns
            )
            yield pa.record_batch(_pack_by_key("block", block_ids, columns)[0])

    def rewrite_block(block: pa.Table, block_ranks: pa.Table) -> pa.Table:
        stream = rewrite_fn(
            _unpack_stream(block), *_entries(block_ranks, num_columns)[0]
        )
        return pa.table(_stream_row(block["block"][0].as_py(), stream))

    routed_ranks = ranks.mapInArrow(route_to_blocks, "block long, numbers binary")
    cogrouped = streams.groupBy("block").cogroup(routed_ranks.groupBy("block"))
    return _materialize_step(
        cogrouped.applyInArrow(rewrite_block, _STREAM_SCHEMA), "phrase-streams"
    )


def _materialize_step(df: DataFrame, job_name: str) -> DataFrame:
    """Materialize ``df``, releasing earlier shuffles first so only one is on disk at a time."""
    release_shuffles(df.sparkSession)
    return materialize_to_parquet(df, job_name)


def _rank_words(stream: np.ndarray, codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    # The lookup table has one extra trailing element, so that indexing it with GAP returns GAP.
    lookup = np.full(max(stream.max(initial=0), codes.max(initial=0)) + 2, GAP)
    lookup[codes] = ids
    return compact_stream(lookup[stream])


def _pack_by_key(
    name: str, keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return one row of packed ``numbers`` per key, plus the sort order and group offsets."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    offsets = run_offsets(keys[order])
    packed = pack(
        np.column_stack(columns).take(order, axis=0).ravel(), offsets * len(columns)
    )
    return (
        {name: keys[order[offsets[:-1]]].astype(np.int64), "numbers": packed},
        order,
        offsets,
    )


def _entries(packed_rows: pa.Table, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the columns packed by ``_pack_by_key`` and return them with each entry's block id."""
    values, offsets = unpack(packed_rows["numbers"])
    block_ids = np.repeat(
        packed_rows["block"].to_numpy(), np.diff(offsets) // num_columns
    )
    return values.reshape(-1, num_columns).T.copy(), block_ids


def _aggregate_frequent_keys(
    keys: list[np.ndarray], counts: np.ndarray, blocks: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Sum counts by key. Return the frequent keys' entry indices, group offsets and totals."""
    order, offsets = np.lexsort(keys[::-1]), None
    for key in keys:
        offsets = run_offsets(key[order], offsets)
    sums = list_sums(counts[order], offsets)
    sizes = np.diff(offsets)
    is_frequent = sums >= min_count
    indices = order[np.repeat(is_frequent, sizes)]
    offsets = lengths_to_offsets(sizes[is_frequent])
    return (
        indices,
        offsets,
        {"count": sums[is_frequent], "blocks": _lists(blocks[indices], offsets)},
    )


def _compute_num_shards(blocks: DataFrame, size: str) -> int:
    return (blocks.agg(F.sum(size)).first()[0] or 0) // ENTRIES_PER_SHARD + 1


def _stream_row(block: int, stream: np.ndarray) -> dict:
    return {"block": [block], "length": [len(stream)], "stream": pack(stream - GAP)}


def _unpack_stream(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack(block["stream"])[0] + GAP


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row, 1)
        for batch in split_batches(batches)
        for row in range(len(batch))
    )


def _lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(_lists(words, offsets), " ")
