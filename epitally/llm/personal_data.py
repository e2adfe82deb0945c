"""Detect personal data (PII) by format, then by bootstrapping from context patterns.

Email addresses, IP addresses, card numbers and phone numbers are the *seeds*. The one or two words
before or after an identifier are its *patterns*. Patterns and distinct identifiers (*instances*)
form a corpus-wide bipartite graph that is scored iteratively: a pattern's confidence comes from
its instances, and an instance's from its best pattern. For example, "reach me at", learned from
addresses, finds a chat handle, whose contexts elsewhere find more handles.

A pattern's confidence is also multiplied by its specificity: the fraction of its occurrences that
are adjacent to any identifier. This keeps "the" from becoming a pattern, however many seeds follow it.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from epitally.llm.arrays import splitmix64
from epitally.llm.batches import map_values, split_batches, sanitize_text
from epitally.llm.identifiers import Span, find_spans
from epitally.llm.words import Words
from epitally.storage.folders import checkpoint, materialize_to_parquet

DISCOVERED_KIND = "identifier"

MIN_CONFIDENCE = 0.5

# Minimum number of distinct known identifiers that a pattern must occur with.
MIN_SUPPORT = 3

# Tasks count only phrases whose hash hits a set slot in a bitmap of _FILTER_SLOTS slots, and
# buffer about _MAX_BUFFERED_COUNTS counts before flushing them.
_FILTER_SLOTS = 1 << 22
_MAX_BUFFERED_COUNTS = 500_000

# This seed makes identifier hashes computed in Python match Spark's ``xxhash64``.
_SPARK_SEED = 42

_MENTIONS_SCHEMA = """mentions array<struct<
    kind: string, start: long, end: long, instance: long,
    patterns: array<struct<follows: boolean, phrase: long>>>>"""
_PATTERN_KEY = ["follows", "phrase"]

_TOKEN = re.compile(r"\w+|\S")
_WITHIN_WORD = re.compile(r"(?<=\w)\w")


@dataclass(frozen=True)
class _SeedFilter:
    """A fixed-size Bloom filter for locating user-supplied seeds of any format.

    It sets one hash slot for each seed and one for its prefix. False positives are treated as
    ordinary candidates.
    """

    marked: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedFilter | None:
        """Build a filter from the ``seed`` column, or return None if there are no seeds."""
        lengths = sorted(
            row[0] for row in seeds.select(F.length("seed")).distinct().collect()
        )
        if not lengths:
            return None
        filter_keys = seeds.select(
            explode(array("seed", left("seed", lit(lengths[0]))))
        )
        slots = (
            filter_keys.select(pmod(xxhash64("col"), _FILTER_SLOTS))
            .distinct()
            .toArrow()
        )
        bitmap = np.zeros(_FILTER_SLOTS, bool)
        bitmap[slots[0].to_numpy()] = True
        return cls(bitmap, lengths)

    def candidates(self, text: str) -> Iterator[Span]:
        """Yield spans that pass the filter and neither start nor end inside a word."""
        for start in (token.start() for token in _TOKEN.finditer(text)):
            if self._passes(text[start : start + self.lengths[0]]):
                for end in (start + length for length in self.lengths):
                    ends_at_boundary = end <= len(text) and not _WITHIN_WORD.match(
                        text, end
                    )
                    if ends_at_boundary and self._passes(text[start:end]):
                        yield Span(None, start, end)

    def _passes(self, substring: str) -> bool:
        return self.marked[_hash_identifier(substring) % _FILTER_SLOTS]


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    keep: Sequence[str] = ("doc_id",),
    steps: int | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the ``keep`` columns and the personal data ``spans`` found in each row's ``text``.

    A span has ``kind``, ``start``, ``end`` (code point offsets, end exclusive) and ``confidence``.
    The four built-in kinds come first, each sorted by start and with confidence 1; spans of
    different kinds may overlap. All occurrences of discovered identifiers follow, with kind
    ``identifier``. The first column of ``seeds`` may supply additional known personal identifiers
    in any format. Discovery runs until it finds nothing new, or for at most ``steps`` iterations.

    Null or empty text has no spans, and long text is never truncated. Duplicate texts do not add to
    a pattern's support. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input produces no rows. ``keep`` columns may have any name, but one named ``spans`` is
    replaced. Intermediate results store identifiers only as hashes.
    """
    seed_filter = None
    if seeds is not None:
        seeds = seeds.select(seeds[0].cast("string").alias("seed")).filter("seed != ''")
        seed_filter = _SeedFilter.of(seeds)
    keep = [name for name in keep if name.lower() != "spans"]
    keep_aliases = [f"_kept_{index}" for index in range(len(keep))]
    aliased_docs = docs.select(*keep, "text").toDF(*keep_aliases, "text")
    doc_mentions = map_values(
        aliased_docs,
        keep_aliases,
        sanitize_text(),
        lambda batch: [_extract_mentions(batch, seed_filter)],
        _MENTIONS_SCHEMA,
    )
    doc_mentions = checkpoint(
        doc_mentions.withColumn("_row", monotonically_increasing_id())
    )
    mentions = doc_mentions.select("_row", inline("mentions"))

    seed_instances = mentions.filter("kind IS NOT NULL").select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(xxhash64("seed")))
    graph = _build_pattern_graph(docs, mentions, min_confidence, min_support)
    trusted = _bootstrap(
        graph, seed_instances.distinct(), steps, min_confidence, min_support
    )

    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end", "confidence")
    discovered = mentions.filter("kind IS NULL").join(trusted.hint("merge"), "instance")
    discovered = discovered.groupBy("_row").agg(
        sort_array(collect_list(span)).alias("_added")
    )
    builtin_spans = expr("""transform(filter(mentions, m -> m.kind IS NOT NULL),
                     m -> named_struct('kind', m.kind, 'start', m.start, 'end', m.end,
                                       'confidence', 1D))""")
    spans = concat(builtin_spans, coalesce("_added", array())).alias("spans")
    return (
        doc_mentions.join(discovered, "_row", "left")
        .select(*keep_aliases, spans)
        .toDF(*keep, "spans")
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Build weighted pattern-instance edges, pruning patterns that cannot meet the thresholds.

    A pattern's confidence is the sum of its instances' confidences multiplied by its ``weight``.
    """
    edges = (
        mentions.select("instance", inline("patterns"))
        .groupBy(*_PATTERN_KEY, "instance")
        .count()
    )
    edges = checkpoint(edges)
    agg_exprs = [
        F.count("*").alias("instances"),
        F.sum("count").alias("beside_identifiers"),
    ]
    patterns = (
        edges.groupBy(*_PATTERN_KEY)
        .agg(*agg_exprs)
        .filter(col("instances") >= min_support)
    )
    patterns = checkpoint(patterns)
    patterns = patterns.join(_phrase_counts(docs, patterns), "phrase").selectExpr(
        *_PATTERN_KEY,
        "least(beside_identifiers / occurrences, 1) AS specificity",
        "specificity / (instances + 1) AS weight",
    )
    specific_patterns = checkpoint(
        patterns.filter(col("specificity") >= min_confidence)
    )
    return checkpoint(edges.join(specific_patterns.hint("merge"), _PATTERN_KEY))


def _bootstrap(
    graph: DataFrame,
    seeds: DataFrame,
    steps: int | None,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Compute the ``confidence`` of each seed and each instance matched by a trusted pattern.

    Stop when an iteration finds no new instances, or after ``steps`` iterations.
    """
    trusted = checkpoint(seeds.withColumn("confidence", lit(1.0)))
    count = trusted.count()
    for _ in itertools.islice(itertools.count(), 0 if graph.isEmpty() else steps):
        patterns = graph.join(trusted.hint("merge"), "instance").groupBy(*_PATTERN_KEY)
        patterns = patterns.agg(
            F.round(F.sum(col("confidence") * col("weight")), 9).alias("confidence"),
            F.count("*").alias("support"),
        ).filter(
            (col("confidence") >= min_confidence) & (col("support") >= min_support)
        )
        matched_edges = graph.join(checkpoint(patterns).hint("merge"), _PATTERN_KEY)
        instance_scores = trusted.unionByName(
            matched_edges.select("instance", "confidence")
        )
        max_confidence = F.max("confidence").alias("confidence")
        trusted = materialize_to_parquet(
            instance_scores.groupBy("instance").agg(max_confidence), "instances"
        )
        previous_count, count = count, trusted.count()
        if count == previous_count:
            break
    return trusted


def _phrase_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus-wide ``occurrences`` of the patterns' phrases and of filter false positives."""
    slots = (
        patterns.select(pmod("phrase", _FILTER_SLOTS))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )

    def flush_counts(totals: Counter[int]) -> pa.RecordBatch:
        columns = [
            np.fromiter(values, np.int64) for values in (totals.keys(), totals.values())
        ]
        totals.clear()
        return pa.record_batch(columns, ["phrase", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(_FILTER_SLOTS, bool)
        bitmap[slots] = True
        totals = Counter()
        for batch in split_batches(batches):
            phrase_hashes = np.concatenate(
                _hash_phrases(Words.of(batch["text"].to_pylist()))
            )
            matched_hashes = phrase_hashes[bitmap[phrase_hashes & (_FILTER_SLOTS - 1)]]
            unique_hashes, counts = np.unique(matched_hashes, return_counts=True)
            totals.update(dict(zip(unique_hashes.tolist(), counts.tolist())))
            if len(totals) > _MAX_BUFFERED_COUNTS:
                yield flush_counts(totals)
        yield flush_counts(totals)

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "phrase long, count long"
    )
    return (
        partial_counts.groupBy("phrase")
        .agg(F.sum("count").alias("occurrences"))
        .hint("merge")
    )


def _hash_phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram hashes. The bigram hash is 0 for the last word of each text."""
    unigrams = words.vocabulary.hashes()[words.codes]
    bigrams = splitmix64(unigrams) + np.roll(unigrams, -1)
    bigrams[words.offsets[words.offsets > 0] - 1] = 0
    return unigrams.view(np.int64), bigrams.view(np.int64)


def _extract_mentions(
    batch: pa.Array, seed_filter: _SeedFilter | None
) -> list[list[tuple]]:
    """Extract the seed and candidate mentions in each text, with their context patterns."""
    texts = batch.to_pylist()
    spans_by_text = [find_spans(text) for text in texts]
    for text, spans in zip(texts, spans_by_text) if seed_filter else ():
        existing_ranges = {span[1:] for span in spans}
        spans += [
            span
            for span in seed_filter.candidates(text)
            if span[1:] not in existing_ranges
        ]
    words = Words.of(
        [text if spans else "" for text, spans in zip(texts, spans_by_text)]
    )
    phrase_hashes = _hash_phrases(words)

    def iter_patterns(
        word_start: int, word_end: int, start: int, end: int
    ) -> Iterator[tuple[bool, int]]:
        left_end = word_start + words.ends[word_start:word_end].searchsorted(
            start, "right"
        )
        right_start = word_start + words.starts[word_start:word_end].searchsorted(end)
        for length, hashes in enumerate(phrase_hashes, start=1):
            if left_end - length >= word_start:
                yield False, hashes[left_end - length]
            if right_start + length <= word_end:
                yield True, hashes[right_start]

    return [
        [
            (
                kind,
                start,
                end,
                _hash_identifier(text[start:end]),
                list(iter_patterns(word_start, word_end, start, end)),
            )
            for kind, start, end in spans
        ]
        for text, spans, word_start, word_end in zip(
            texts, spans_by_text, words.offsets, words.offsets[1:]
        )
    ]


def _hash_identifier(identifier: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(identifier.encode(), _SPARK_SEED), signed=True
    )
