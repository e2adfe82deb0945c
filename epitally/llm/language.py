"""Language identification, with span-level labels for mixed-language text.

A word's candidate languages are those that use its script, and each is scored on the word's
character n-grams. The Viterbi algorithm then selects the best sequence of languages for the whole
text, applying a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.llm.arrays import (
    list_sums,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from epitally.llm.batches import (
    BATCH_BYTES,
    map_values,
    split_batches,
    build_struct_lists,
    sanitize_text,
)
from epitally.llm.words import OTHER_SCRIPT, SCRIPT_RANGES, Strings, Words
from epitally.storage.folders import checkpoint

UNDETERMINED = "und"

LONGEST_NGRAM = 4

# N-grams are hashed into this many buckets, which caps the model at 512 KB per language.
NGRAM_BUCKETS = 1 << 17
MAX_LANGUAGES = 400

# Approximate word length in scripts that do not separate words with spaces.
LETTERS_PER_WORD = {"Han": 2, "Kana": 3, "Thai": 5}

# A language is considered to use a script if at least this fraction of its words are in it.
MIN_SCRIPT_FRACTION = 0.02

# In nats. No single word can outweigh the switch penalty, so names and loanwords take the
# language of the surrounding sentence.
SWITCH_PENALTY = 10.0
MAX_WORD_EVIDENCE = 6.0

# Weight of the background distribution (the mean of all languages) in n-gram smoothing.
_SMOOTHING = 0.02
_EXCLUDED_SCORE = -1e4
_NUM_FEATURES = NGRAM_BUCKETS + OTHER_SCRIPT + 1

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage flags, with one column per language."""

    languages: list[str]
    ngram_scores: np.ndarray
    writes_script: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
        """Fit a model on the n-gram and script counts of every ``text`` with a ``lang`` label.

        Texts without letters are ignored. If none remain, the model is untrained. Collects one
        packed row per language to the driver, and raises ``ValueError`` if there are more than
        ``max_languages``.
        """
        labelled = docs.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_features, "lang string, counter long, count double"
        )
        totals = partial_counts.groupBy("lang", "counter").agg(
            F.sum("count").alias("count")
        )
        packed = totals.groupBy("lang").applyInArrow(
            _pack_frequencies, "lang string, shares binary"
        )
        profiles = sorted(checkpoint(packed).take(max_languages + 1))
        if len(profiles) > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        languages = [profile.lang for profile in profiles]
        columns = [np.frombuffer(profile.shares, np.float32) for profile in profiles]
        frequencies = np.column_stack(columns or [np.zeros(_NUM_FEATURES, np.float32)])
        ngrams, scripts = np.split(frequencies, [NGRAM_BUCKETS])
        background = ngrams.mean(axis=1, keepdims=True) + 1 / NGRAM_BUCKETS
        scores = np.log(ngrams + _SMOOTHING * background).astype(np.float32)
        return cls(languages or [UNDETERMINED], scores, scripts >= MIN_SCRIPT_FRACTION)

    @property
    def is_trained(self) -> bool:
        """Whether the model was trained on at least one language."""
        return bool(self.writes_script.any())

    def score_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each vocabulary entry's scores (best is 0) and whether any language uses its script."""
        offsets = lengths_to_offsets(words.vocabulary.lengths + 1)
        letter_scores = sum(
            self.ngram_scores.take(buckets, axis=0)
            for buckets in _hash_ngrams(words.vocabulary)
        )
        scores = list_sums(letter_scores, offsets) / LONGEST_NGRAM
        candidates = self.writes_script[words.scripts]
        best = scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
        scores = np.where(
            candidates, (scores - best).clip(min=-MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
        )
        has_known_script = candidates.any(axis=1)
        return scores * has_known_script[:, None], has_known_script


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred``, ``score`` and ``spans`` for each row of ``docs``.

    ``spans`` label segments of the full ``text`` with end-exclusive code point offsets. Words in a
    script that no language uses are labelled ``und``. ``lang_pred`` is the language with the most
    words, with ties broken by name. ``score`` is its fraction of the words multiplied by its
    probability on those words. For scripts without spaces, word counts are estimated from length.

    A text that is null or has no letters gets ``und``, a score of 0 and no spans, as does every
    text if the model is untrained. Each text is decoded as a single sequence regardless of length.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input returns
    no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> list:
        model = LanguageModel(**broadcast_model.value)
        words = Words.of(texts.to_pylist())
        scores, has_known_script = model.score_words(words)
        path = viterbi_decode(scores, words.codes, words.offsets, switch_penalty)
        path[~has_known_script[words.codes]] = len(model.languages)
        labels = pa.array([*model.languages, UNDETERMINED])
        dominant, score = _find_dominant_language(words, scores, path)
        runs = run_offsets(path, words.offsets)
        spans = build_struct_lists(
            np.searchsorted(runs, words.offsets),
            start=words.starts[runs[:-1]],
            end=words.ends[runs[1:] - 1],
            lang=labels.take(path[runs[:-1]]),
        )
        return [labels.take(dominant), score, spans]

    batch_bytes = BATCH_BYTES * 8 // max(len(model.languages), 8)
    return map_values(
        docs, keep, sanitize_text(), predict, _PREDICTION_SCHEMA, batch_bytes
    )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's state on its text's Viterbi path, where a switch costs ``penalty``.

    The emission scores of word ``i`` are ``scores[codes[i]]``. Decoding is vectorized across texts,
    one word position at a time.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(active_counts)
    column_to_word = offsets[longest_first][
        concat_ranges(0, active_counts)
    ] + offsets_to_parent_indices(step_offsets)

    # Forward pass: score the best path ending in each state, relative to the best path overall.
    path_scores = np.ascontiguousarray(scores.T).take(codes[column_to_word], axis=1)
    previous_scores = np.zeros((len(path_scores), len(lengths)), path_scores.dtype)
    for start, stop in pairwise(step_offsets.tolist()):
        step_scores = path_scores[:, start:stop]
        step_scores += np.maximum(previous_scores[:, : stop - start], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
        previous_scores = step_scores

    # Backtracking: a path keeps its state unless it trails the best by more than the penalty.
    # Most words have only one state within that margin, so they do not depend on the next word.
    word_to_column = np.empty(len(codes), np.int64)
    word_to_column[column_to_word] = np.arange(len(codes))
    within_penalty = path_scores >= -penalty
    path = path_scores.argmax(axis=0)[word_to_column]
    is_ambiguous = (within_penalty.sum(axis=0) > 1)[word_to_column]
    is_ambiguous[offsets[1:][lengths > 0] - 1] = False
    frontier = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while len(frontier):
        no_switch = frontier[
            within_penalty[path[frontier + 1], word_to_column[frontier]]
        ]
        path[no_switch] = path[no_switch + 1]
        frontier = frontier[is_ambiguous[frontier - 1]] - 1
    return path


def _find_dominant_language(
    words: Words, scores: np.ndarray, path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant language index (one past the last if no words) and its score."""
    n_languages = scores.shape[1]
    lengths = np.diff(words.offsets)
    text_indices = offsets_to_parent_indices(words.offsets)
    weights = _word_equivalents(words)[words.codes]
    votes = np.bincount(
        text_indices * (n_languages + 1) + path,
        weights,
        len(lengths) * (n_languages + 1),
    )
    votes = votes.reshape(len(lengths), -1)
    dominant = votes[:, :n_languages].argmax(axis=1)
    max_votes = votes[:, :n_languages].max(axis=1)
    is_dominant = path == dominant[text_indices]
    dominant_offsets = lengths_to_offsets(list_sums(is_dominant, words.offsets))
    evidence = list_sums(
        scores.take(words.codes[is_dominant], axis=0), dominant_offsets
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True), dtype=np.float64)
    probability = odds[np.arange(len(dominant)), dominant] / odds.sum(axis=1)
    word_fraction = max_votes / votes.sum(axis=1).clip(min=1)
    return np.where(lengths > 0, dominant, n_languages), probability * word_fraction


def _word_equivalents(words: Words) -> np.ndarray:
    """Estimate the number of words that each vocabulary entry represents."""
    letters_per_word = [
        np.inf,
        *(LETTERS_PER_WORD.get(script, np.inf) for script in SCRIPT_RANGES),
        np.inf,
    ]
    return np.maximum(
        words.vocabulary.lengths / np.array(letters_per_word)[words.scripts], 1
    )


def _hash_ngrams(vocabulary: Strings) -> Iterator[np.ndarray]:
    """For each length, yield the hash buckets of the n-grams ending at each letter and word end."""
    code_points = np.insert(vocabulary.points, vocabulary.offsets[1:], ord(" ")).astype(
        np.uint64
    )
    word_starts = lengths_to_offsets(vocabulary.lengths + 1)[:-1]
    prefix_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = splitmix64(prefix_hashes + code_points)
        yield hashes.view(np.int64) & (NGRAM_BUCKETS - 1)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_starts] = length << 32


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language within one partition: n-gram buckets, followed by scripts."""
    counts: dict[str, np.ndarray] = {}
    for batch in split_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            words = Words.of(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            word_counts = np.bincount(words.codes)
            total = counts.setdefault(language, np.zeros(_NUM_FEATURES))
            total[NGRAM_BUCKETS:] += np.bincount(
                words.scripts, word_counts, OTHER_SCRIPT + 1
            )
            letter_weights = np.repeat(
                word_counts.astype(float), words.vocabulary.lengths + 1
            )
            for buckets in _hash_ngrams(words.vocabulary):
                total += np.bincount(buckets, letter_weights, _NUM_FEATURES)
    for language, total in counts.items():
        nonzero = np.flatnonzero(total)
        columns = {
            "lang": pa.repeat(language, len(nonzero)),
            "counter": nonzero,
            "count": total[nonzero],
        }
        yield pa.record_batch(columns)


def _pack_frequencies(totals: pa.Table) -> pa.Table:
    """Pack one language's counts into a row of relative frequencies: n-grams, then scripts."""
    counts = np.zeros(_NUM_FEATURES)
    counts[totals["counter"].to_numpy()] = totals["count"].to_numpy()
    frequencies = np.concatenate(
        [part / part.sum() for part in np.split(counts, [NGRAM_BUCKETS])]
    )
    return pa.table(
        {
            "lang": totals["lang"][:1],
            "shares": [frequencies.astype(np.float32).tobytes()],
        }
    )
