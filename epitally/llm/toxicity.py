"""Toxic span detection and document scoring with a word-level linear-chain CRF.

The conditional random field (CRF) is trained on binary word tags. Tags come from span annotations
where available. With only document-level labels, a word in a toxic document is tagged if the word,
or one of its prefixes or suffixes, is significantly overrepresented in toxic documents.

The model is fitted on a bounded sample of the labelled documents and applied to all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, octet_length, xxhash64

from epitally.llm.arrays import find_sorted, list_sums, splitmix64, run_offsets
from epitally.llm.batches import map_values, build_struct_lists, sanitize_text
from epitally.llm.crf import ChainWeights, forward_backward
from epitally.llm.words import Strings, Words
from epitally.operators.aggregates import best_per_group
from epitally.storage.folders import checkpoint

# Per-class limits on the training sample: number of distinct, untruncated texts and total bytes.
SAMPLE_DOCS = 1500
SAMPLE_BYTES = 4 << 20

# Minimum count in toxic texts and toxic/non-toxic rate ratio for a feature to tag words.
MIN_OCCURRENCES = 5
MIN_RATE_RATIO = 5

# Family-wise error rate: the probability that any feature is flagged as toxic by chance.
SIGNIFICANCE = 0.01

# A word's features are the word itself and its prefixes and suffixes of these lengths.
PREFIX_LENGTHS = (4, 5, 6, 7)
SUFFIX_LENGTHS = (4,)

# Evidence below the floor is negligible. Calibration coefficients are regularized towards the
# prior, under which a single word with a toxic probability above 0.5 flags the document.
_EVIDENCE_FLOOR = 0.01
_PRIOR = np.array([2.0, 2.0, 0.0])
_PRIOR_WEIGHT = 0.1

# Assumed fraction of mislabelled documents, so that a few bad labels cannot distort calibration.
LABEL_NOISE = 0.02

_SCORE_SCHEMA = (
    "score double, spans array<struct<start:long,end:long,probability:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, CRF weights and score calibration coefficients."""

    features: np.ndarray
    chain: ChainWeights
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_docs: int = SAMPLE_DOCS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        If ``labels`` has ``spans``, each with ``start`` and ``end``, they supply the word tags.
        Conflicting labels resolve to toxic. Without toxic examples, the model flags nothing.
        """
        sample = _sample_labelled_texts(docs, labels, sample_docs, sample_bytes)
        words = Words.of(sample["text"].to_pylist())
        is_toxic = sample["toxic"].to_numpy() == 1
        features, feature_ids = np.unique(
            _hash_features(words.vocabulary), return_inverse=True
        )
        tags = _tag_by_association(words, feature_ids, is_toxic)
        _tag_spans(tags, words, sample["spans"].to_pylist())
        word_features = feature_ids.astype(np.int32)[words.codes]
        chain = ChainWeights.fit(word_features, len(features), tags, words.offsets)
        marginals = cls(features, chain, _PRIOR).marginals(words)
        return cls(
            features,
            chain,
            _calibrate(_calibration_features(marginals, words.offsets), is_toxic),
        )

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its full text."""
        emissions = self.chain.emissions(
            find_sorted(self.features, _hash_features(words.vocabulary))
        )
        return forward_backward(
            emissions[words.codes], self.chain.coupling, words.offsets
        )[0]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1 and ``spans`` for each input row.

    Spans are runs of words with a toxic probability of at least 0.5, found over the full ``text``.
    Each has end-exclusive code point offsets and the mean ``probability`` of its words. A null or
    empty text gets no spans and the no-evidence score. Each text is scored as a single sequence,
    regardless of length. Duplicate rows and null ids pass through, other columns are ignored, and
    empty input yields no rows.
    """

    def score_batch(texts: pa.Array) -> list:
        words = Words.of(texts.to_pylist())
        marginals = model.marginals(words)
        runs = run_offsets(marginals >= 0.5, words.offsets)
        is_toxic_run = marginals[runs[:-1]] >= 0.5
        spans = build_struct_lists(
            np.searchsorted(runs[:-1][is_toxic_run], words.offsets),
            start=words.starts[runs[:-1][is_toxic_run]],
            end=words.ends[runs[1:][is_toxic_run] - 1],
            probability=(list_sums(marginals, runs) / np.diff(runs))[is_toxic_run],
        )
        return [
            _sigmoid(
                _calibration_features(marginals, words.offsets) @ model.calibration
            ),
            spans,
        ]

    return map_values(docs, keep, sanitize_text(), score_batch, _SCORE_SCHEMA)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Collect ``text``, ``toxic`` and ``spans`` for the lowest-hash texts of each class."""
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    spans = col("spans") if _has_spans(labels) else lit(None).cast("array<string>")
    labels = labels.select("doc_id", col("toxic").cast("int"), spans.alias("spans"))
    sizes = texts.select("doc_id", "key", octet_length("text").alias("bytes"))
    labelled = sizes.join(
        labels.filter("toxic IN (0, 1)").hint("merge"), "doc_id"
    ).drop("doc_id")
    labelled = checkpoint(
        best_per_group(labelled, ["key"], [desc("toxic"), desc("spans")])
    )

    sampled_keys = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        candidates = labelled.filter(col("toxic") == label).orderBy("key")
        for key, size in candidates.select("key", "bytes").take(max_docs):
            if size <= remaining_bytes:
                sampled_keys.append(key)
                remaining_bytes -= size
    keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(sampled_keys, pa.int64())})
    )
    examples = broadcast(labelled.join(broadcast(keys), "key"))
    sample = texts.drop("doc_id").join(examples, "key").dropDuplicates(["key"])
    return sample.toArrow().sort_by("key")


def _has_spans(labels: DataFrame) -> bool:
    return dict(labels.dtypes).get("spans", "").startswith("array<struct<")


def _hash_features(vocabulary: Strings) -> np.ndarray:
    """Return a matrix of feature hashes with one row per word."""
    columns = [
        vocabulary.hashes(),
        *(vocabulary.hashes(first=length) for length in PREFIX_LENGTHS),
        *(vocabulary.hashes(last=length) for length in SUFFIX_LENGTHS),
    ]
    return np.stack([column + index for index, column in enumerate(columns)], axis=1)


def _tag_by_association(
    words: Words, feature_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag words in toxic texts that have a feature significantly associated with toxicity.

    Occurrences are deduplicated by (previous, current, next) word, so copied passages and repeated
    lines do not inflate the counts.
    """
    in_toxic_text = np.repeat(is_toxic, np.diff(words.offsets))
    word_ids = feature_ids[words.codes, 0].astype(np.uint64)
    context_hashes = splitmix64(splitmix64(np.roll(word_ids, 1)) + word_ids) + np.roll(
        word_ids, -1
    )

    def count_features(mask: np.ndarray) -> np.ndarray:
        codes = words.codes[mask][np.unique(context_hashes[mask], return_index=True)[1]]
        word_counts = np.bincount(codes, minlength=len(feature_ids)).repeat(
            feature_ids.shape[1]
        )
        return np.bincount(feature_ids.ravel(), word_counts)

    n_toxic = count_features(in_toxic_text)
    n_clean = count_features(~in_toxic_text)
    if not (n_toxic.any() and n_clean.any()):
        return np.zeros_like(in_toxic_text)
    base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    rate = (n_toxic / (n_toxic + n_clean).clip(min=1)).clip(1e-9, 1 - 1e-9)
    log_likelihood_ratio = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )
    is_associated = n_toxic >= MIN_RATE_RATIO * n_clean * max(
        base_rate / (1 - base_rate), 1
    )
    n_tests = np.count_nonzero(n_toxic + n_clean >= MIN_OCCURRENCES)
    is_associated &= (n_toxic >= MIN_OCCURRENCES) & (
        log_likelihood_ratio >= np.log((n_tests + 1) / SIGNIFICANCE)
    )
    return in_toxic_text & is_associated[feature_ids].any(axis=1)[words.codes]


def _tag_spans(
    tags: np.ndarray, words: Words, annotations: list[list[dict] | None]
) -> None:
    """Overwrite each annotated text's tags in place, marking the words that overlap a span."""
    for first, last, spans in zip(words.offsets, words.offsets[1:], annotations):
        if spans is not None:
            starts = words.starts[first:last]
            ends = words.ends[first:last]
            tags[first:last] = False
            for span in spans:
                tags[first:last] |= (starts < span["end"]) & (ends > span["start"])


def _calibration_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the log sum of squared marginals and the log length.

    Squaring prevents small per-word probabilities from accumulating over a long text.
    """
    log_mass = np.log(list_sums(marginals**2, offsets) + _EVIDENCE_FLOOR)
    return np.stack(
        [np.ones_like(log_mass), log_mass, np.log1p(np.diff(offsets) / 100)], axis=1
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to noisy labels using Newton's method with a bounded step size."""
    label_log_odds = np.where(is_toxic, 1, -1) * np.log(1 / LABEL_NOISE - 1)
    coefficients = _PRIOR.copy()
    for _ in range(100):
        log_odds = features @ coefficients
        scores = _sigmoid(log_odds)
        posteriors = _sigmoid(log_odds + label_log_odds)
        gradient = features.T @ (posteriors - scores) - _PRIOR_WEIGHT * (
            coefficients - _PRIOR
        )
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(len(_PRIOR)), gradient)
        coefficients += step / max(2 * np.abs(step).max(), 1)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
