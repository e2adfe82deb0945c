"""Extract the strongest collocations in each language.

A phrase's score is the minimum Dice coefficient over all its two-part splits, scaled by 1,000,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, xxhash64

from epitally.llm.phrase_counts import BLOCK_BYTES, count_phrases
from epitally.operators.aggregates import top_per_group
from epitally.operators.joins import shuffle_partitions, union_by_name
from epitally.storage.folders import materialize_to_parquet

MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000

# Fan-in of the multi-stage top-k per language: each stage divides the bucket count by this factor.
_TOP_K_BUCKETS = 256

# ``heads`` holds the counts of a phrase's prefixes, shortest first, and ``tails`` the counts of
# its suffixes, longest first. Both include the full phrase. Decimals keep the product exact.
MIN_SCORE_SPLIT = """
    array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
        'score', CAST(a AS decimal(20)) * 2000000
                 div (CAST(heads[k - 1] AS decimal(20)) + tails[k]),
        'k', k, 'l', heads[k - 1], 'r', tails[k])))"""


def score_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumed_percent: int = SUBSUMED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words that reaches ``min_count`` in a ``lang``.

    Words are split on spaces and tabs, with A-Z lowercased. Phrases never span a line break or any
    of ``.,;:!?``. ``a`` is the phrase count, including overlaps, and ``n`` is the language's total
    word count. For a two-part split, ``l`` and ``r`` are the counts of the parts, and ``score`` is
    2,000,000 a / (l + r), rounded down. The lowest-scoring split is used, or the first on a tie.

    A phrase is dropped if a longer frequent phrase covers ``subsumed_percent`` of its occurrences.

    Null or empty text has no words, and a null language becomes ``und``. Text is never truncated,
    and rows are not deduplicated. Other columns are ignored. Empty input returns no rows.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    totals, (unigrams, *ngram_dfs) = count_phrases(
        docs, min_count, max_words, block_bytes
    )
    phrases = unigrams.selectExpr(
        "id",
        "lang",
        "word AS phrase",
        "word AS last",
        "array(count) heads",
        "array(count) tails",
    )
    phrase_dfs = []
    for ngrams, next_ngrams in zip(ngram_dfs, [*ngram_dfs[1:], None]):
        phrases = materialize_to_parquet(_join_phrase_parts(ngrams, phrases), "phrases")
        phrase_dfs.append(
            phrases
            if next_ngrams is None
            else _drop_subsumed_phrases(phrases, next_ngrams, subsumed_percent)
        )
    scored = union_by_name(phrase_dfs).selectExpr(
        "lang", "phrase", "a", f"{MIN_SCORE_SPLIT} AS cut"
    )
    return scored.join(
        materialize_to_parquet(totals, "language-totals"), "lang"
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, limit: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Return the top ``limit`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Ties are broken by count, then by phrase in byte order. No single task sorts a whole language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    candidates = scored
    n_buckets = shuffle_partitions(scored)
    while n_buckets > 1:
        salted = candidates.withColumn("heat", pmod(xxhash64("phrase"), lit(n_buckets)))
        candidates = top_per_group(salted, ["lang", "heat"], order, limit).select(
            scored.columns
        )
        n_buckets = -(-n_buckets // _TOP_K_BUCKETS)
    ranked = top_per_group(candidates, ["lang"], order, limit)
    return ranked.select("lang", col("rank").cast("long"), *scored.drop("lang").columns)


def _join_phrase_parts(ngrams: DataFrame, shorter_phrases: DataFrame) -> DataFrame:
    """Join n-grams to their (n-1)-gram prefix and suffix to get phrase text and subphrase counts.

    Both sides are materialized, so Spark can split partitions skewed by a common prefix or suffix.
    """
    prefixes = shorter_phrases.selectExpr("id AS left", "lang", "phrase", "heads").hint(
        "merge"
    )
    suffixes = shorter_phrases.selectExpr("id AS right", "last", "tails").hint("merge")
    return (
        ngrams.join(prefixes, "left")
        .join(suffixes, "right")
        .selectExpr(
            "id",
            "lang",
            "concat(phrase, ' ', last) AS phrase",
            "last",
            "count AS a",
            "array_append(heads, count) AS heads",
            "array_prepend(tails, count) AS tails",
        )
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, next_ngrams: DataFrame, percent: int
) -> DataFrame:
    """Drop subsumed phrases. Checking (n+1)-grams suffices: longer ones are never more frequent."""
    parts = next_ngrams.select(explode(array("left", "right")).alias("id"), "count")
    max_counts = parts.groupBy("id").agg(F.max("count").alias("longer"))
    subsumed = (
        f"100 * CAST(longer AS decimal(20)) >= {percent:d} * CAST(a AS decimal(20))"
    )
    return (
        phrases.join(max_counts, "id", "left")
        .filter(f"({subsumed}) IS NOT TRUE")
        .drop("longer")
    )
