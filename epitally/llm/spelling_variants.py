"""Group spelling variants under a canonical form chosen by corpus frequency."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from epitally.llm.batches import sanitize_text
from epitally.llm.chunk_join import MAX_BUCKET_WORDS, find_one_edit_pairs
from epitally.llm.phrase_index import as_term
from epitally.operators.joins import salted_join, union_by_name
from epitally.storage.folders import materialize_to_parquet

MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2

# ASCII letters and the upper quarter of Latin-1. Java regexes match explicit lists fastest.
_LETTER = rf"[{string.ascii_letters}\xC0-\xFF]"


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null or empty texts yield no words, texts are never truncated, and
    duplicate rows are counted separately. Other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitize_text(), lit(f"{_LETTER}{{{max(min_length, 1)},}}+"), 0
    )
    raw_words = docs.select("doc_id", explode(matches).alias("run"))
    return raw_words.select("doc_id", as_term(col("run")).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    max_bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return one row per ``word`` that meets ``min_length`` (in code points) and ``min_count``.

    ``n`` is its frequency, and ``n_near`` counts the other such words at edit distance 1. The most
    frequent of those is its ``form``, with frequency ``form_n``, if it occurs at least
    ``min_ratio`` times as often; otherwise both are null. Ties go to the first in code-point order.
    ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Every row of ``occurrences`` counts, including duplicates. Null words and other columns are
    ignored, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single expression prevents the length predicate from being pushed down to every occurrence.
    is_eligible = when(col("n") >= min_count, length("word") >= min_length)
    words = materialize_to_parquet(counts.filter(is_eligible), "words")

    symmetric_pairs_expr = (
        "inline(array(struct(one, other), struct(other AS one, one AS other)))"
    )
    neighbours = find_one_edit_pairs(words, max_bucket_words).selectExpr(
        symmetric_pairs_expr
    )
    top_neighbours = neighbours.groupBy(col("one.word")).agg(
        count("*").alias("n_near"),
        expr("min(struct(-other.n AS rank, other.word)) AS best"),
    )
    form_n = when(-col("best.rank") >= col("n") * min_ratio, -col("best.rank"))
    word_forms = words.join(top_neighbours, "word", "left").select(
        "word",
        when(form_n.isNotNull(), col("best.word")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        form_n.alias("form_n"),
    )
    word_forms = materialize_to_parquet(word_forms, "word-forms")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of every ``word`` that has a form, using pointer doubling.

    Counts grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    pending = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    resolved = []
    while True:
        ancestors = union_by_name([pending, *resolved]).selectExpr(
            "word AS root", "root AS farther"
        )
        joined = materialize_to_parquet(
            salted_join(pending, ancestors, ["root"], "word", "left"), "word-roots"
        )
        resolved.append(joined.filter("farther IS NULL").select("word", "root"))
        pending = joined.filter("farther IS NOT NULL").selectExpr(
            "word", "farther AS root"
        )
        if pending.isEmpty():
            return union_by_name(resolved)
