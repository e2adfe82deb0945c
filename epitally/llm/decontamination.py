"""Detect benchmark contamination in training documents using a ``PhraseIndex``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
)

from epitally.llm.phrase_index import PhraseIndex, as_term, extract_raw_words
from epitally.operators.joins import broadcast_if_small
from epitally.storage.folders import checkpoint

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct ``item_id``, ``phrase_id`` and ``terms`` of each item's sliding windows.

    Each window has ``window_words`` words. A shorter item yields one window, and an item with no
    words yields none. Identical windows from different items share a ``phrase_id``.
    """
    items = benchmark.select(
        "item_id", transform(extract_raw_words(), as_term).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    windows = items.select("item_id", explode(ngrams).alias("terms")).filter(
        "size(terms) > 0"
    )
    phrase_id = unhex(md5(array_join("terms", " "))).alias("phrase_id")
    return windows.distinct().select("item_id", phrase_id, "terms")


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``hit_positions`` and ``item_ids`` for each indexed ``doc_id``.

    ``hit_positions`` holds the 0-based positions of words matched by any benchmark window, and
    ``item_ids`` lists the items those windows come from. Both are sorted. ``slop`` allows a
    window's words to match up to that far from their expected positions.

    Null or empty text has no words, and an empty benchmark matches nothing. Duplicate items count
    once; an item with a null id produces hits but is not listed. Corpus rows with the same id,
    including null, are treated as one document with overlapping positions. Text is never truncated,
    other columns are ignored, and an empty corpus returns no rows.
    """
    windows = checkpoint(build_benchmark_windows(benchmark, window_words))
    matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)
    hits = matches.join(
        broadcast_if_small(windows.select("phrase_id", "item_id")), "phrase_id"
    )
    hits = hits.selectExpr(
        "doc_id AS hit_doc", "item_id", "explode(positions) AS position"
    )
    hits_per_doc = hits.groupBy("hit_doc").agg(
        collect_set("position").alias("hit_positions"),
        collect_set("item_id").alias("item_ids"),
    )
    array_cols = [
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_positions", "item_ids")
    ]
    joined = index.lengths().join(
        hits_per_doc.hint("merge"), expr("doc_id <=> hit_doc"), "left"
    )
    return joined.select("doc_id", "n_words", *array_cols)
