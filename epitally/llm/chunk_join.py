"""Similarity self-join for words at edit distance 1, using asymmetric q-chunks. Runs in the JVM.

In each pair, the shorter (or equal-length) word contributes two disjoint *chunks*: its halves. The
other contributes its positional *q-grams* of the same sizes. A single edit changes at most one
chunk and shifts the other by at most one position, so at least one chunk matches a q-gram. Chunks
are equi-joined to q-grams within that shift, and the candidate pairs are verified. Q-grams outside
that range are never generated.

Common stems and suffixes cause skew, so oversized buckets are split before joining. Their words
share a chunk, so the edit must be in the remainder (``rest``), which is split into chunks and
q-grams in the same way. This repeats until every bucket is small, without losing any pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.storage.folders import materialize_to_parquet

MAX_BUCKET_WORDS = 200

# Each entry matches a word against candidates whose remainder has ``size`` characters. Its own
# ``rest`` is ``surplus`` characters longer. With no surplus there is no shift, so its q-grams equal
# its chunks.
_GRAMS = """
    inline(array_distinct(flatten(transform(
        array(named_struct('start', 0, 'q', int(size div 2)),
              named_struct('start', int(size div 2), 'q', size - int(size div 2))),
        (chunk, number) -> transform(sequence(chunk.start, chunk.start + surplus), position ->
            named_struct(
                'bucket', xxhash64(bucket, size, number, substr(rest, position + 1, chunk.q)),
                'size', size - chunk.q,
                'rest', left(rest, position) || substr(rest, position + chunk.q + 1)))))))"""


def find_one_edit_pairs(
    words: DataFrame, max_bucket_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Find all pairs of non-null words that differ by one inserted or substituted code point.

    ``words`` must be unique on ``word``. Each pair is returned once, as the row structs ``one`` and
    ``other``; ``one`` is the shorter word or, for equal lengths, the one that sorts first. A bucket
    holds at most ``max_bucket_words`` entries, unless its words differ in only one or two
    characters, in which case the alphabet size bounds it. This limit does not affect the result.
    """
    entries = words.selectExpr(
        "struct(*) AS row",
        "word AS rest",
        "0L AS bucket",
        "explode(array(0, 1)) AS surplus",
    ).withColumn("size", expr("length(rest) - surplus"))
    entries, pair_dfs = entries.filter("size >= 0"), []
    while True:
        entries = materialize_to_parquet(
            entries.selectExpr("row", "surplus", _GRAMS), "word-grams"
        )
        oversized_buckets = broadcast_if_small(
            _find_oversized_buckets(entries, max_bucket_words)
        )
        pair_dfs.append(_verified(entries.join(oversized_buckets, "bucket", "anti")))
        if oversized_buckets.isEmpty():
            return union_by_name(pair_dfs).distinct()
        entries = entries.join(oversized_buckets.filter("has_chunks"), "bucket", "semi")


def _find_oversized_buckets(entries: DataFrame, max_words: int) -> DataFrame:
    """Return splittable buckets larger than ``max_words``. Those without chunks yield no pairs."""
    sizes = entries.filter("size > 1").groupBy("bucket")
    sizes = sizes.agg(count("*").alias("words"), expr("min(surplus) = 0 AS has_chunks"))
    return sizes.filter(col("words") > max_words).select("bucket", "has_chunks")


def _verified(entries: DataFrame) -> DataFrame:
    chunks = entries.filter("surplus = 0").selectExpr("bucket", "row AS one")
    qgrams = entries.selectExpr("bucket", "row AS other", "surplus")
    candidates = qgrams.join(chunks.hint("merge"), "bucket")
    is_one_edit_apart = """CASE WHEN surplus = 1 OR one.word < other.word
                      THEN levenshtein(one.word, other.word, 1) = 1 END"""
    return candidates.filter(is_one_edit_apart).select("one", "other")
