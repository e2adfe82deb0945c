"""Count tokens, caching the results so that each text is encoded only once per tokenizer.

The cache is a Parquet table of ``digest`` and ``n_tokens``, partitioned by ``tokenizer``. Both keys
are SHA-256 digests: one of the normalised text, the other of the tokenizer file and counting
version. The cache is append-only, and duplicate entries are harmless.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, trim, unhex
from sentencepiece import SentencePieceProcessor

from epitally.llm.batches import map_values, sanitize_text
from epitally.llm.bpe import BpeCodec
from epitally.llm.exact_dedup import collapse_whitespace
from epitally.operators.id_sets import FILTER_CAPACITY, IdSet
from epitally.operators.joins import is_small, salted_join
from epitally.storage.folders import checkpoint, exists, resolve_output_dir

# Increment this to invalidate the cache when a code change affects token counts.
COUNTING_VERSION = 1

# Up to this many cache misses are selected with a Bloom filter and encoded without a shuffle.
MAX_LISTED_MISSES = FILTER_CAPACITY

_CACHE_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer's ``version`` digest and its token-counting function."""

    version: str
    count: Callable[[pa.Array], np.ndarray]
    ignores_spacing: bool

    @classmethod
    def load(cls, tokenizer_file: str) -> TokenCounter:
        """Load a SentencePiece ``.model`` or a byte-level BPE ``.json``."""
        content = Path(tokenizer_file).read_bytes()
        version = hashlib.sha256(b"%d:%b" % (COUNTING_VERSION, content)).hexdigest()
        if Path(tokenizer_file).suffix == ".model":
            processor = SentencePieceProcessor(model_proto=content)

            def count_sentencepiece_tokens(texts: pa.Array) -> np.ndarray:
                return np.array(
                    [len(processor.encode(text)) for text in texts.to_pylist()]
                )

            return cls(version, count_sentencepiece_tokens, False)
        codec = BpeCodec(tokenizer_file)
        whitespace_ids, normalised_ids = codec.encode(
            pa.array([" a\t\n\v\f\r  b ", "a b"])
        ).to_pylist()

        def count_bpe_tokens(texts: pa.Array) -> np.ndarray:
            return codec.encode(texts).value_lengths().to_numpy()

        return cls(version, count_bpe_tokens, whitespace_ids == normalised_ids)

    def content_digest(self, text: Column) -> Column:
        """Hash the text, first normalising whitespace if this tokenizer ignores spacing."""
        content = trim(collapse_whitespace(text)) if self.ignores_spacing else text
        return unhex(sha2(content, 256))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full ``text`` of each row of ``docs``.

    No special tokens are added. Each distinct text missing from ``cache_dir`` is encoded once and
    its count is appended; without ``cache_dir``, a new cache is created in the shared folder.

    Null or empty texts have 0 bytes and 0 tokens, and long texts are never truncated. Duplicate rows
    and null IDs pass through, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    counter = TokenCounter.load(tokenizer_file)
    folder = f"{resolve_output_dir(spark, cache_dir, 'token-counts')}/tokenizer={counter.version}"
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("digest", counter.content_digest(col("text")))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = checkpoint(texts.select("doc_id", n_bytes, "digest"))

    cached_counts = _read_cache(spark, folder).hint("merge")
    # Checkpoint first, or Spark would join every duplicate to the cache before deduplicating.
    distinct_digests = checkpoint(
        doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    cache_misses = checkpoint(distinct_digests.join(cached_counts, "digest", "anti"))
    if not cache_misses.isEmpty():
        _count_uncached_tokens(texts, cache_misses, counter).write.mode(
            "append"
        ).parquet(folder)

    counts = (
        _read_cache(spark, folder)
        .groupBy("digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return salted_join(doc_digests, counts, ["digest"], "doc_id").drop("digest")


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        *([folder] if exists(spark, folder) else [])
    )


def _count_uncached_tokens(
    texts: DataFrame, cache_misses: DataFrame, counter: TokenCounter
) -> DataFrame:
    """Compute an entry for each cache miss, given its ``digest`` and a representative ``doc_id``."""

    def compute_counts(df: DataFrame) -> DataFrame:
        text = col("text")
        return map_values(
            df, ["digest"], text, lambda batch: [counter.count(batch)], "n_tokens long"
        )

    missing_digests = cache_misses.select("digest").hint("merge")
    if not is_small(cache_misses, MAX_LISTED_MISSES):
        return compute_counts(
            texts.drop("doc_id")
            .dropDuplicates(["digest"])
            .join(missing_digests, "digest")
        )
    # The few Bloom filter false positives are encoded unnecessarily and dropped afterwards.
    counts = compute_counts(IdSet.of(cache_misses, "doc_id").probably_inside(texts))
    return counts.distinct().join(missing_digests, "digest")
