"""Queries that apply each operator to the stored tables, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as
``<name>.parquet``. Reports include digests of large results so that two runs can be compared
cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from epitally.llm.bpe import round_trip
from epitally.llm.collocations import PHRASES_PER_LANGUAGE, score_phrases, top_phrases
from epitally.llm.decontamination import find_contamination
from epitally.llm.embedding_dedup import group_embeddings
from epitally.llm.exact_dedup import mark_duplicates
from epitally.llm.identifiers import PII_KINDS
from epitally.llm.jaccard_join import near_duplicate_groups
from epitally.llm.language import LanguageModel, identify_languages
from epitally.llm.main_text import extract_main_text
from epitally.llm.personal_data import DISCOVERED_KIND, find_personal_data
from epitally.llm.phrase_index import PhraseIndex
from epitally.llm.projection_trees import Forest
from epitally.llm.revisits import resolve_revisits
from epitally.llm.spelling_variants import group_variants, word_occurrences
from epitally.llm.token_counts import count_tokens
from epitally.llm.toxicity import ToxicityModel, score_toxicity
from epitally.llm.warc import read_warc_files
from epitally.storage.files import write_issue_report, overwrite_parquet
from epitally.storage.folders import resolve_output_dir

TOKENIZER_NAME = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_tokenizer() -> str:
    """Return the default tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def crawl_revisits(
    spark: SparkSession, warc_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve not-modified WARC revisit records to full responses and report corrupt records."""
    out_dir = resolve_output_dir(spark, out_dir, "crawl")
    records = overwrite_parquet(
        read_warc_files(spark, warc_dir), f"{out_dir}/records.parquet"
    )
    corrupt_records = records.filter("problem IS NOT NULL").select(
        "file", "offset", "problem"
    )
    write_issue_report(corrupt_records, out_dir, "damaged_records")
    return resolve_revisits(records)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = round_trip(
        read_corpus_table(spark, data_dir), tokenizer_file or default_tokenizer()
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, and spans formatted as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    base_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        _list_digest(format_spans(base_spans), ",").alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    marked = mark_duplicates(read_corpus_table(spark, data_dir))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans. Training holds out one of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    spans = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return score_toxicity(
        docs, ToxicityModel.fit(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_corpus_table(spark, data_dir)
    counts = count_tokens(docs, tokenizer_file or default_tokenizer(), cache_dir)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the items matched."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir))
    return find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (size("hit_positions") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. Training holds out one of four folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    spans = transform(
        "spans", lambda span: concat_ws(":", span.lang, span.start, span.end)
    )
    return identify_languages(docs, LanguageModel.fit(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join(spans, ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85% over 4-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicate_groups(docs, shingle_words=4, min_percent=85)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word to its more frequent spelling at edit distance 1, if any."""
    return group_variants(word_occurrences(read_corpus_table(spark, data_dir)))


def collocations(
    spark: SparkSession, data_dir: str, per_language: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """Return the highest-scoring collocations of two to four words in each language."""
    return top_phrases(score_phrases(read_corpus_table(spark, data_dir)), per_language)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and group, marking one per group as kept."""
    return group_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), Forest(min_cosine)
    )


def _list_digest(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
