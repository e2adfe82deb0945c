"""Training corpus preparation pipeline, from raw documents to token ids.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from epitally.cli import main
from epitally.llm.bpe import round_trip
from epitally.llm.decontamination import find_contamination
from epitally.llm.exact_dedup import drop_duplicate_texts
from epitally.llm.jaccard_join import near_duplicate_groups
from epitally.llm.language import LanguageModel, identify_languages
from epitally.llm.phrase_index import PhraseIndex
from epitally.llm.queries import default_tokenizer, read_corpus_table
from epitally.operators.id_sets import IdSet
from epitally.storage.folders import resolve_output_dir, materialize_to_parquet

# Bilingual texts meet this threshold; texts in an unknown language or a mix of many do not.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mainly in a corpus language.

    The model is trained on the documents' ``lang`` labels. If there are none, all texts with
    letters are kept. Rows are scored independently, regardless of length, duplicates or null ids.
    """
    model = LanguageModel.fit(docs)
    min_score = MIN_LANGUAGE_SCORE if model.is_trained else 0
    rows = docs.select(struct("*").alias("row"), "text")
    scored = identify_languages(rows, model, keep=["row"])
    return scored.filter((size("spans") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the row with the lowest id.

    Null and empty texts are equal, long texts are compared in full, and identical rows collapse
    to one. A row with a null id is kept only if no row with the same text has an id.
    """
    return drop_duplicate_texts(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Rows with no words or a null id are not clustered and are always kept. Rows that share an id
    are kept or dropped together. All shingles are compared, regardless of text length.
    """
    duplicates = near_duplicate_groups(docs).filter("doc_id != component_id")
    return IdSet.of(duplicates, "doc_id").outside(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Rows with the same id (including null) are kept or dropped together. Texts that are null or
    have no words are kept. Matches count at any position, regardless of text length.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    matches = find_contamination(PhraseIndex.build(docs), benchmark)
    return IdSet.of(matches.filter("size(hit_positions) > 0"), "doc_id").outside(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens`` for each input row.

    Null or empty texts have no tokens. Long texts are not truncated, and duplicates are preserved.
    """
    encoded = round_trip(docs, default_tokenizer())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's output is materialized to a new table under ``out_dir`` (the shared directory by
    default) and read back by the next stage.
    """
    output_path = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), name, f"{output_path}/{name}.parquet"
        )
    return docs


if __name__ == "__main__":
    main(commands=[run])
