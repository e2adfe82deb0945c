"""Tests for the corpus pipeline, using synthetic documents that trigger each stage's filter."""

from random import Random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents, random_words


def write_corpus(spark, folder, docs, benchmark_texts) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = make_documents(spark, benchmark_texts).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(18)
    clean, other, benchmark_text = (
        " ".join(random_words(rng, length)) for length in (30_000, 80, 12)
    )
    foreign = " ".join(random_words(rng, 80, "bb"))
    texts = [
        None,
        "123 ...",
        clean,
        clean,
        clean.replace(" ", "\n"),
        f"{clean} more",
        other,
    ]
    texts += [f"{foreign} {benchmark_text.upper()}", f"{other} {foreign}", "kalo mita"]
    languages = ["aa"] * 7 + ["bb", None, "aa"]
    docs = make_documents(
        spark, texts, [0, 1, 2, 2, 3, 4, 5, 6, 7, None], lang=languages
    )
    docs = docs.withColumn("a.b", create_map(lit("k"), "doc_id"))
    data_dir = write_corpus(spark, tmp_path, docs, [benchmark_text])
    result_df = corpus_pipeline.run(spark, data_dir, tmp_path / "out")

    expected_ids_by_stage = [
        [2, 2, 3, 4, 5, 6, 7],
        [2, 4, 5, 6, 7],
        [2, 5, 6, 7],
        [2, 5, 7],
    ]
    for (stage_name, _), ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}.parquet")
        assert stage_df.dtypes == docs.dtypes
        assert collect_sorted_rows(stage_df, "doc_id") == [
            (doc_id,) for doc_id in (None, *ids)
        ]
    assert collect_sorted_rows(result_df.filter("n_tokens > 0"), "doc_id") == [
        (None,),
        (2,),
        (5,),
        (7,),
    ]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.drop_exact_duplicates, [1, 3]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 2, 3, 3]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_nulls_and_duplicates(spark, tmp_path, stage, ids):
    docs = make_documents(
        spark, [None, None, "", "kalo mita", "kalo mita"], [None, 1, 2, 3, 3]
    )
    result_df = stage(
        spark, docs, write_corpus(spark, tmp_path, docs, ["kalo mita", None])
    )
    assert collect_sorted_rows(result_df, "doc_id") == [(doc_id,) for doc_id in ids]


def test_language_filter_keeps_texts_with_letters_when_labels_are_missing(spark):
    docs = make_documents(spark, ["kalo", "42"], lang=[None, None])
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "text"
    ) == [("kalo",)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, make_documents(spark, [], lang=[]), [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
