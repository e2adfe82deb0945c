"""Tests for reports on the sample tables against SQL, the tokenizer library and held-out labels."""

import hashlib
import re
from html import unescape

import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

from epitally.llm import queries, queries_sql
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.test_personal_data import PII_PATTERNS, reference_matches

SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.contamination_report: queries_sql.CONTAMINATION_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
    queries.spelling_variants: queries_sql.SPELLING_VARIANTS_SQL,
    queries.collocations: queries_sql.COLLOCATIONS_SQL,
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES_SQL,
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir).fillna(""), "doc_id", "text"
    )


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_sql(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), sample_dir, SQL_BY_QUERY[report])


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    expected = []
    for doc_id, text in texts:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(decoded),
            )
        )
    assert collect_sorted_rows(queries.token_digests(spark, sample_dir)) == expected


def test_personal_data_report(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = ",".join(":".join(map(str, span)) for span in reference_matches(text))
        expected.append((doc_id, *map(spans.count, PII_PATTERNS), sha256(spans), spans))
    assert (
        collect_sorted_rows(queries.personal_data_report(spark, sample_dir)) == expected
    )


def test_token_count_report(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for _, text in texts
    ]
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts, counts)
    ]
    assert (
        collect_sorted_rows(queries.token_count_report(spark, sample_dir)) == expected
    )
    assert min(counts) <= 2048 < max(counts)


def test_page_texts_match_article_element_blocks(spark, samples):
    data_dir, expected = str(samples / "sf0.1"), []
    for page_id, html in collect_sorted_rows(
        queries.read_corpus_table(spark, data_dir, "pages"), "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:h1|p|br)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted_rows(
            queries.page_texts(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_held_out_accuracy(spark, samples):
    def compute_accuracy(report, table: str, is_correct_expr: str) -> float:
        data_dir = str(samples / "sf0.01")
        labels_df = queries.read_corpus_table(spark, data_dir, table)
        held_out_df = (
            report(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
        )
        return held_out_df.agg(avg(expr(f"int({is_correct_expr})"))).first()[0]

    assert (
        compute_accuracy(queries.language_predictions, "documents", "lang_pred = lang")
        > 0.98
    )
    assert (
        compute_accuracy(queries.toxicity_scores, "labels", "predicted = toxic") > 0.97
    )
