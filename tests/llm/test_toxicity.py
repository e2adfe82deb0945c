"""Tests for CRF inference against brute force, and for toxicity scoring on synthetic insults."""

import re
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest

from epitally.llm.crf import forward_backward
from epitally.llm.toxicity import ToxicityModel, score_toxicity
from epitally.llm.words import Words
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents, random_words

INSULTS = ["grobnar", "grobnik", "grobnult", "grobnesh", "zuxxel"]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force(coupling):
    offsets = np.array([0, 0, 1, 8, 10, 10, 19])
    emissions = np.random.default_rng(4).normal(-1, 3, offsets[-1])
    marginals, pair_marginals = forward_backward(emissions, coupling, offsets)
    for start, stop in pairwise(offsets):
        tags = np.array(list(product((0, 1), repeat=stop - start)))
        pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ emissions[start:stop] + coupling * pairs.sum(axis=1))
        np.testing.assert_allclose(
            marginals[start:stop], weights @ tags / weights.sum()
        )
        np.testing.assert_allclose(
            pair_marginals[start:stop], weights @ pairs / weights.sum()
        )


def make_labelled_texts() -> tuple[list[str], list[tuple]]:
    """Generate texts and labels, with two consecutive insults in every fourth text."""
    rng, texts, labels = Random(5), [], []
    for doc_id in range(400):
        prefix, suffix = (
            " ".join(random_words(rng, rng.randint(5, 40))) for _ in range(2)
        )
        insult = " ".join(rng.choices(INSULTS, k=2)) if doc_id % 4 == 0 else ""
        span = (len(prefix) + 1, len(prefix) + 1 + len(insult))
        texts.append(f"{prefix} {insult} {suffix}")
        labels.append((doc_id, int(doc_id % 4 == 0), [span] if insult else []))
    return texts, labels


@pytest.mark.parametrize("columns", [("doc_id", "toxic"), ("doc_id", "toxic", "spans")])
def test_predicts_labels_and_spans_for_held_out_texts(spark, columns):
    texts, labels = make_labelled_texts()
    train_df = spark.createDataFrame(
        [*labels[:300], labels[0], (None, 1, None), (301, None, None)],
        "doc_id long, toxic int, spans array<struct<start: int, end: int>>",
    )
    docs = make_documents(spark, texts)
    model = ToxicityModel.fit(
        docs, train_df.coalesce(1).select(*columns), sample_docs=150
    )
    assert model.chain.coupling > 0
    actual = collect_sorted_rows(score_toxicity(docs.filter("doc_id >= 300"), model))
    actual = [
        (doc_id, int(score >= 0.5), [span[:2] for span in spans])
        for doc_id, score, spans in actual
    ]
    assert actual == labels[300:]

    edge_cases = [
        None,
        "",
        "123",
        " ".join(random_words(Random(6), 100_000)),
        "🏥 kalo GROBNOZ grobnip mita",
    ]
    scored = collect_sorted_rows(
        score_toxicity(make_documents(spark, edge_cases, [None, 1, 1, 2, 3]), model)
    )
    assert [score >= 0.5 for _, score, _ in scored] == [False] * 4 + [True]
    assert [span[:2] for span in scored[-1][2]] == [(7, 22)]


def reference_toxicity_result(text: str, model: ToxicityModel) -> tuple:
    """Compute the expected score and spans by enumerating all tag sequences with per-word odds."""
    words = list(re.finditer(r"\w+", text))
    unary_probs = model.marginals(Words.of([word[0] for word in words]))
    tags = np.array(list(product((0, 1), repeat=len(words))))
    pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
    weights = np.where(tags, unary_probs, 1 - unary_probs).prod(axis=1) * np.exp(
        model.chain.coupling * pairs
    )
    marginals = weights @ tags / weights.sum()
    features = [1, np.log(marginals @ marginals + 0.01), np.log1p(len(words) / 100)]
    score = 1 / (1 + np.exp(-model.calibration @ features))
    runs = groupby(range(len(words)), lambda i: marginals[i] >= 0.5)
    spans = [
        (
            words[run[0]].start(),
            words[run[-1]].end(),
            pytest.approx(marginals[run].mean()),
        )
        for run in (list(run) for is_toxic, run in runs if is_toxic)
    ]
    return pytest.approx(score), spans


def test_scores_and_spans_match_brute_force(spark):
    rng = Random(7)
    docs = make_documents(spark, make_labelled_texts()[0][:80])
    model = ToxicityModel.fit(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    words = [*INSULTS[:2], "grobnoz", "zuxxa", *random_words(rng, 12)]
    texts = [", ".join(rng.choices(words, k=1 + n % 10)) for n in range(50)]
    actual = collect_sorted_rows(score_toxicity(make_documents(spark, texts), model))
    assert actual == [
        (doc_id, *reference_toxicity_result(text, model))
        for doc_id, text in enumerate(texts)
    ]
    assert {score >= 0.5 for _, score, _ in actual} == {False, True}


@pytest.mark.parametrize("texts", [[], [None, "kalo mita"]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, texts):
    docs = make_documents(spark, texts)
    model = ToxicityModel.fit(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    scores = [score for _, score, _ in collect_sorted_rows(score_toxicity(docs, model))]
    assert [0 <= score < 0.5 for score in scores] == [True] * len(texts)


def test_conflicting_labels_resolve_to_toxic(spark):
    docs = make_documents(spark, make_labelled_texts()[0][:80])
    baseline, conflicting = (
        collect_sorted_rows(
            score_toxicity(
                docs, ToxicityModel.fit(docs, docs.selectExpr("doc_id", label_expr))
            )
        )
        for label_expr in (
            "int(doc_id % 4 = 0) toxic",
            "explode(array(0, int(doc_id % 4 = 0))) toxic",
        )
    )
    assert conflicting == baseline and baseline[0][1] >= 0.5
