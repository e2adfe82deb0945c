"""Tests for phrase search and benchmark contamination, checked against brute-force scans."""

from collections import Counter
from random import Random

import pytest

from epitally.llm.decontamination import find_contamination
from epitally.llm.phrase_index import PhraseIndex
from epitally.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents
from tests.measure import measured


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_sliding_window_scan(spark, monkeypatch, may_broadcast):
    monkeypatch.setattr(joins, "is_small", lambda *_: may_broadcast)
    rng = Random(11)
    texts, items = (
        [rng.choices("aaabbc", k=rng.randrange(length_limit)) for _ in range(count)]
        for length_limit, count in ((50, 80), (8, 12))
    )
    expected = []
    for doc_id, words in enumerate(texts):
        hits = {
            (item_id, pos + offset)
            for item_id, terms in enumerate(items)
            for window in (
                terms[start : start + 5] for start in range(max(len(terms) - 4, 1))
            )
            for pos in range(len(words))
            if words[pos : pos + len(window)] == window
            for offset in range(len(window))
        }
        positions = {pos for _, pos in hits}
        item_ids = {item_id for item_id, _ in hits}
        expected.append((doc_id, len(words), sorted(positions), sorted(item_ids)))
    index = PhraseIndex.build(make_documents(spark, map(" ".join, texts)))
    actual = find_contamination(
        index, make_benchmark(spark, map(" ".join, items)), window_words=5
    )
    assert collect_sorted_rows(actual) == expected


def test_proximity_search_on_saved_index(spark, tmp_path):
    texts = [
        f"the {words} old mill" for words in ("rare", "rare and", "rare a b c", "")
    ]
    PhraseIndex.build(make_documents(spark, texts), f"{tmp_path}/index")
    queries = spark.sql(
        "SELECT 7 AS phrase_id, array('the', 'rare', 'old', 'mill') AS terms"
    )
    actual = PhraseIndex.load(spark, f"{tmp_path}/index").search(queries, slop=2)
    assert collect_sorted_rows(actual) == [
        (7, 0, [0, 1, 2, 3], 0),
        (7, 1, [0, 1, 3, 4], 1),
    ]


def test_proximity_search_matches_scan_anchored_on_rarest_term(spark):
    rng, slop = Random(12), 2
    texts = [rng.choices("aaaabbbccd", k=30) for _ in range(25)]
    phrases = ["dab", "acca", "bdd", "c"]
    counts = Counter(word for text in texts for word in text)
    shifts = sorted(range(-slop, slop + 1), key=abs)
    expected = []
    for phrase in phrases:
        anchor = min(range(len(phrase)), key=lambda offset: counts[phrase[offset]])
        for doc_id, text in enumerate(texts):
            words = dict(enumerate(text))
            for start in (
                pos - anchor for pos in words if words[pos] == phrase[anchor]
            ):
                term_shifts = [
                    next(
                        (shift for shift in shifts if words.get(pos + shift) == term),
                        None,
                    )
                    for pos, term in enumerate(phrase, start)
                ]
                if None not in term_shifts:
                    positions = [
                        pos + shift for pos, shift in enumerate(term_shifts, start)
                    ]
                    expected.append(
                        (phrase, doc_id, positions, max(map(abs, term_shifts)))
                    )
    queries = make_documents(spark, phrases).selectExpr(
        "text AS phrase_id", "split(text, '') AS terms"
    )
    index = PhraseIndex.build(make_documents(spark, map(" ".join, texts)))
    assert collect_sorted_rows(index.search(queries, slop)) == sorted(expected)


def test_search_avoids_full_index_scan(spark):
    word_expr = "concat('w', int(pow(50000, pmod(hash(id, at), 9973) / 9973)))"
    text_expr = (
        f"array_join(transform(sequence(1, 500), at -> {word_expr}), ' ') AS text"
    )
    docs = spark.range(2000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    index = PhraseIndex.build(docs)
    phrase = docs.filter("doc_id = 7").first().text.split()[100:104]
    queries = spark.sql("SELECT 1 AS phrase_id, :terms AS terms", {"terms": phrase})
    with measured(spark) as metrics:
        assert collect_sorted_rows(index.search(queries)) == [
            (1, 7, [100, 101, 102, 103], 0)
        ]
        assert collect_sorted_rows(index.lengths().select("n_words").distinct()) == [
            (500,)
        ]
    assert metrics["inputRecords"] < index.postings.count() / 3


def test_empty_corpus_returns_no_rows(spark):
    index = PhraseIndex.build(make_documents(spark, []))
    assert find_contamination(index, make_benchmark(spark, ["old mill"])).isEmpty()


def test_handles_edge_case_rows(spark):
    texts = [
        "Old_MILL!",
        None,
        "",
        "ÉTÉ x",
        "été x",
        "été x",
        "w " * 200_000 + "old mill",
    ]
    index = PhraseIndex.build(make_documents(spark, texts, [None, 1, 2, 3, 4, 4, 5]))
    items = ["old mill", "old mill", "OLD, mill", "éTé X", None, "?"]
    items = make_benchmark(spark, items, [1, 1, 2, None, 3, 4])
    assert collect_sorted_rows(find_contamination(index, items)) == [
        (None, 2, [0, 1], [1, 2]),
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 2, [], []),
        (4, 2, [0, 1], []),
        (5, 200_002, [200_000, 200_001], [1, 2]),
    ]
    uncontaminated = find_contamination(index, make_benchmark(spark, []))
    assert collect_sorted_rows(uncontaminated, "hit_positions") == [([],)] * 6
