"""Tests for minimal perfect hashing and exact deduplication against previously seen documents."""

import re
from random import Random

import numpy as np
import pytest

from epitally.llm.exact_dedup import (
    DigestIndex,
    drop_duplicate_texts,
    mark_duplicates,
    text_digests,
)
from epitally.llm.perfect_hash import PerfectHash
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_large_documents, make_documents
from tests.measure import measured

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("size", [0, 1, 2, 9, 50_000])
def test_hash_is_perfect_and_minimal(size):
    digests = np.zeros((size, 4), np.uint64)
    digests[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.build(digests)
    assert sorted(perfect_hash.slots(digests)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 3 * size + 64
    assert (perfect_hash.slots(digests + 1) < size).all()


def test_hash_rejects_duplicate_digests():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 4), np.uint64))


def test_keeps_lowest_doc_id_per_text(spark):
    texts = ["a b", "a\tb", "a \r\n b", " a b", "A b", "a\xa0b"]
    texts += [None, "", "x" * 10**6, "a b", "a b", "z"]
    docs = make_documents(spark, texts, [5, 2, 9, 3, 4, 6, 8, 7, 10, 2, None, None])
    marked = mark_duplicates(docs)
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (None, 3, 4, 6, 10)]
    duplicate_rows = [(doc_id, 2, 5, doc_id == 2) for doc_id in (None, 2, 2, 5, 9)]
    expected = [*unique_rows, *duplicate_rows, (7, 7, 2, True), (8, 7, 2, False)]
    assert sorted(collect_sorted_rows(marked, *DECISION_COLUMNS), key=str) == sorted(
        expected, key=str
    )
    assert set(collect_sorted_rows(marked, "known")) == {(True,), (False,)}
    deduplicated = drop_duplicate_texts(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (None, 2, 3, 4, 6, 7, 10)
    ]


def test_mark_duplicates_matches_all_pairs_comparison(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices("ab \t\n\xa0", k=rng.randrange(5))) for _ in range(300)
    ]
    normalized = [re.sub("[ \t-\r]+", " ", text) for text in texts]
    groups = (
        [doc_id for doc_id, other in enumerate(normalized) if other == text]
        for text in normalized
    )
    expected = [
        (doc_id, group[0], len(group), group[0] == doc_id)
        for doc_id, group in enumerate(groups)
    ]
    assert (
        collect_sorted_rows(
            mark_duplicates(make_documents(spark, texts)), *DECISION_COLUMNS
        )
        == expected
    )


def test_saved_index_preserves_canonical_ids_without_false_positives(spark, tmp_path):
    old_docs = make_documents(
        spark, [f"old {n}" for n in range(300)], range(1000, 1300)
    )
    DigestIndex.build(text_digests(old_docs), per_shard=20).save(f"{tmp_path}/index")
    index = DigestIndex.load(spark, f"{tmp_path}/index")
    assert index.n_shards == 15

    new_docs = make_documents(
        spark, ["old 7"] * 150 + [f"new {n // 2}" for n in range(300)]
    )
    expected = [(doc_id, 1007, 150, False) for doc_id in range(150)]
    expected += [
        (doc_id, doc_id - doc_id % 2, 2, doc_id % 2 == 0) for doc_id in range(150, 450)
    ]
    assert (
        collect_sorted_rows(mark_duplicates(new_docs, index), *DECISION_COLUMNS)
        == expected
    )

    query_digests = text_digests(
        make_documents(spark, ["old 7", "new 3", *map(str, range(40))])
    )
    actual = index.extended(text_digests(new_docs)).look_up(query_digests, per_task=1)
    assert [
        keep_id for _, keep_id in collect_sorted_rows(actual, "doc_id", "winner")
    ] == [1007, 156] + [None] * 40


def test_retained_texts_are_not_shuffled(spark):
    docs, total_bytes = make_large_documents(spark)
    with measured(spark) as metrics:
        assert drop_duplicate_texts(docs).toArrow().num_rows == 190
    assert metrics["shuffleWriteBytes"] < total_bytes / 4


def test_empty_input_returns_no_rows(spark):
    assert mark_duplicates(make_documents(spark, [])).isEmpty()
