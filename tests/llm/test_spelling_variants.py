"""Tests for spelling variant detection against a brute-force reference, using synthetic words."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from epitally.llm import chunk_join
from epitally.llm.chunk_join import find_one_edit_pairs
from epitally.llm.spelling_variants import group_variants, word_occurrences
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variant_groups(counts: Counter) -> list[tuple]:
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbors = {
        word: [other for other in words if is_one_edit_apart(word, other)]
        for word in words
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-words[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and words[best] >= 2 * words[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            words.get(parents[word]),
        )
        for word, n in words.items()
    )


def collect_variant_groups(spark, texts, **options) -> list[tuple]:
    return collect_sorted_rows(
        group_variants(word_occurrences(make_documents(spark, texts)), **options)
    )


@pytest.mark.parametrize("max_bucket_words", [3, 1000])
def test_pairs_match_brute_force(spark, max_bucket_words):
    rng = Random(1)
    words = {"".join(rng.choices("aé𝔸", k=rng.randint(0, 9))) for _ in range(900)}
    expected = [
        pair
        for pair in combinations(sorted(words, key=lambda word: (len(word), word)), 2)
        if is_one_edit_apart(*pair)
    ]
    words_df = make_documents(spark, words).selectExpr("text AS word")
    pairs_df = find_one_edit_pairs(words_df, max_bucket_words)
    assert collect_sorted_rows(pairs_df, "one.word", "other.word") == sorted(expected)


def test_bucket_size_is_bounded_for_words_with_common_prefix(spark, monkeypatch):
    max_bucket_sizes = []
    original_verified = chunk_join._verified

    def spy_verified(entries):
        max_bucket_sizes.append(
            entries.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_verified(entries)

    monkeypatch.setattr(chunk_join, "_verified", spy_verified)
    words = ["over" + "".join(suffix) for suffix in product("abcdef", repeat=4)]
    pairs_df = find_one_edit_pairs(
        make_documents(spark, words).selectExpr("text AS word"), 50
    )
    assert pairs_df.count() == len(words) * 4 * 5 // 2
    assert max(max_bucket_sizes) <= 50


def test_groups_match_reference_implementation(spark):
    rng = Random(2)
    counts = Counter()
    for _ in range(300):
        word = "".join(rng.choices("aö", k=rng.randint(4, 8)))
        counts[word] = int(2 ** rng.uniform(0, 8))
    texts = [" ".join([word] * n) for word, n in counts.items()]
    expected = reference_variant_groups(counts)
    assert any(parent != root for _, parent, root, *_ in expected if parent)
    assert collect_variant_groups(spark, texts) == expected


def test_handles_long_chains_ties_and_edge_case_rows(spark):
    chain_counts = {
        "aaaaa": 3,
        "baaaa": 6,
        "bbaaa": 12,
        "bbbaa": 24,
        "bbbba": 48,
        "bbbbb": 96,
    }
    tie_counts = {"xxxxÉ": 3, "xxxxé": 6, "xxxxz": 6, "xxxx": 50, "xxxxy": 2}
    long_word_counts = {"q" * 100_000: 3}
    texts = [
        None,
        "",
        "AAAAA-aaaaa7aAaAa",
        *(word for word, n in tie_counts.items() for _ in range(n)),
    ]
    texts += [
        f"{word}\n" * n
        for word, n in (chain_counts | long_word_counts).items()
        if word != "aaaaa"
    ]
    actual = collect_variant_groups(spark, texts)
    assert ("aaaaa", "baaaa", "bbbbb", 3, 1, 6) in actual
    assert ("xxxxÉ", "xxxxz", "xxxxz", 3, 2, 6) in actual
    assert ("q" * 100_000, None, "q" * 100_000, 3, 0, None) in actual
    assert [
        row for row in actual if row[0] not in long_word_counts
    ] == reference_variant_groups(Counter(chain_counts | tie_counts))


def test_empty_input_returns_no_rows(spark):
    assert collect_variant_groups(spark, []) == []


def test_min_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        collect_variant_groups(spark, [], min_ratio=1)
