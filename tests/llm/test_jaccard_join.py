"""Tests for the PartEnum signature guarantee and the Jaccard join against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import seating, signature_groups
from epitally.llm.arrays import lengths_to_offsets
from epitally.llm.jaccard_join import jaccard_join, near_duplicate_groups
from epitally.llm.partenum import PartEnum
from epitally.llm.set_comparison import SetComparison
from epitally.llm.shingles import ShingleDictionary, ShingleSets
from epitally.storage.folders import checkpoint
from tests.compare import collect_sorted_rows
from tests.llm.texts import make_documents, random_words
from tests.measure import measured


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(3))
    return words


def make_varied_texts() -> list[str]:
    """Generate near-threshold clusters of varying text length, a large cluster, a chain and boilerplate."""
    rng, texts = Random(13), []
    for length in [1, 2, 5, 9, 14, 23, 37, 60, 95, 150, 400]:
        words = random_words(rng, length)
        texts += [
            apply_random_edits(rng, words, rng.randrange(2 + length // 20))
            for _ in range(8)
        ]
    words, boilerplate = random_words(rng, 90), random_words(rng, 60)
    texts += [apply_random_edits(rng, words, rng.randrange(6)) for _ in range(110)]
    texts += [boilerplate + random_words(rng, rng.randrange(25)) for _ in range(50)]
    chain = random_words(rng, 260)
    texts += [chain[start : start + 70] for start in range(0, 190, 5)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def compute_reference_pairs(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int, int, int]]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = (
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in pairs
    )
    return [pair for pair in overlaps if pair[2] and 100 * pair[2] >= percent * pair[3]]


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_shared_signatures_exceed_drop_budget_at_threshold(percent):
    rng = np.random.default_rng(14)
    scheme = PartEnum(percent)
    for union_size in [*range(1, 150), *range(150, 3000, 61)] * 3:
        hashes = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
        # Evenly spaced differences are the worst case because they affect the most groups.
        differences = np.linspace(
            0, union_size - 1, union_size * (100 - percent) // 100
        ).astype(int)
        split_index = rng.choice([0, len(differences) // 2])
        deletions = np.split(rng.permutation(differences), [split_index])
        sets = [np.delete(hashes, indices) for indices in deletions]
        signatures = scheme.sign(
            ShingleSets(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
        )
        shared = np.intersect1d(
            *(signatures.values[signatures.owners == set_id] for set_id in (0, 1))
        )
        band = np.searchsorted(scheme.tops, min(map(len, sets)))
        in_band = np.isin(signatures.values, shared) & (signatures.bands == band)
        assert in_band.sum() // 2 > signatures.spares[in_band].max()


def test_unrelated_texts_rarely_share_signatures():
    rng = Random(15)
    texts = [" ".join(random_words(rng, rng.randrange(5, 300))) for _ in range(2000)]
    signatures = PartEnum(80).sign(ShingleSets.of(pa.array(texts), 5)).values
    assert len(signatures) - len(np.unique(signatures)) <= 10


def test_join_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(seating, "VISITORS_PER_LANE", 30)
    texts = make_varied_texts()
    pairs = compute_reference_pairs(texts, 3, 80)
    canonical_ids = {
        right: left
        for left, right, overlap, union in reversed(pairs)
        if overlap == union
    }
    result = jaccard_join(make_documents(spark, texts), 3, 80, block_shingles=3000)
    assert collect_sorted_rows(result.links) == [
        pair for pair in pairs if not canonical_ids.keys() & pair[:2]
    ]
    representatives = [
        (doc_id, canonical_ids.get(doc_id, doc_id)) for doc_id in range(len(texts))
    ]
    assert (
        collect_sorted_rows(result.members, "doc_id", "representative")
        == representatives
    )


@pytest.mark.parametrize("crowd_sampling", [3, 10**9])
def test_groups_match_reference_connected_components(
    spark, monkeypatch, crowd_sampling
):
    monkeypatch.setattr(signature_groups, "CROWD_SAMPLING", crowd_sampling)
    texts = make_varied_texts()
    labels = np.arange(len(texts))
    for left, right, _, _ in compute_reference_pairs(texts, 4, 85):
        labels[labels == labels[[left, right]].max()] = labels[[left, right]].min()
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), 4, 85, block_shingles=3000
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(labels)
    )


def test_near_duplicates_and_templated_pages_need_about_one_block_assignment_each(
    spark, monkeypatch
):
    assignment_counts = []
    original_links = SetComparison.links

    def spy_links(comparison, texts, assignments):
        assignment_counts.append(assignments.count())
        return original_links(comparison, texts, assignments)

    monkeypatch.setattr(SetComparison, "links", spy_links)
    rng = Random(16)
    template = random_words(rng, 150)
    suffixes = [random_words(rng, 3 if i < 1000 else 45) for i in range(2000)]
    docs = make_documents(spark, [" ".join(template + suffix) for suffix in suffixes])
    groups_df = near_duplicate_groups(docs, block_shingles=10_000)
    assert collect_sorted_rows(groups_df, "component_id") == [
        (0 if i < 1000 else i,) for i in range(2000)
    ]
    assert sum(assignment_counts) < 2100


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(Random(17), 100_000))
    texts = [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        "a b",
        "alone",
    ]
    docs = make_documents(spark, texts, [1, 2, 3, 5, 4, 4, 6, 7, 9, 8, None, None])
    actual = collect_sorted_rows(near_duplicate_groups(docs))
    assert actual == [
        (None, 1, None),
        (None, 1, 4),
        *[(doc_id, 0, doc_id) for doc_id in (1, 2, 3)],
        *[(doc_id, 1, 4) for doc_id in (4, 4, 5)],
        *[(doc_id, 1, doc_id) for doc_id in (6, 7)],
        (8, 99_997, 8),
        (9, 99_996, 8),
    ]


def test_dictionary_encoding_preserves_set_sizes_and_overlap():
    rng = np.random.default_rng(7)
    pool = rng.integers(2**40, 2**64, 60, np.uint64)
    sets = [np.unique(rng.choice(pool, size)) for size in (1, 5, 30, 30, 50, 200)]
    for sample in ([], sets[1:4]):
        dictionary = ShingleDictionary(sample)
        reordered = ShingleDictionary(sample[::-1])
        for left, right in combinations(sets, 2):
            decoded_left, decoded_right = map(
                dictionary.expand, (dictionary.abridge(left), reordered.abridge(right))
            )
            assert (len(decoded_left), len(decoded_right)) == (len(left), len(right))
            assert len(np.intersect1d(decoded_left, decoded_right)) == len(
                np.intersect1d(left, right)
            )


def test_dictionary_encoding_reduces_shuffle_for_shared_passages(spark, monkeypatch):
    def run_comparison() -> tuple[list[tuple], int]:
        with measured(spark) as metrics:
            pairs = collect_sorted_rows(
                SetComparison(5, 80, True).team_links(*texts_and_assignments)
            )
        return pairs, metrics["shuffleWriteBytes"]

    rng, captured_dfs = Random(19), []
    template = random_words(rng, 500)
    passages = [random_words(rng, 25) for _ in range(30)]
    docs = make_documents(
        spark, [" ".join(sum(rng.sample(passages, 5), template)) for _ in range(400)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            SetComparison, "team_links", lambda _, *dfs: captured_dfs.extend(dfs)
        )
        jaccard_join(docs, block_shingles=10_000)
    texts_and_assignments = list(map(checkpoint, captured_dfs))
    pairs, encoded_bytes = run_comparison()
    monkeypatch.setattr(seating, "SEATS_PER_TEXT", 10**6)
    expected, full_text_bytes = run_comparison()
    assert pairs == expected and len(pairs) > 100
    assert encoded_bytes < full_text_bytes / 2


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
