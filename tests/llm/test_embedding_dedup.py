"""Tests for embedding deduplication, checked against an all-pairs comparison of synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from epitally.llm import embedding_dedup
from epitally.llm.embedding_dedup import group_embeddings
from epitally.llm.projection_trees import Forest
from tests.compare import collect_sorted_rows

EMBEDDING_DIM = 32


def make_embeddings(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    conflicting_columns = dict.fromkeys(
        ("id", "vector", "serial", "digest", "n_links", "kept"), lit("x")
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(conflicting_columns)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Randomly rotate each unit vector so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_reference_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    labels = np.arange(len(vectors))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(vectors)).min(axis=1))
    ).any():
        labels = new_labels
    return [
        (i, adjacency[i].sum() - 1, labels[i], labels[i] == i)
        for i in range(len(vectors))
    ]


@pytest.mark.parametrize("common_direction", [0, 1.2])
def test_finds_only_pairs_meeting_similarity_threshold(spark, common_direction):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(
        rng.normal(size=(1500, EMBEDDING_DIM)) + common_direction
    )
    rotated = [
        rotate_vectors(rng, originals[:1000], 0.950001),
        rotate_vectors(rng, originals[1000:], 0.949999),
    ]
    vectors = np.concatenate([originals, *rotated])
    forest = Forest(recall=0.99, leaf_size=128)
    actual = np.array(
        collect_sorted_rows(group_embeddings(make_embeddings(spark, vectors), forest))
    )[:, 1]
    expected = np.array(compute_reference_groups(vectors))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() >= 0.98 * 2000


def test_large_duplicate_clusters_are_counted_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparisons = []
    original_compare_leaves = embedding_dedup.compare_leaves

    def spy_compare_leaves(leaf_assignments, min_cosine):
        comparisons.append(original_compare_leaves(leaf_assignments, min_cosine))
        return comparisons[-1]

    monkeypatch.setattr(embedding_dedup, "compare_leaves", spy_compare_leaves)
    rng = np.random.default_rng(2)
    tight_centre, loose_centre, duplicate_vector = normalize_vectors(
        rng.normal(size=(3, 1, EMBEDDING_DIM))
    )
    tight_cluster = rotate_vectors(rng, tight_centre.repeat(900, axis=0), 0.999)
    vector_groups = [
        tight_cluster,
        tight_cluster[:50],
        rotate_vectors(rng, tight_centre.repeat(20, axis=0), 0.951),
        rotate_vectors(rng, loose_centre.repeat(150, axis=0), 0.98),
        duplicate_vector.repeat(700, axis=0),
        rotate_vectors(rng, duplicate_vector.repeat(3, axis=0), 0.96),
        rng.normal(size=(400, EMBEDDING_DIM)),
    ]
    vectors = rng.permutation(np.concatenate(vector_groups))
    forest = Forest(recall=0.999999, leaf_size=100)
    assert collect_sorted_rows(
        group_embeddings(make_embeddings(spark, vectors), forest)
    ) == compute_reference_groups(vectors)
    assert comparisons[0].agg(F.sum("links")).first()[0] < 900 * 900 / 5


def test_handles_edge_case_rows(spark):
    chain = [[np.cos(angle), np.sin(angle)] for angle in (0, 0.3, 0.6)]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 0]]
    high_dim_vector = [1.0] * 50_000
    rows = [
        *zip((3, 2, 1), chain),
        *enumerate(invalid_vectors * 2, start=10),
        (None, chain[0]),
        (30, [1e300, 0, 0]),
        (31, [1e-300, 0, 0]),
        (32, [1e-300, -0.0, 0]),
        (40, [-1, 0]),
        (40, [-1, 0]),
        (50, high_dim_vector),
        (51, [2.0, *high_dim_vector[1:]]),
    ]
    ids, vectors = zip(*rows)
    assert collect_sorted_rows(
        group_embeddings(make_embeddings(spark, vectors, ids))
    ) == [
        (None, 0, None, True),
        *[(1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
        *[(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)],
        *[(40, 1, 40, True), (40, 1, 40, True), (50, 1, 50, True), (51, 1, 50, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(make_embeddings(spark, [])).isEmpty()


def test_vectors_near_split_plane_are_assigned_to_both_children():
    vectors = pa.array(
        list(np.random.default_rng(3).normal(size=(4000, EMBEDDING_DIM)))
    )
    roots, forest = np.arange(4000), Forest()
    n_assignments = sum(
        len(rows) for rows, _ in forest.descend(vectors, roots, np.ones(4000, int))
    )
    assert n_assignments / 4000 == pytest.approx(2 / forest.shrinkage, abs=0.015)
    assert forest.trees_for(20) > forest.trees_for(5) > forest.trees_for(0) == 1
