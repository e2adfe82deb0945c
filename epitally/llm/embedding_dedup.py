"""Group near-duplicate embeddings using a forest of random-projection spill trees.

Identical vectors are deduplicated first. Each distinct vector traverses every tree until its node
is small enough, vectors within a leaf are compared exactly, and the resulting links are merged into
connected components. Node sizes are computed over all rows, so trees grow deeper in dense regions,
and more trees are added to offset the recall lost to that depth.

Hyperplanes cannot split a dense cluster of near duplicates. However, all vectors within half the
threshold angle of a *hub* vector are linked to each other. Links in such a *clique* are counted
without pairwise comparison, so the cost is linear rather than quadratic in its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile,
    sort_array,
    when,
    xxhash64,
)

from epitally.llm.batches import split_batches
from epitally.llm.leaf_comparison import compare_leaves
from epitally.llm.projection_trees import Forest
from epitally.operators.components import connected_components
from epitally.operators.joins import broadcast_if_small, salted_join, union_by_name
from epitally.storage.folders import materialize_to_parquet

# An oversized node is split again only if it retained less than this fraction of the vectors
# in its last round of splits.
_MAX_REMAINING_FRACTION = 0.8

# The percentile of leaf assignment depth used to determine the number of trees.
_ASSIGNMENT_COVERAGE = 0.95

_COMPONENTS_PER_SLICE = 1 << 17

_IS_VALID_VECTOR = """
    id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> (abs(x) < double('infinity')) IS TRUE)"""


def group_embeddings(
    embeddings: DataFrame,
    forest: Forest = Forest(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they share a leaf and their double-precision cosine similarity is at
    least the forest's ``min_cosine``. ``n_links`` counts the other rows that are directly linked.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.

    A row with a null id, or whose vector is null, empty, zero or contains a null or non-finite
    value, has no links and is kept. Vectors may have any dimension, but those of different
    dimensions are never linked. Identical vectors are always linked, including in duplicate rows,
    and rows with the same id belong to the same component. Other columns are ignored, and empty
    input returns no rows.
    """
    vector = col(vector_column)
    if dict(embeddings.select(vector).dtypes)[vector_column] != "array<float>":
        vector = vector.cast("array<double>")
    rows = embeddings.select(
        col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    digest = f"if({_IS_VALID_VECTOR}, struct(xxhash64(vector), xxhash64(size(vector), vector)), NULL)"
    rows = rows.withColumn("digest", expr(digest))
    vectors = _deduplicate_vectors(rows)

    assignments, oversized = _build_forest(vectors, forest)
    cliques = materialize_to_parquet(
        _assign_cliques(assignments.join(oversized, "node"), vectors, forest), "cliques"
    )
    assigned_vectors = vectors.join(
        _collect_leaves(assignments, oversized, cliques, forest), "serial"
    )
    leaf_links = compare_leaves(
        assigned_vectors.join(cliques, "serial", "left"), forest.min_cosine
    )
    links = materialize_to_parquet(
        leaf_links.unionByName(_intra_clique_links(cliques, vectors)), "vector-links"
    )

    link_counts = links.groupBy("serial").agg(F.sum("links").alias("links"))
    vector_stats = vectors.join(link_counts, "serial", "left").selectExpr(
        "digest", "id AS other", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    row_digests = materialize_to_parquet(rows.select("id", "digest"), "vector-digests")
    members = materialize_to_parquet(
        salted_join(row_digests, vector_stats, ["digest"], "id", "left"),
        "vector-members",
    )
    edges = union_by_name(
        df.selectExpr("id AS vertex", "other") for df in (links, members)
    )
    components = connected_components(edges).withColumnRenamed("vertex", "id")
    return members.join(components.hint("merge"), "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        isnull("component").alias("kept"),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return distinct valid vectors with their minimum ``id``, ``copies`` and a unique ``serial``."""
    grouped = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
    distinct = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    return materialize_to_parquet(
        distinct.withColumn("serial", monotonically_increasing_id()), "vectors"
    )


def _build_forest(vectors: DataFrame, forest: Forest) -> tuple[DataFrame, DataFrame]:
    """Return the leaf assignments (``serial``, ``node``) and the ``hub`` of each oversized leaf."""
    n_vectors = vectors.count()
    levels = forest.levels_for(n_vectors)
    assignments = []
    oversized = []
    n_built, n_required = 0, forest.trees_for(levels)
    while n_built < n_required:
        roots = f"""transform(sequence({n_built}, {n_required - 1}), tree -> named_struct(
            'node', xxhash64({forest.seed:d}, tree, size(vector)),
            'levels', {levels}, 'depth', {levels}, 'before', {n_vectors}L))"""
        start_nodes = vectors.selectExpr("serial", f"{roots} AS starts", "vector")
        for final_assignments, unsplittable in _split_until_small(
            start_nodes, vectors, forest
        ):
            assignments.append(final_assignments)
            oversized.append(unsplittable)
        depth = (
            union_by_name(assignments)
            .agg(percentile("depth", _ASSIGNMENT_COVERAGE))
            .first()[0]
        )
        n_built = n_required
        n_required = forest.trees_for(math.ceil(depth or 0))
    all_assignments = materialize_to_parquet(
        union_by_name(assignments).select("serial", "node"), "seats"
    )
    return all_assignments, broadcast_if_small(
        union_by_name(oversized).select("node", "hub")
    )


def _split_until_small(
    start_nodes: DataFrame, vectors: DataFrame, forest: Forest
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each pass's final leaf assignments and the oversized leaves that cannot be split."""
    levels = f"int(ceil(log({forest.shrinkage}, 2 * size / {forest.leaf_size:d})))"
    while True:
        assignments = materialize_to_parquet(
            _traverse_trees(start_nodes, forest), "nodes"
        )
        node_sizes = assignments.groupBy("node", "depth", "before").agg(
            count("*").alias("size"), min_by("serial", xxhash64("serial")).alias("hub")
        )
        oversized = broadcast_if_small(
            node_sizes.filter(col("size") > forest.leaf_size)
        )
        is_splittable = col("size") < col("before") * _MAX_REMAINING_FRACTION
        splittable = oversized.filter(is_splittable)
        yield assignments.join(splittable, "node", "anti"), oversized.filter(
            ~is_splittable
        )
        if splittable.isEmpty():
            return
        start_expr = f"""named_struct(
            'node', node, 'levels', {levels}, 'depth', depth + {levels}, 'before', size)"""
        pending = (
            assignments.select("serial", "node")
            .join(splittable, "node")
            .groupBy("serial")
        )
        start_nodes = pending.agg(collect_list(expr(start_expr)).alias("starts"))
        start_nodes = start_nodes.join(vectors.select("serial", "vector"), "serial")


def _traverse_trees(start_nodes: DataFrame, forest: Forest) -> DataFrame:
    """Route each ``vector`` down from all its ``starts`` and return one row per node reached."""

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COMPONENTS_PER_SLICE):
            exploded = batch.drop_columns("starts").take(
                pc.list_parent_indices(batch["starts"])
            )
            node, levels, depth, previous_size = batch["starts"].flatten().flatten()
            passthrough = pa.record_batch(
                dict(serial=exploded["serial"], depth=depth, before=previous_size)
            )
            for rows, nodes in forest.descend(
                exploded["vector"], node.to_numpy(), levels.to_numpy()
            ):
                yield passthrough.take(rows).append_column("node", pa.array(nodes))

    return start_nodes.mapInArrow(
        traverse_batches, "serial long, depth int, before long, node long"
    )


def _assign_cliques(
    oversized_assignments: DataFrame, vectors: DataFrame, forest: Forest
) -> DataFrame:
    """Assign a ``clique`` to each ``serial`` close to the hub of one of its oversized leaves.

    The same pseudorandom order selects hubs and breaks ties between them, so a dense cluster of
    near duplicates ends up with few hubs.
    """

    def dot_product_sql(left: str, right: str) -> str:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    min_hub_cosine = math.cos(math.acos(forest.min_cosine) / 2) + 1e-9
    candidates = (
        oversized_assignments.select("serial", "hub").distinct().join(vectors, "serial")
    )
    hubs = vectors.selectExpr("serial AS hub", "vector AS centre")
    hub_pairs = salted_join(
        candidates.select("serial", "hub", "vector"), hubs, ["hub"], "serial"
    )
    # Clamp norms too small to be precise. A norm that overflows results in a cosine of 0.
    vector_norm, hub_norm = (
        f"sqrt(greatest({dot_product_sql(name, name)}, 1e-200))"
        for name in ("vector", "centre")
    )
    cosine = expr(
        f"nanvl({dot_product_sql('vector', 'centre')} / {vector_norm} / {hub_norm}, 0)"
    )
    matches = hub_pairs.filter(cosine >= min_hub_cosine)
    return matches.groupBy("serial").agg(min_by("hub", xxhash64("hub")).alias("clique"))


def _collect_leaves(
    assignments: DataFrame, oversized: DataFrame, cliques: DataFrame, forest: Forest
) -> DataFrame:
    """Collect the sorted ``leaves`` of each ``serial``, including each leaf's block layout."""
    by_clique = (
        assignments.join(oversized, "node")
        .join(cliques, "serial", "left")
        .groupBy("node", "clique")
    )
    clique_size = when(col("clique").isNotNull(), col("count"))
    totals = by_clique.count().groupBy("node")
    totals = totals.agg(
        max_by("clique", clique_size).alias("core"),
        coalesce(F.max(clique_size), lit(0)).alias("in_core"),
        F.sum("count").alias("size"),
    )
    block_counts = totals.selectExpr(
        "node",
        "core",
        f"ceil((size - in_core) / {forest.leaf_size:d}) AS loose",
        f"loose + ceil(in_core / {forest.leaf_size:d}) AS blocks",
    )
    leaf = expr(
        "struct(node, core, coalesce(loose, 1) AS loose, coalesce(blocks, 1) AS blocks)"
    )
    by_vector = assignments.join(
        broadcast_if_small(block_counts), "node", "left"
    ).groupBy("serial")
    return by_vector.agg(sort_array(collect_list(leaf)).alias("leaves"))


def _intra_clique_links(cliques: DataFrame, vectors: DataFrame) -> DataFrame:
    """Count the links within each clique, in the output format of ``compare_leaves``."""
    members = cliques.join(vectors.select("serial", "id", "copies"), "serial")
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("other")
    )
    return salted_join(members, totals, ["clique"], "serial").selectExpr(
        "serial", "all - copies AS links", "id", "other"
    )
