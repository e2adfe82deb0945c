"""Second stage of the Jaccard join: assign candidate comparisons to tasks.

Pairs of sets that share a signature are never enumerated. Instead, each candidate is assigned to
the most central set it shares a signature with, its *hub*, and gets a status (``standing``):

- ``settled``: it is similar to the hub. These candidates are already connected, so they need no
  pairwise comparison. Simple near-duplicates only need the comparison with the hub.
- ``apart``: it belongs to a ``busy`` (oversized) hub and has too many unique shingles to be similar
  to any candidate of a busy hub. This prunes pages that only share a template.
- ``open``: neither.

Candidates with the same hub and status form a *cohort* (``team``), split into bounded-size blocks.
A set probes the blocks of each larger cohort it shares a signature with, and those of its own if
that is open. Only open sets therefore cost O(sets * blocks), and even that work runs in tasks of
bounded size. An *assignment* puts a document on a task's build side or probe side (``visiting``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, isnotnull, lit

from epitally.operators.joins import shuffle_partitions
from epitally.storage.folders import checkpoint

SETTLED, APART, OPEN = "settled", "apart", "open"

# Target block size in shingles, counting an extra ``_SET_OVERHEAD`` per set.
BLOCK_SHINGLES = 400_000
_SET_OVERHEAD = 200

# A block with more probe rows than this is replicated across several lanes (salt values).
VISITORS_PER_LANE = 10_000

# Hubs that average more assignments per document than this use dictionary-encoded sets.
SEATS_PER_TEXT = 2

_COHORT_KEYS = ["hub", "standing"]
_BLOCK_KEYS = [*_COHORT_KEYS, "piece"]
LANE_KEYS = [*_BLOCK_KEYS, "lane"]
_SIZE_EXPR = f"sum(n_shingles + {_SET_OVERHEAD}) AS size"


def assign_hubs(groups: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign a ``hub`` and the open status to each document that shares a group with another.

    ``needed`` is a lower bound on the document's shingle overlap with any similar set.
    """
    group_stats = groups.groupBy("group").agg(
        expr("max((centrality, doc_id)) AS central"),
        expr("min(n_shingles) AS smallest"),
        expr("count(*) AS holders"),
    )
    min_overlap = f"""greatest(
        {min_percent:d} * n_shingles div 100,
        {min_percent:d} * (n_shingles + smallest) div {100 + min_percent:d})"""
    doc_hubs = groups.join(
        _materialize_lookup(group_stats.filter("holders > 1")), "group"
    ).groupBy("doc_id")
    doc_hubs = doc_hubs.agg(
        expr("max(central).doc_id AS hub"), expr(f"min({min_overlap}) AS needed")
    )
    sizes = sets.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    candidates = doc_hubs.join(sizes.hint("merge"), "doc_id")
    return checkpoint(
        candidates.withColumns({"standing": lit(OPEN), "busy": lit(False)})
    )


def assign_hub_comparisons(candidates: DataFrame) -> DataFrame:
    """Return assignments that compare each candidate with a replica of its hub."""
    lane_expr = f"pmod(xxhash64(doc_id), {shuffle_partitions(candidates)}) AS lane"
    probe_side = candidates.filter("doc_id != hub").selectExpr(
        "hub",
        f"'{SETTLED}' AS standing",
        "0 AS piece",
        lane_expr,
        "doc_id",
        "true AS visiting",
    )
    build_side = probe_side.selectExpr(
        *LANE_KEYS, "hub AS doc_id", "false AS visiting"
    ).distinct()
    return build_side.unionByName(probe_side)


def mark_hub_matches(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Mark candidates as settled if they are their own hub or are linked to it."""
    hub_pairs = candidates.selectExpr(
        "*", "least(doc_id, hub) AS one", "greatest(doc_id, hub) AS two"
    )
    linked_pairs = links.selectExpr(
        "doc_id AS one", "other_id AS two", "true AS linked"
    ).distinct()
    status_expr = expr(f"if(linked OR doc_id = hub, '{SETTLED}', standing)")
    joined = hub_pairs.join(linked_pairs.hint("merge"), ["one", "two"], "left")
    return checkpoint(
        joined.withColumn("standing", status_expr).select(candidates.columns)
    )


def mark_outliers(
    candidates: DataFrame,
    count_unique_shingles: Callable[[DataFrame], DataFrame],
    block_shingles: int,
) -> DataFrame:
    """Flag candidates as busy if their hub's open sets exceed one block, and mark outliers apart.

    ``count_unique_shingles`` returns ``n_own``: each input document's shingles found in no other.
    """
    open_sizes = (
        candidates.filter(f"standing = '{OPEN}'").groupBy("hub").agg(expr(_SIZE_EXPR))
    )
    busy_hubs = _materialize_lookup(open_sizes.filter(col("size") > block_shingles))
    if busy_hubs.isEmpty():
        return candidates
    flagged = candidates.join(busy_hubs, "hub", "left").withColumn(
        "busy", isnotnull("size")
    )
    flagged = checkpoint(flagged)
    with_counts = flagged.join(
        count_unique_shingles(flagged.filter("busy")).hint("merge"), "doc_id", "left"
    )
    status_expr = (
        f"if(standing = '{OPEN}' AND n_shingles - n_own < needed, '{APART}', standing)"
    )
    return checkpoint(
        with_counts.withColumn("standing", expr(status_expr)).select(candidates.columns)
    )


def assign_block_comparisons(
    candidates: DataFrame, groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Return assignments covering every pair of sets in a group, except pairs pruned by status."""
    cohorts = candidates.groupBy(*_COHORT_KEYS).agg(expr(_SIZE_EXPR))
    doc_blocks = candidates.join(_materialize_lookup(cohorts), _COHORT_KEYS).selectExpr(
        "doc_id",
        f"ceil(size / {block_shingles:d}) AS pieces",
        "struct(size, hub, standing, busy, pieces) AS team",
        "pmod(xxhash64(doc_id), pieces) AS home",
    )
    doc_blocks = checkpoint(doc_blocks.drop("pieces"))
    probes = checkpoint(_find_probe_blocks(doc_blocks, groups))
    n_lanes = ceil(count("*") / VISITORS_PER_LANE).alias("lanes")
    lane_counts = _materialize_lookup(probes.groupBy(*_BLOCK_KEYS).agg(n_lanes))
    build_side = doc_blocks.selectExpr(
        "team.hub", "team.standing", "home AS piece", "doc_id"
    )
    build_side = build_side.join(lane_counts, _BLOCK_KEYS).selectExpr(
        *_BLOCK_KEYS,
        "explode(sequence(0, lanes - 1)) AS lane",
        "doc_id",
        "false AS visiting",
    )
    probe_side = probes.filter("NOT at_home").join(lane_counts, _BLOCK_KEYS)
    probe_side = probe_side.selectExpr(
        *_BLOCK_KEYS, "pmod(hash(doc_id), lanes)", "doc_id", "true"
    )
    return build_side.union(probe_side)


def find_hot_hubs(assignments: DataFrame) -> DataFrame:
    """Return the hubs that average more than ``SEATS_PER_TEXT`` assignments per document."""
    avg_counts = (
        assignments.groupBy("hub", "doc_id")
        .count()
        .groupBy("hub")
        .agg(avg("count").alias("each"))
    )
    return _materialize_lookup(
        avg_counts.filter(col("each") > SEATS_PER_TEXT).select("hub")
    )


def assign_sample_comparisons(assignments: DataFrame) -> DataFrame:
    """Assign each distinct (hub, document) pair to probe a sample: the hub's first blocks."""
    hub_docs = checkpoint(assignments.select("hub", "doc_id").distinct())
    n_lanes = ceil(count("*") / VISITORS_PER_LANE).alias("lanes")
    lane_counts = _materialize_lookup(hub_docs.groupBy("hub").agg(n_lanes))
    block_exprs = ("hub", f"'{OPEN}' AS standing", "0 AS piece")
    sample = assignments.filter("piece = 0 AND lane = 0 AND NOT visiting").join(
        lane_counts, "hub"
    )
    build_side = sample.selectExpr(
        *block_exprs,
        "explode(sequence(0, lanes - 1)) AS lane",
        "doc_id",
        "false AS visiting",
    )
    lane_expr = "pmod(hash(doc_id), lanes)"
    return build_side.union(
        hub_docs.join(lane_counts, "hub").selectExpr(
            *block_exprs, lane_expr, "doc_id", "true"
        )
    )


def _find_probe_blocks(doc_blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each document with the blocks it must be compared against."""
    members = checkpoint(
        groups.select("group", "doc_id").join(doc_blocks.hint("merge"), "doc_id")
    )
    build_cohorts = _materialize_lookup(
        members.selectExpr("group", "team AS host").distinct()
    )
    probes = members.join(build_cohorts, "group").filter(
        f"""(host > team OR host = team AND team.standing = '{OPEN}')
        AND NOT (team.busy AND host.busy AND '{APART}' IN (team.standing, host.standing))"""
    )
    probes = probes.select("doc_id", "home", "team", "host").distinct()
    block_index_expr = (
        "explode(sequence(if(host = team, home, 0), host.pieces - 1)) AS piece"
    )
    return probes.selectExpr("*", block_index_expr).selectExpr(
        "host.hub",
        "host.standing",
        "piece",
        "doc_id",
        "host = team AND piece = home AS at_home",
    )


def _materialize_lookup(table: DataFrame) -> DataFrame:
    """Checkpoint a table so its join input is a plain shuffle, which Spark can split on hot keys."""
    return checkpoint(table).hint("merge")
