"""Exact deduplication against a history of previously seen texts.

The history is a ``DigestIndex``: a table of shards, each a minimal perfect hash whose slots store a
full digest and its canonical document id (the ``winner``). A lookup probes a single slot and
compares all 32 bytes. Texts missing from the history are deduplicated against each other. Marking
duplicates shuffles only digests and ids. Dropping them shuffles the rows that are removed or share
an id, and almost no others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
    xxhash64,
)

from epitally.llm.batches import sanitize_text
from epitally.llm.perfect_hash import PerfectHash
from epitally.operators.aggregates import best_per_group
from epitally.operators.id_sets import IdSet
from epitally.operators.joins import salted_join, shuffle_partitions
from epitally.storage.folders import checkpoint

# Target number of digests per shard and per lookup task: about 20 MB of slots.
DIGESTS_PER_TASK = 500_000

_DIGEST_BYTES = 32
_SHARD_SCHEMA = (
    "shard long, widths array<long>, bits binary, digests binary, winners array<long>"
)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which are by far the most common case.
    return regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def text_digest() -> Column:
    """Return the binary SHA-256 of whitespace-normalized ``text``, treating null as empty."""
    return unhex(sha2(collapse_whitespace(sanitize_text()), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``digest`` of every row."""
    return docs.select(col("doc_id").cast("long"), text_digest().alias("digest"))


@dataclass(frozen=True)
class DigestIndex:
    """Distinct digests and canonical ids, partitioned into ``n_shards``. Empty shards have no row."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, digests: DataFrame, per_shard: int = DIGESTS_PER_TASK
    ) -> DigestIndex:
        """Build an index of the minimum ``doc_id`` per ``digest``, ignoring null ids."""
        canonical = (
            digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        canonical = checkpoint(canonical)
        n_shards = max(
            math.ceil(canonical.count() / per_shard), shuffle_partitions(canonical)
        )
        by_shard = canonical.withColumn("shard", _digest_bucket(n_shards)).groupBy(
            "shard"
        )
        return cls(
            checkpoint(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), n_shards
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load an index written by ``save``."""
        table = spark.read.parquet(folder)
        return cls(table.drop("n_shards"), table.agg(F.max("n_shards")).first()[0] or 1)

    def save(self, folder: str) -> None:
        """Write the index to a new folder."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(folder)

    def extended(self, digests: DataFrame) -> DigestIndex:
        """Return a new index with ``digests`` added, preserving existing canonical ids."""
        slots = self.shards.selectExpr(
            "digests", "posexplode(winners) AS (slot, doc_id)"
        )
        digest = substr("digests", col("slot") * _DIGEST_BYTES + 1, lit(_DIGEST_BYTES))
        min_ids = checkpoint(
            digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        new_digests = self.look_up(min_ids).filter("winner IS NULL").drop("winner")
        return DigestIndex.build(
            slots.select("doc_id", digest.alias("digest")).unionByName(new_digests)
        )

    def look_up(self, rows: DataFrame, per_task: int = DIGESTS_PER_TASK) -> DataFrame:
        """Add the canonical id as ``winner`` to rows with distinct ``digest``; null if not indexed.

        If the rows far outnumber the indexed digests, each shard is replicated to several tasks.
        """
        n_replicas = max(math.ceil(rows.count() / (per_task * self.n_shards)), 1)
        n_tasks = n_replicas * self.n_shards
        task_ids = explode(sequence("shard", lit(n_tasks - 1), lit(self.n_shards)))
        rows_by_task = rows.withColumn("task", _digest_bucket(n_tasks)).groupBy("task")
        cogrouped = rows_by_task.cogroup(
            self.shards.withColumn("task", task_ids).groupBy("task")
        )
        return cogrouped.applyInArrow(
            _look_up_in_shard, f"{rows.schema.toDDL()}, winner long"
        )


def mark_duplicates(docs: DataFrame, history: DigestIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``known`` per row.

    Texts are duplicates if they match after collapsing ASCII whitespace; null is treated as empty.
    ``keep_id`` is the canonical id from the history if the text is ``known``, and otherwise the
    minimum ``doc_id`` with that text. ``group_size`` counts the rows of ``docs`` with that text.

    If no ``history`` is given, one is built from the lower half of the ids, so every group keeps
    its minimum id. All rows with the canonical id and text are marked ``kept``. A row with a null
    id is kept only if no row with the same text has an id. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    digests = checkpoint(text_digests(docs))
    if history is None:
        median_id = digests.agg(percentile_approx("doc_id", 0.5)).first()[0]
        history = DigestIndex.build(digests.filter(col("doc_id") <= lit(median_id)))
    aggregations = [F.min("doc_id").alias("first_id"), count("*").alias("group_size")]
    groups = history.look_up(checkpoint(digests.groupBy("digest").agg(*aggregations)))
    return salted_join(digests, groups, ["digest"], "doc_id").selectExpr(
        "doc_id",
        "coalesce(winner, first_id) AS keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
        "winner IS NOT NULL AS known",
    )


def drop_duplicate_texts(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the rows kept by ``mark_duplicates`` with all their columns, one row per text.

    Ties between rows with the same id and text are broken by the lowest hash of all columns.
    """
    marked = checkpoint(
        mark_duplicates(docs, history).select("doc_id", "digest", "kept")
    )
    id_stats = marked.groupBy("doc_id").agg(
        bool_or("kept").alias("wins"), count("*").alias("rows")
    )
    affected_ids = checkpoint(id_stats.filter("NOT wins OR rows > 1"))
    unaffected_docs = IdSet.of(affected_ids, "doc_id").outside(docs)
    ambiguous_ids = affected_ids.filter("wins")
    if ambiguous_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        _select_canonical_rows(IdSet.of(ambiguous_ids, "doc_id").inside(docs), marked)
    )


def _select_canonical_rows(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Select one row per kept (``doc_id``, ``digest``) key, for ids that are not unique."""
    canonical_keys = (
        marked.filter("kept").select(struct("doc_id", "digest").alias("key")).distinct()
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    rows = docs.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated = best_per_group(rows, ["key"], [xxhash64(col("row").cast("string"))])
    return deduplicated.join(canonical_keys.hint("merge"), "key").select("row.*")


def _digest_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("digest"), n_buckets)


def _digests_to_uint64(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, _DIGEST_BYTES // 8)


def _build_shard(winners: pa.Table) -> pa.Table:
    digests = _digests_to_uint64(b"".join(winners["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    shard = {
        "shard": winners["shard"][0].as_py(),
        "widths": perfect_hash.widths,
        "bits": perfect_hash.bits,
        "digests": digests[slot_order].tobytes(),
        "winners": winners["doc_id"].to_numpy()[slot_order],
    }
    return pa.Table.from_pylist([shard])


def _look_up_in_shard(rows: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(len(rows), pa.int64())
    if len(shard):
        lookup_keys = _digests_to_uint64(b"".join(rows["digest"].to_pylist()))
        slots = PerfectHash(shard["widths"][0].as_py(), shard["bits"][0].as_py()).slots(
            lookup_keys
        )
        is_member = (slots >= 0) & (
            _digests_to_uint64(shard["digests"][0].as_py())[slots] == lookup_keys
        ).all(1)
        canonical_ids = shard["winners"][0].values.take(
            pa.array(slots, mask=~is_member)
        )
    return rows.drop_columns("task").append_column("winner", canonical_ids)
