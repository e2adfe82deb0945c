"""First stage of the Jaccard join: find texts that share a PartEnum signature.

There is about one signature for every two words, and nearly all occur once. They are therefore
packed into arrays for the shuffle, and only those shared by several sets are expanded into rows.
Signatures that occur in exactly the same sets are merged into one *group*.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, pmod, xxhash64

from epitally.llm.arrays import find_sorted, list_sums, splitmix64, run_offsets
from epitally.llm.batches import split_batches
from epitally.llm.partenum import PartEnum
from epitally.llm.shingles import ShingleSets
from epitally.operators.joins import shuffle_partitions
from epitally.storage.folders import checkpoint

# Each task sorts the signatures of about this many shingles.
SHINGLES_PER_BUCKET = 1_000_000

# Hot signatures are detected in a 1-in-N document sample, then salted across all buckets.
# This only mitigates skew: the result does not depend on which signatures are detected.
CROWD_SAMPLING = 100
MAX_HOT_SIGNATURES = 200_000

# A signature is identified by its bucket and a 32-bit key. Rare collisions only add candidates.
_POSTING_DTYPE = np.dtype(
    [("key", "<u4"), ("set_id", "<i8"), ("band", "<u1"), ("spare", "<u2")]
)
_SHARED_POSTING_SCHEMA = "set_id long, band long, spare long, group long, weight long"


def candidate_groups(
    texts: DataFrame, sets: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return ``group``, ``doc_id``, ``n_shingles`` and ``centrality``. Similar sets share a group.

    ``texts`` has ``doc_id`` and ``text``. ``sets`` has one row per distinct set: its ``set_id``,
    ``n_shingles`` and representative ``doc_id``. A set's centrality sums the frequencies of its
    signatures, so it is highest for the text that the others are variants of.
    """
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(total_shingles // SHINGLES_PER_BUCKET, 4 * shuffle_partitions(texts))
    hot_signatures = _find_hot_signatures(texts, width, scheme)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_postings(batch, width, scheme, buckets, hot_signatures)
            for batch in split_batches(batches)
        )

    packed_postings = texts.mapInArrow(pack_batches, "bucket long, postings binary")
    shared_postings = packed_postings.groupBy("bucket").applyInArrow(
        _find_shared_postings, _SHARED_POSTING_SCHEMA
    )
    group_weights = shared_postings.groupBy("set_id", "band", "spare", "group").agg(
        greatest(F.sum("weight"), lit(1)).alias("weight")
    )
    representatives = sets.select("set_id", "doc_id", "n_shingles")
    members = checkpoint(group_weights.join(representatives.hint("merge"), "set_id"))
    group_sizes = checkpoint(members.groupBy("group").agg(count("*").alias("holders")))

    band_window = Window.partitionBy("doc_id", "set_id", "band")
    frequency_window = band_window.orderBy(desc("holders"), "group")
    ranked = members.join(group_sizes.hint("merge"), "group").select(
        "*",
        F.sum("weight").over(frequency_window).alias("spent"),
        F.sum(col("weight") * col("holders")).over(band_window).alias("centrality"),
    )
    candidates = ranked.filter("spent > spare AND holders > 1")
    return candidates.select("group", "doc_id", "n_shingles", "centrality")


def _find_hot_signatures(texts: DataFrame, width: int, scheme: PartEnum) -> np.ndarray:
    """Return up to ``MAX_HOT_SIGNATURES`` of a sample's most frequent signatures, sorted by value."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures = scheme.sign(ShingleSets.of(batch["text"], width)).values
            yield pa.record_batch({"signature": signatures.view(np.int64)})

    sample = texts.filter(pmod(xxhash64("doc_id"), CROWD_SAMPLING) == 0)
    counts = (
        sample.mapInArrow(compute_signatures, "signature long")
        .groupBy("signature")
        .count()
    )
    top = (
        counts.filter("count > 2")
        .orderBy(desc("count"), "signature")
        .limit(MAX_HOT_SIGNATURES)
    )
    return np.sort(top.toArrow()["signature"].to_numpy().view(np.uint64))


def _pack_postings(
    batch: pa.RecordBatch,
    width: int,
    scheme: PartEnum,
    buckets: int,
    hot_signatures: np.ndarray,
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, salting hot ones by document into negative buckets."""
    sets = ShingleSets.of(batch["text"], width)
    signatures = scheme.sign(sets)
    postings = np.empty(len(signatures.values), _POSTING_DTYPE)
    postings["key"] = signatures.values >> 32
    postings["set_id"] = sets.digests()[signatures.owners, 0]
    postings["band"] = signatures.bands
    postings["spare"] = signatures.spares.clip(max=np.iinfo(np.uint16).max)
    bucket_ids = (signatures.values % buckets).view(np.int64)

    hot_indices = find_sorted(hot_signatures, signatures.values)
    is_hot = hot_indices < len(hot_signatures)
    postings["key"][is_hot] = hot_indices[is_hot]
    salts = (splitmix64(batch["doc_id"].to_numpy()) % buckets).view(np.int64)
    bucket_ids[is_hot] = -1 - salts[signatures.owners[is_hot]]

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable")
    postings, offsets = postings.take(order), run_offsets(bucket_ids[order])
    packs = [
        postings[start:stop].tobytes() for start, stop in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "postings": pa.array(packs, pa.binary()),
        }
    )


def _find_shared_postings(packs: pa.Table) -> pa.Table:
    """Return a bucket's postings whose signature occurs in several sets, with their group IDs."""
    postings = np.frombuffer(b"".join(packs["postings"].to_pylist()), _POSTING_DTYPE)
    if packs["bucket"][0].as_py() < 0:
        # Each hot signature forms its own group, with a final weight of 1 regardless of duplicates.
        group_ids, weight = postings["key"], 0
    else:
        _, codes, key_counts = np.unique(
            postings["key"], return_inverse=True, return_counts=True
        )
        postings = postings[key_counts[codes] > 1]
        postings = postings.take(np.lexsort((postings["set_id"], postings["key"])))
        postings = postings.take(
            run_offsets(postings["set_id"], run_offsets(postings["key"]))[:-1]
        )
        offsets = run_offsets(postings["key"])
        set_counts = np.diff(offsets)
        is_shared = np.repeat(set_counts > 1, set_counts)
        group_ids = np.repeat(
            list_sums(splitmix64(postings["set_id"]), offsets), set_counts
        )[is_shared]
        postings, weight = postings[is_shared], 1
    columns = {name: postings[name] for name in ("set_id", "band", "spare")}
    columns |= {"group": group_ids, "weight": np.full(len(postings), weight)}
    return pa.table({name: values.astype(np.int64) for name, values in columns.items()})
