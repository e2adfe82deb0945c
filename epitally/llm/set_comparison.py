"""Final stage of the Jaccard join: verify candidates by comparing their shingle sets exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from epitally.llm.batches import split_batches
from epitally.llm.seating import (
    LANE_KEYS,
    OPEN,
    SETTLED,
    find_hot_hubs,
    assign_sample_comparisons,
)
from epitally.llm.shingles import SetBlock, ShingleDictionary, ShingleSets
from epitally.storage.folders import checkpoint

_LINK_COLUMNS = ["doc_id", "other_id", "n_common", "n_union"]
_LINKS_PER_BATCH = 10_000
_SETS_PER_BATCH = 200


class _BlockAssignment(NamedTuple):
    hub: int
    standing: str
    piece: int
    lane: int
    visiting: bool
    doc_id: int
    shingles: np.ndarray


@dataclass(frozen=True)
class SetComparison:
    """Compares documents (``doc_id``, ``text``) by their sets of ``width``-word shingles."""

    width: int
    min_percent: int
    every_link: bool

    def links(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Find similar pairs. Each task holds one block in memory and streams its probe rows."""
        return self._compared(assignments.join(texts.hint("merge"), "doc_id"), "text")

    def team_links(self, texts: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the same pairs as ``links``, optimised for documents with many assignments per hub.

        Each such text is shuffled to its hub and shingled only once. The assignments are then joined
        to its set, encoded with the hub's ``ShingleDictionary``.
        """
        assignments = checkpoint(assignments)
        hot_hubs = find_hot_hubs(assignments)
        if hot_hubs.isEmpty():
            return self.links(texts, assignments)
        hot_rows, cold_rows = (
            assignments.join(hot_hubs, "hub", how) for how in ("semi", "anti")
        )
        sampled = _partition_by_lane(
            assign_sample_comparisons(hot_rows).join(texts.hint("merge"), "doc_id"),
            "text",
        )
        encoded_sets = checkpoint(
            sampled.mapInArrow(self._abridge, "hub long, doc_id long, set binary")
        )
        encoded_rows = hot_rows.join(encoded_sets.hint("merge"), ["hub", "doc_id"])
        return self.links(texts, cold_rows).union(self._compared(encoded_rows, "set"))

    def own_shingles(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Count, as ``n_own``, each candidate's shingles that occur in no other candidate."""

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sets = ShingleSets.of(batch["text"], self.width)
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shingle": sets.hashes.view(np.int64)}
                )

        candidate_texts = texts.join(candidates.hint("merge"), "doc_id", "semi")
        by_shingle = candidate_texts.mapInArrow(
            explode_shingles, "doc_id long, shingle long"
        ).groupBy("shingle")
        doc_freqs = by_shingle.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        return (
            doc_freqs.filter("holders = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("n_own"))
        )

    def _compared(self, assigned_docs: DataFrame, content_col: str) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return _partition_by_lane(assigned_docs, content_col).mapInArrow(
            self._compare_blocks, schema
        )

    def _abridge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, assignments in self._lanes(batches):
            dictionary = ShingleDictionary([])
            for is_probe, rows in groupby(assignments, key=lambda row: row.visiting):
                if not is_probe:
                    dictionary = ShingleDictionary([row.shingles for row in rows])
                    continue
                encoded_rows = (
                    (row.hub, row.doc_id, dictionary.abridge(row.shingles))
                    for row in rows
                )
                for chunk in batched(encoded_rows, _SETS_PER_BATCH):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), ["hub", "doc_id", "set"]
                    )

    def _compare_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        links = chain.from_iterable(
            self._block_links(rows) for _, rows in self._lanes(batches)
        )
        for chunk in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T.copy()), _LINK_COLUMNS
            )

    def _lanes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, Iterator[_BlockAssignment]]]:
        return groupby(self._seats(batches), key=lambda row: row[: len(LANE_KEYS)])

    def _seats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockAssignment]:
        for batch in split_batches(batches):
            columns = (column.to_pylist() for column in batch.columns[:-1])
            if "set" in batch.column_names:
                sets = map(ShingleDictionary.expand, batch["set"].to_pylist())
            else:
                sets = ShingleSets.of(batch["text"], self.width)
            yield from map(_BlockAssignment, *columns, sets)

    def _block_links(
        self, assignments: Iterable[_BlockAssignment]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the similar pairs for one block. Build rows must precede probe rows."""
        for is_probe, rows in groupby(assignments, key=lambda row: row.visiting):
            if not is_probe:
                rows = list(rows)
                block = SetBlock([row.shingles for row in rows])
                doc_ids = np.array([row.doc_id for row in rows])
                # Build rows with the same label are known to be in one connected component.
                labels = (
                    np.zeros_like(doc_ids)
                    if rows[0].standing == SETTLED
                    else doc_ids.copy()
                )
                if rows[0].standing != OPEN or rows[0].lane > 0:
                    continue
            for row_idx, row in enumerate(rows):
                n_common = block.overlaps(row.shingles)
                n_union = block.sizes + len(row.shingles) - n_common
                is_new = is_probe or (doc_ids > row.doc_id) & (
                    labels != labels[row_idx]
                )
                matches = np.flatnonzero(
                    is_new & (100 * n_common >= self.min_percent * n_union)
                )
                if len(matches) and not self.every_link:
                    components, first_indices = np.unique(
                        labels[matches], return_index=True
                    )
                    labels[np.isin(labels, components)] = (
                        components[0] if is_probe else labels[row_idx]
                    )
                    matches = matches[first_indices]
                for match_idx in matches:
                    yield *sorted([row.doc_id, doc_ids[match_idx]]), n_common[
                        match_idx
                    ], n_union[match_idx]


def _partition_by_lane(assigned_docs: DataFrame, content_col: str) -> DataFrame:
    sort_cols = [*LANE_KEYS, "visiting", "doc_id"]
    return (
        assigned_docs.select(*sort_cols, content_col)
        .repartition(*LANE_KEYS)
        .sortWithinPartitions(*sort_cols)
    )
