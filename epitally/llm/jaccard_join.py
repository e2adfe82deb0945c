"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

Texts with identical shingle sets are deduplicated before the join and represented by their minimum
id. PartEnum signatures identify candidates among the distinct sets (``signature_groups``). These
are partitioned across tasks without materializing their pairs (``seating``), then compared exactly
within each task (``set_comparison``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.llm import seating
from epitally.llm.batches import map_values, sanitize_text
from epitally.llm.partenum import PartEnum
from epitally.llm.seating import BLOCK_SHINGLES
from epitally.llm.set_comparison import SetComparison
from epitally.llm.shingles import ShingleSets
from epitally.llm.signature_groups import candidate_groups
from epitally.operators.components import connected_components
from epitally.operators.id_sets import IdSet
from epitally.operators.joins import salted_join, union_by_name
from epitally.storage.folders import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_SET_KEY = ["set_id", "set_check"]


@dataclass(frozen=True)
class JaccardJoin:
    """The result of ``jaccard_join``.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles`` and ``representative``, the
    minimum id with the same non-empty shingle set. ``links`` has ``doc_id``, ``other_id``,
    ``n_common`` and ``n_union`` for pairs of similar representatives, with the smaller id first.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    all_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoin:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    If ``all_links`` is false, return only enough links to preserve the connected components.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or
    has no words has an empty set and no links. Rows with the same id are treated as one document,
    which can match on any of its texts. A row with a null id is grouped with an identical set, but
    has no links. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """

    def fingerprint_sets(batch: pa.Array) -> list[np.ndarray]:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return [shingle_sets.sizes, *shingle_sets.digests().T.copy()]

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "n_shingles long, set_id long, set_check long"
    fingerprints = checkpoint(
        map_values(texts, ["doc_id"], col("text"), fingerprint_sets, schema)
    )
    sets = (
        fingerprints.dropna().filter("n_shingles > 0").groupBy(*_SET_KEY, "n_shingles")
    )
    sets = checkpoint(sets.agg(F.min("doc_id").alias("doc_id")))
    min_ids = sets.selectExpr(*_SET_KEY, "doc_id AS least")
    members = salted_join(fingerprints, min_ids, _SET_KEY, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(least, doc_id) AS representative"
    )

    scheme = PartEnum(min_percent)
    groups = checkpoint(candidate_groups(texts.dropna(), sets, shingle_words, scheme))
    hub_assignments = seating.assign_hubs(groups, sets, min_percent)
    texts = checkpoint(IdSet.of(hub_assignments, "doc_id").inside(texts))

    comparison = SetComparison(shingle_words, min_percent, all_links)
    links = []
    if not all_links:
        links.append(
            checkpoint(
                comparison.links(texts, seating.assign_hub_comparisons(hub_assignments))
            )
        )
        hub_assignments = seating.mark_hub_matches(hub_assignments, links[0])
    own_shingles = partial(comparison.own_shingles, texts)
    hub_assignments = seating.mark_outliers(
        hub_assignments, own_shingles, block_shingles
    )
    block_assignments = seating.assign_block_comparisons(
        hub_assignments, groups, block_shingles
    )
    links.append(comparison.team_links(texts, block_assignments))
    return JaccardJoin(members, union_by_name(links))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the minimum id in the document's connected component of ``jaccard_join``
    links, including its own. Nulls, duplicate rows and empty input are handled as in that function.
    """
    join_result = jaccard_join(docs, shingle_words, min_percent, False, block_shingles)
    edges = join_result.links.selectExpr("doc_id AS vertex", "other_id AS other")
    components = connected_components(edges).toDF("representative", "component")
    members = checkpoint(join_result.members)
    members = salted_join(members, components, ["representative"], "doc_id", "left")
    return members.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, representative) AS component_id"
    )
