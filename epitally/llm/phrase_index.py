"""A positional inverted index with phrase search. Runs entirely in the JVM.

Postings are stored as a Parquet table of ``term``, ``doc_id`` and ``position``. Each file is a
segment covering a subset of the documents, so the build shuffles no postings and even the longest
posting list is distributed as evenly as the corpus. Each file is sorted by ``slot``: frequent terms
first, with one slot each, then all other terms by hash. Searches filter on slot ranges, which lets
Parquet skip the pages in between. Term frequencies are stored alongside the postings.

The candidate start positions of a phrase are the positions of its rarest term minus that term's
offset in the phrase. These few candidates are intersected with the postings of the second rarest
term. The long posting lists of the remaining terms are then scanned once and filtered to the
candidate documents before further processing.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    translate,
    when,
)

from epitally.operators.id_sets import IdSet
from epitally.operators.joins import broadcast_if_small
from epitally.storage.folders import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)

# ASCII letters and digits, plus all non-ASCII characters. Java matches explicit lists fastest.
_WORD = rf"[{string.ascii_letters}{string.digits}\x80-\x{{10FFFF}}]+"

# The top FREQUENT_TERMS terms in a sample of about _SAMPLE_DOCS documents get dedicated slots.
# This only affects the file layout, never the results.
FREQUENT_TERMS = 4096
_SAMPLE_DOCS = 2000

_END_SLOT = 0
_HASHED_SLOTS = 1 << 30
_SLOT = f"""if(term IS NULL, {_END_SLOT},
               coalesce(slot, {FREQUENT_TERMS + 1} + pmod(hash(term), {_HASHED_SLOTS})))"""

# A search scans one slot range per band. Bands hold roughly equal numbers of postings.
_BAND = f"if(slot <= {FREQUENT_TERMS}, -1 - floor(log(4, slot)), slot div {_HASHED_SLOTS // 8})"


def extract_raw_words(text_col: str = "text") -> Column:
    """Extract the words of a text column without normalizing them."""
    return regexp_extract_all(col(text_col).cast("string"), lit(_WORD), 0)


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    ascii_lower = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(ascii_lower)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index of stored ``postings`` and ``terms`` with their ``count`` and ``slot``.

    Postings omit the term when a dedicated slot identifies it. Every document ends with a sentinel
    posting in a reserved slot, whose position is the document length.
    """

    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> PhraseIndex:
        """Index every word in ``text``, writing to ``folder`` (default: the shared folder)."""
        folder = resolve_output_dir(docs.sparkSession, folder, "phrase-index")
        with_sentinel = concat(coalesce(extract_raw_words(), array()), array(lit(None)))
        words = docs.select(
            "doc_id", posexplode_outer(with_sentinel).alias("position", "word")
        )
        postings = words.select(
            as_term(col("word")).alias("term"), "doc_id", "position"
        )
        frequent_terms = broadcast(_frequent_terms(docs))
        with_slots = postings.join(frequent_terms, "term", "left").selectExpr(
            f"{_SLOT} AS slot",
            "if(slot IS NULL, term, NULL) AS term",
            "doc_id",
            "position",
        )
        postings = materialize_to_parquet(
            with_slots.sortWithinPartitions("slot"), "postings", f"{folder}/postings"
        )
        counts = postings.groupBy("slot", "term").count()
        terms = counts.join(
            frequent_terms.withColumnRenamed("term", "frequent"), "slot", "left"
        )
        terms = terms.selectExpr("coalesce(frequent, term) AS term", "slot", "count")
        return cls(
            postings, materialize_to_parquet(terms.dropna(), "terms", f"{folder}/terms")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        """Load a previously built index from ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/postings"),
            spark.read.parquet(f"{folder}/terms"),
        )

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each ``doc_id``."""
        sentinels = self.postings.filter(col("slot") == _END_SLOT)
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each with a unique ``phrase_id`` and its ``terms``.

        Returns ``phrase_id``, ``doc_id``, the ``positions`` of the matched words in phrase order,
        and the maximum ``distance`` of any word from its expected position relative to the rarest
        term. The distance is 0 for an exact match and at most ``slop`` for a proximity match. Each
        term matches its nearest occurrence, with ties going to the earlier one.
        """
        terms = self._by_rarity(phrases)
        query_terms = terms.dropna(subset="slot").groupBy("term", "slot")
        query_terms = checkpoint(query_terms.agg(expr("min(rarity) <= 2 AS is_anchor")))
        anchor_postings = materialize_to_parquet(
            self._lists(query_terms.filter("is_anchor")), "anchor-postings"
        )
        rarest = broadcast_if_small(
            terms.filter("rarity = 1").select("term", "phrase_id", "offset")
        )
        candidates = anchor_postings.join(rarest, "term").selectExpr(
            "phrase_id", "doc_id", "position - offset AS start"
        )
        second_rarest = terms.filter("rarity = least(2, length)")
        candidates = _find_nearby_postings(
            candidates, second_rarest, anchor_postings, slop
        ).select(candidates.columns)
        candidates = checkpoint(candidates.distinct())

        postings = anchor_postings.union(
            self._lists(query_terms.filter("NOT is_anchor"))
        )
        candidate_postings = IdSet.of(candidates, "doc_id").probably_inside(postings)
        term_hits = _find_nearby_postings(candidates, terms, candidate_postings, slop)
        nearest = min_by("position", expr("2 * abs(shift) + int(shift > 0)")).alias(
            "position"
        )
        nearest_hits = term_hits.groupBy(*candidates.columns, "length", "offset").agg(
            nearest
        )
        matches = nearest_hits.groupBy(*candidates.columns, "length").agg(
            sort_array(collect_list(struct("offset", "position"))).alias("words"),
            F.max(expr("abs(position - start - offset)")).alias("distance"),
        )
        return matches.filter("size(words) = length").selectExpr(
            "phrase_id", "doc_id", "words.position AS positions", "distance"
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with their ``offset`` and ``rarity`` rank (1 is rarest)."""
        terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_terms = broadcast_if_small(terms.select("term").distinct())
        counts = broadcast_if_small(self.terms.join(query_terms, "term", "semi"))
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        with_counts = terms.join(counts, "term", "left")
        return checkpoint(
            with_counts.withColumn("rarity", row_number().over(rarity_window))
        )

    def _lists(self, query_terms: DataFrame) -> DataFrame:
        """Read the postings for distinct (``term``, ``slot``) rows by scanning a few slot ranges.

        Frequent terms are few enough to broadcast, so their long posting lists are never shuffled
        by term.
        """
        bands = (
            query_terms.groupBy(expr(_BAND)).agg(F.min("slot"), F.max("slot")).collect()
        )

        def filter_slot_ranges(is_frequent: bool) -> tuple[DataFrame, DataFrame]:
            ranges = [
                band[1:] for band in bands if (band[1] <= FREQUENT_TERMS) == is_frequent
            ]
            predicate = " OR ".join(
                ["false", *(f"slot >= {a} AND slot <= {b}" for a, b in ranges)]
            )
            return self.postings.filter(predicate), query_terms.select(
                "term", "slot"
            ).filter(predicate)

        postings, terms = filter_slot_ranges(is_frequent=True)
        frequent_postings = postings.drop("term").join(broadcast(terms), "slot")
        postings, terms = filter_slot_ranges(is_frequent=False)
        infrequent_postings = postings.join(broadcast_if_small(terms), "term", "semi")
        return frequent_postings.unionByName(infrequent_postings).drop("slot")


def _frequent_terms(docs: DataFrame) -> DataFrame:
    """Return the top ``FREQUENT_TERMS`` terms of a sample, with the frequency rank as ``slot``."""
    sample = docs.sample(min(_SAMPLE_DOCS / max(docs.count(), 1), 1.0), seed=0)
    words = sample.select(explode(extract_raw_words()).alias("word"))
    order = [desc("count"), "term"]
    term_counts = (
        words.groupBy(as_term(col("word")).alias("term")).count().orderBy(*order)
    )
    slot = row_number().over(Window.orderBy(*order)).alias("slot")
    return checkpoint(term_counts.limit(FREQUENT_TERMS).select("term", slot))


def _find_nearby_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find postings of ``terms`` within ``slop`` of their expected position in each candidate."""
    offsets = broadcast_if_small(terms.select("phrase_id", "length", "offset", "term"))
    expected = (
        candidates.join(offsets, "phrase_id")
        .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
        .withColumn("position", expr("start + offset + shift"))
    )
    aliased_postings = postings.selectExpr(
        "term AS listed_term", "doc_id AS listed_doc", "position AS listed_at"
    )
    join_condition = expr(
        "doc_id <=> listed_doc AND position = listed_at AND term = listed_term"
    )
    return expected.join(aliased_postings.hint("merge"), join_condition, "semi")
