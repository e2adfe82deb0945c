"""Compact the growing page archive into live and history tiers.

A page is *live* while it contains a current record, and *history* otherwise. The live tier alone
produces the same tables as the full archive. Superseded records never become current again, so
each run parses only the live pages and those archived since the last run.

Each run creates a new version in a single write: the full live tier plus the new history pages.
The source archive is never modified, so an interrupted run loses no data. In older versions, only
the ``tier=live`` partition is safe to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2

from epitally.operators.filters import deduplicate_by_key, filter_by_keys
from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.sources.cells import current_records
from epitally.sources.feeds import ALL_FEEDS
from epitally.sources.pages import PAGE_COLUMNS, PAGE_FILE_OPTIONS
from epitally.sources.tables import SCHEMAS, parse_column_types, read_table
from epitally.storage.files import write_parquet
from epitally.storage.folders import exists, resolve_output_dir
from epitally.storage.versions import (
    iter_complete_versions,
    get_current_version_path,
    get_next_version_path,
)

LIVE = "live"
HISTORY = "history"

_TABLE = "tiered_pages.parquet"
_STORED_SCHEMA = f"{SCHEMAS['feed_pages']}, current_records bigint"


def compact_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate archived pages into live and history tiers and return per-page metadata."""
    pages = read_table(spark, data_dir, "feed_pages")
    tiered = store_tiers(pages, resolve_output_dir(spark, out_dir, "compacted_archive"))
    digest = sha2("body", 256).alias("body_sha256")
    return tiered.select(
        *PAGE_COLUMNS, "page_offset", "tier", "current_records", digest
    )


def store_tiers(pages: DataFrame, out_dir: str) -> DataFrame:
    """Merge new ``pages`` into the tiers; return all pages with ``tier`` and ``current_records``."""
    spark = pages.sparkSession
    table = f"{out_dir}/{_TABLE}"
    if get_current_version_path(spark, table) is None:
        _write_tiers(pages, table)
    elif not (new_pages := find_new_pages(pages, out_dir)).isEmpty():
        _write_tiers(read_tier(spark, out_dir).unionByName(new_pages), table)
    return union_by_name(
        _read_stored_tier(spark, out_dir, tier).withColumn("tier", lit(tier))
        for tier in (LIVE, HISTORY)
    )


def read_tier(spark: SparkSession, compacted_dir: str, tier: str = LIVE) -> DataFrame:
    """Read only the given tier, as of the last completed compaction, with the archive schema."""
    return _read_stored_tier(spark, compacted_dir, tier).select(
        *parse_column_types(SCHEMAS["feed_pages"])
    )


def find_new_pages(pages: DataFrame, compacted_dir: str) -> DataFrame:
    """Return the pages whose ``page_id`` is in neither tier, regardless of their age."""
    tiers = (
        read_tier(pages.sparkSession, compacted_dir, tier) for tier in (LIVE, HISTORY)
    )
    return pages.transform(
        filter_by_keys(
            pages.select("page_id").join(union_by_name(tiers), "page_id", "anti")
        )
    )


def get_active_pages(pages: DataFrame, compacted_dir: str) -> DataFrame:
    """Return the pages needed for a refresh: the live tier plus any not yet compacted."""
    live_pages = read_tier(pages.sparkSession, compacted_dir)
    return live_pages.unionByName(find_new_pages(pages, compacted_dir))


def _write_tiers(pages: DataFrame, table: str) -> None:
    record_counts = current_records(pages, ALL_FEEDS).groupBy("page_id").count()
    pages_with_counts = deduplicate_by_key(pages, "page_id").join(
        broadcast_if_small(record_counts), "page_id", "left"
    )
    tiered = pages_with_counts.selectExpr(
        *pages.columns,
        "coalesce(count, 0) AS current_records",
        f"if(current_records > 0, '{LIVE}', '{HISTORY}') AS tier",
    ).sortWithinPartitions("tier", "feed", "state")
    write_parquet(
        tiered,
        get_next_version_path(pages.sparkSession, table),
        ["tier"],
        PAGE_FILE_OPTIONS,
    )


def _read_stored_tier(spark: SparkSession, compacted_dir: str, tier: str) -> DataFrame:
    versions = list(iter_complete_versions(spark, f"{compacted_dir}/{_TABLE}"))
    if not versions:
        raise FileNotFoundError(
            f"no archive has been compacted completely into {compacted_dir}"
        )
    paths = [
        f"{version}/tier={tier}"
        for version in (versions[:1] if tier == LIVE else versions)
    ]
    existing_paths = [path for path in paths if exists(spark, path)]
    return spark.read.schema(_STORED_SCHEMA).parquet(*existing_paths)
