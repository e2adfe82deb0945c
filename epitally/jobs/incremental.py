"""Incrementally update stored tables from new batches without a full rebuild.

Each table converges to the result of a full recompute, even if batches are duplicated or arrive
out of order. Every step is therefore idempotent and safe to retry after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from epitally.functions.dates import utc_day
from epitally.jobs.together import run_concurrently
from epitally.operators.aggregates import best_per_group, top_per_group
from epitally.operators.filters import filter_by_keys, build_pushdown_filter
from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.operators.series import DAYS_PER_WEEK
from epitally.plans.county import case_series, read_counties
from epitally.plans.geography import COUNTY
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.plans.occupancy import BED_METRICS, COUNTY_WEEK, weekly_occupancy
from epitally.sources.cells import (
    RECORD_KEY,
    RECORD_VERSION,
    current_records,
    offset_to_date,
    unpivot_records,
)
from epitally.sources.feeds import COUNTY_CASES, Feed, build_feed_predicate
from epitally.sources.tables import SCHEMAS, read_table, read_tables
from epitally.storage.folders import checkpoint, resolve_output_dir
from epitally.storage.keyed import KeyedTable
from epitally.storage.published import COUNTY_CASES_SCHEMA, OCCUPANCY_SCHEMA

_RECORD_SCHEMA = """
    state string, feed string, record_key string, fetched_at timestamp, page_id bigint,
    position bigint, names array<string>, texts array<string>, is_news boolean"""
_UPDATE_ORDER = ("received_at", "update_id")

# Most updates affect a few recent weeks, so stored hospital rows are clustered by week.
_BY_WEEK = ("collection_week", "hospital_pk")


def find_newer_records(
    pages: DataFrame,
    feeds: Sequence[Feed],
    table: KeyedTable,
    payload_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the current records in ``pages`` that are new or supersede those in ``table``.

    The ``stored`` struct includes the ``payload_columns`` of the superseded record, if any.
    """
    joined = table.with_stored(
        current_records(pages, feeds),
        [*RECORD_VERSION, *payload_columns],
        pages.select("state", "feed"),
    )
    stored_version = struct(*[f"stored.{column}" for column in RECORD_VERSION])
    return joined.filter(isnull("stored") | (struct(*RECORD_VERSION) > stored_version))


class RecordStore:
    """Stores the latest record per date or location for the given feeds.

    A refetched record is upserted even if unchanged, because its newer timestamp is needed to
    reject stale pages that arrive late. It is not flagged ``is_news``, so downstream steps can
    skip it.
    """

    def __init__(self, spark: SparkSession, folder: str, feeds: Sequence[Feed]) -> None:
        self.feeds = feeds
        self.table = KeyedTable(spark, folder, _RECORD_SCHEMA, RECORD_KEY)

    def take_in(self, pages: DataFrame) -> None:
        """Upsert the records in ``pages`` that are new or supersede the stored version."""
        newer = find_newer_records(pages, self.feeds, self.table, ["names", "texts"])
        is_changed = expr("NOT (names <=> stored.names AND texts <=> stored.texts)")
        self.table.upsert(newer.withColumn("is_news", is_changed))


class CountyCaseStore:
    """Stores the county case table and the source records used to update it."""

    def __init__(self, counties: DataFrame, folder: str) -> None:
        spark = counties.sparkSession
        self.counties = counties
        self.records = RecordStore(
            spark, f"{folder}/county_case_records", [COUNTY_CASES]
        )
        self.table = KeyedTable(
            spark, f"{folder}/county_cases", COUNTY_CASES_SCHEMA, [*COUNTY, "date"]
        )

    def take_in(self, pages: DataFrame) -> None:
        """Merge new and revised days, and recompute the affected deltas and rolling averages."""
        self.records.take_in(pages)
        records = self.records.table
        if not self.table.version:
            self.table.follow(
                records, ["state"], lambda df: self._series(_case_cells(df))
            )
        elif self.table.version < records.version:
            self.table.correct(*self.pending(), records.version)

    def pending(self) -> tuple[DataFrame, DataFrame]:
        """Return the stored and recomputed rows from each state's earliest changed date onward."""
        records = self.records.table
        changed_records = records.written_since(self.table.version).filter(
            "is_news IS NOT FALSE"
        )
        first_changes = changed_records.groupBy("state").agg(
            F.min(offset_to_date([COUNTY_CASES])).alias("first_change")
        )
        first_changes = broadcast_if_small(first_changes)
        state_filter = build_pushdown_filter(first_changes.select("state"))
        stored = self.table.read().filter(state_filter).join(first_changes, "state")
        affected_records = (
            records.read().filter(state_filter).join(first_changes, "state")
        )
        affected_records = affected_records.filter(
            offset_to_date([COUNTY_CASES]) >= col("first_change")
        )

        # The first recomputed rolling average needs the totals from the preceding seven rows.
        lookback = top_per_group(
            stored.filter("date < first_change"), COUNTY, [desc("date")], DAYS_PER_WEEK
        )
        lookback = lookback.selectExpr(
            "state", "county AS name", "date", "double(cases) AS value"
        )
        recomputed = self._series(
            union_by_name([lookback, _case_cells(affected_records)])
        ).join(first_changes, "state")
        return stored.filter("date >= first_change"), recomputed.filter(
            "date >= first_change"
        )

    def _series(self, cells: DataFrame) -> DataFrame:
        return case_series(cells, self.counties)


def _case_cells(records: DataFrame) -> DataFrame:
    return unpivot_records(records, [COUNTY_CASES])


class HospitalStore:
    """Stores the national hospital file with its updates merged in.

    ``action`` is ``kept`` for an original row, ``replaced`` for an update that overwrote original
    rows, or ``inserted`` for a hospital and week missing from the file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = SCHEMAS["hospital_updates"]
        self.table = KeyedTable(
            spark, f"{folder}/hospitals", f"{schema}, action string", _BY_WEEK
        )
        self.set_aside = KeyedTable(
            spark, f"{folder}/undated_updates", schema, ["update_id"]
        )

    def load(self, hospitals: DataFrame) -> None:
        """Run the initial load of the national file, unless it is already loaded."""
        if not self.table.version:
            null_update_columns = (
                "bigint(NULL) AS update_id",
                "timestamp(NULL) AS received_at",
            )
            self.table.upsert(
                hospitals.selectExpr("*", *null_update_columns, "'kept' AS action")
            )

    def take_in(self, updates: DataFrame) -> None:
        """Upsert the latest update per hospital and week, and quarantine undated updates."""
        undated = updates.filter("collection_week IS NULL").dropDuplicates(
            ["update_id"]
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.upsert(
                self._winners(updates.filter("collection_week IS NOT NULL"))
            ),
            lambda: self.set_aside.upsert(undated),
        )

    def _winners(self, updates: DataFrame) -> DataFrame:
        latest = best_per_group(
            updates, _BY_WEEK, [desc(column) for column in _UPDATE_ORDER]
        )
        joined = self.table.with_stored(
            latest, [*_UPDATE_ORDER, "action"], groups=updates.select(*_BY_WEEK)
        )
        is_newer = "(received_at, update_id) > (stored.received_at, stored.update_id)"
        action = "if(stored.action IN ('kept', 'replaced'), 'replaced', 'inserted') AS action"
        return joined.filter(f"stored.update_id IS NULL OR {is_newer}").selectExpr(
            "*", action
        )


def merge_hospital_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving weeks and new weeks into the stored hospital table."""
    hospitals, updates = read_tables(
        spark, data_dir, "hospital_weeks", "hospital_updates"
    )
    store = HospitalStore(spark, resolve_output_dir(spark, out_dir, "hospital_updates"))
    store.load(hospitals)
    store.take_in(updates)
    metric_columns = [f"{source} AS {name}" for name, source in BED_METRICS.items()]
    return store.table.read().selectExpr(
        *HOSPITAL_WEEK, "state", "fips_code", *metric_columns, "update_id", "action"
    )


def update_county_occupancy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored weekly occupancy, reaggregating only the affected (state, week) groups."""
    hospitals, updates, county_codes = read_tables(
        spark, data_dir, "hospital_weeks", "hospital_updates", "county_codes"
    )
    out_dir = resolve_output_dir(spark, out_dir, "occupancy_updates")
    store = HospitalStore(spark, out_dir)
    occupancy = KeyedTable(
        spark, f"{out_dir}/county_occupancy", OCCUPANCY_SCHEMA, COUNTY_WEEK
    )

    def sync_occupancy() -> None:
        group_columns = ["collection_week", "state"]
        occupancy.follow(
            store.table, group_columns, lambda df: weekly_occupancy(df, county_codes)
        )

    store.load(hospitals)
    sync_occupancy()
    base_version = occupancy.version
    store.take_in(updates)
    sync_occupancy()
    merged = occupancy.read_with_change(since=base_version)
    return merged.selectExpr(*occupancy.columns, "change = 'inserted' AS is_new")


def update_county_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest day's pages, including revisions, into the stored county case table.

    Earlier unprocessed pages are backfilled first: the whole archive on the first run, and missed
    days or late-arriving pages on subsequent runs.
    """
    archive = read_table(spark, data_dir, "feed_pages")
    out_dir = resolve_output_dir(spark, out_dir, "county_case_updates")
    store = CountyCaseStore(read_counties(spark, data_dir), out_dir)
    processed = KeyedTable(
        spark, f"{out_dir}/taken_pages", "page_id bigint", ["page_id"]
    )
    pages = archive.filter(build_feed_predicate([COUNTY_CASES]))
    if processed.version:
        unprocessed = pages.select("fetched_at", "page_id").join(
            processed.read(), "page_id", "anti"
        )
        unprocessed = checkpoint(unprocessed)
        min_fetch_micros = unprocessed.agg(unix_micros(F.min("fetched_at"))).first()[0]
        recent = pages.filter(
            col("fetched_at") >= timestamp_micros(lit(min_fetch_micros).cast("long"))
        )
        pages = recent.transform(filter_by_keys(unprocessed.select("page_id")))
    latest_day_start = _start_of_last_day(archive)
    store.take_in(pages.filter(col("fetched_at") < latest_day_start))
    base_version = store.table.version
    store.take_in(pages.filter(col("fetched_at") >= latest_day_start))
    processed.upsert(pages.select("page_id").distinct())
    return store.table.read_with_change(since=base_version)


def _start_of_last_day(df: DataFrame) -> datetime:
    """Return the UTC day start of the latest ``fetched_at``, as a constant for filter pushdown."""
    day = df.agg(utc_day(F.max("fetched_at"))).first()[0]
    return datetime.combine(day, time(), UTC) if day else datetime.fromtimestamp(0, UTC)
