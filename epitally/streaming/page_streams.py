"""Structured Streaming jobs that process incoming feed pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, last

from epitally.jobs.incremental import CountyCaseStore, RecordStore, find_newer_records
from epitally.jobs.together import run_concurrently
from epitally.plans.county import read_counties
from epitally.plans.quality import failed_pages, page_outcomes
from epitally.plans.statewide import get_latest_headlines, state_panel
from epitally.sources.cells import (
    RECORD_KEY,
    RECORD_VERSION,
    SERIES_KEY,
    unpivot_records,
)
from epitally.sources.feeds import (
    ALL_FEEDS,
    COUNTY_CASES,
    STATE_FEEDS,
    build_feed_predicate,
)
from epitally.sources.pages import STATUS_GOOD, PAGE_OFFSET_KEY, with_status
from epitally.sources.tables import SCHEMAS, stream_table
from epitally.storage.folders import resolve_output_dir
from epitally.storage.keyed import KeyedTable
from epitally.streaming.runner import Flow, Pace, run_flows

RETRY_WINDOW = timedelta(hours=1)

_CELL_SCHEMA = """
    state string, feed string, record_key string, fetched_at timestamp, page_id bigint,
    position bigint, name string, date date, value double"""
_HEADLINE_SCHEMA = """
    state string, date date, new_cases bigint, new_deaths bigint, total_hospit bigint,
    hospit_change bigint"""
_FETCH_SCHEMA = "page_id bigint, state string, feed string, page_offset int"
_OUTCOME_SCHEMA = f"{_FETCH_SCHEMA}, fetched_at timestamp, status string"
_FAILURE_SCHEMA = (
    f"{_FETCH_SCHEMA}, failed_at timestamp, retry_page_id bigint, retried_at timestamp"
)


class CellStore:
    """Stores current feed values in long format and quarantines failed pages.

    Cells are upserted by record key. A record with no cells leaves a tombstone row with a null
    date, so that a late-arriving older fetch is still recognised as stale.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/feed_cells", _CELL_SCHEMA, RECORD_KEY)
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/failed_pages",
            f"{SCHEMAS['feed_pages']}, status string",
            ["page_id"],
        )

    def take_in(self, pages: DataFrame) -> None:
        """Upsert the cells of new or newer records in ``pages`` and quarantine failed pages."""
        newer_records = find_newer_records(pages, ALL_FEEDS, self.table)
        cells = unpivot_records(
            newer_records, ALL_FEEDS, ["record_key", *RECORD_VERSION], keep_undated=True
        )
        run_concurrently(
            pages.sparkSession,
            lambda: self.table.upsert(cells),
            lambda: self.quarantine.upsert(failed_pages(page_outcomes(pages))),
        )

    def cells(self) -> DataFrame:
        """Return the current cells, excluding tombstones."""
        return (
            self.table.read()
            .filter("date IS NOT NULL")
            .select(*SERIES_KEY, "date", "value")
        )


def stream_feed_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the long-format table of feed values and return a summary per series."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_feed_cells")
    store = CellStore(spark, out_dir)
    run_flows(
        out_dir,
        pace,
        Flow("feed_cells", _read_page_stream(spark, data_dir, pace), store.take_in),
    )
    return (
        store.cells()
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS cell_count"),
            expr("count_if(value IS NULL) AS null_cells"),
            expr("max(date) AS last_date"),
            expr("max_by(value, date) AS last_value"),
            expr("sum(value) AS value_sum"),
        )
    )


def stream_county_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the county case table from new, revised and late-arriving pages."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_county_cases")
    store = CountyCaseStore(read_counties(spark, data_dir), out_dir)
    pages = _read_page_stream(spark, data_dir, pace).filter(
        build_feed_predicate([COUNTY_CASES])
    )
    run_flows(out_dir, pace, Flow("county_cases", pages, store.take_in))
    return store.table.read()


def stream_daily_headline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update each state's headline metrics from its five statewide feeds."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_daily_headline")
    store = RecordStore(spark, f"{out_dir}/statewide_records", STATE_FEEDS)
    headlines = KeyedTable(spark, f"{out_dir}/headlines", _HEADLINE_SCHEMA, ["state"])

    def process_batch(batch: DataFrame) -> None:
        store.take_in(batch)
        headlines.follow(
            store.table,
            ["state"],
            lambda records: get_latest_headlines(state_panel(records)),
        )

    pages = _read_page_stream(spark, data_dir, pace).filter(
        build_feed_predicate(STATE_FEEDS)
    )
    run_flows(out_dir, pace, Flow("headlines", pages, process_batch))
    return headlines.read()


def stream_fetch_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a table of failed fetches, each with its first successful retry within an hour, if any."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_fetch_recovery")
    outcomes = KeyedTable(
        spark,
        f"{out_dir}/fetch_outcomes",
        _OUTCOME_SCHEMA,
        [*PAGE_OFFSET_KEY, "page_id"],
    )
    failures = KeyedTable(
        spark, f"{out_dir}/failed_fetches", _FAILURE_SCHEMA, ["page_id"]
    )

    def process_batch(batch: DataFrame) -> None:
        outcomes.upsert(batch.distinct())
        failures.follow(outcomes, PAGE_OFFSET_KEY, failures_with_retries)

    outcome_stream = with_status(_read_page_stream(spark, data_dir, pace)).select(
        *outcomes.columns
    )
    run_flows(out_dir, pace, Flow("failed_fetches", outcome_stream, process_batch))
    return failures.read()


def failures_with_retries(
    outcomes: DataFrame, within: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Return each failed fetch with the page's first successful retry at most ``within`` later, if any.

    Fetches are aggregated to one row per page and timestamp, then bucketed into periods of length
    ``within``. A retry falls in the failure's period or the next, so successful fetches are also
    replicated into the preceding period. One descending window pass over each period then finds
    the retry without a range join.
    """
    window_micros = within // timedelta(microseconds=1)
    fetches_by_time = outcomes.groupBy(*PAGE_OFFSET_KEY, "fetched_at").agg(
        expr(f"min(page_id) FILTER (WHERE status = '{STATUS_GOOD}') AS good_page"),
        expr(f"bool_or(status != '{STATUS_GOOD}') AS has_failure"),
    )
    bucketed = fetches_by_time.selectExpr(
        "*", "explode(if(good_page IS NULL, array(0), array(0, 1))) AS periods_back"
    ).withColumn(
        "period", expr(f"unix_micros(fetched_at) div {window_micros} - periods_back")
    )
    lookahead = (
        Window.partitionBy(*PAGE_OFFSET_KEY, "period")
        .orderBy(desc("fetched_at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    successful_fetch = expr(
        "if(good_page IS NULL, NULL, struct(good_page, fetched_at))"
    )
    retries = bucketed.withColumn(
        "retry", last(successful_fetch, ignorenulls=True).over(lookahead)
    ).filter(
        f"""has_failure AND periods_back = 0
            AND unix_micros(retry.fetched_at) - unix_micros(fetched_at) <= {window_micros}"""
    )
    failures = outcomes.filter(f"status != '{STATUS_GOOD}'")
    return failures.join(retries, [*PAGE_OFFSET_KEY, "fetched_at"], "left").selectExpr(
        "page_id",
        *PAGE_OFFSET_KEY,
        "fetched_at AS failed_at",
        "retry.good_page AS retry_page_id",
        "retry.fetched_at AS retried_at",
    )


def _read_page_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "feed_pages", pace.files_per_batch)
