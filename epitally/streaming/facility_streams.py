"""Streaming jobs for facility reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, struct

from epitally.functions.dates import utc_day, week_start
from epitally.plans.facilities import REPORT_ORDER
from epitally.plans.outbreaks import outbreaks
from epitally.sources.tables import SCHEMAS, stream_table
from epitally.storage.folders import resolve_output_dir
from epitally.storage.keyed import KeyedTable
from epitally.streaming.runner import Flow, Pace, run_flows

LATE_AFTER_DAYS = 7

_LATEST_SCHEMA = """
    facility_id bigint, report_id bigint, facility string, state string, fips string,
    report_date date, cases bigint, deaths bigint, first_report_date date, peak_cases bigint"""
_SEEN_REPORTS_SCHEMA = (
    "state string, week date, report_id bigint, facility_id bigint, is_late boolean"
)
_WEEK_SCHEMA = (
    "state string, week date, reports bigint, facilities bigint, late_reports bigint"
)
_DAY_SCHEMA = "facility_id bigint, report_date date, cases bigint, deaths bigint"
_OUTBREAK_SCHEMA = """
    facility_id bigint, start_date date, end_date date, report_days int, peak_cases bigint,
    peak_deaths bigint"""


def stream_facility_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest metrics for each facility and quarantine undated reports."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_facility_cases")
    table = KeyedTable(
        spark, f"{out_dir}/facility_cases", _LATEST_SCHEMA, ["facility_id"]
    )
    quarantine_table = KeyedTable(
        spark, f"{out_dir}/undated_reports", SCHEMAS["facility_reports"], ["report_id"]
    )
    reports_df = _read_report_stream(spark, data_dir, pace)
    sortable_report = struct(
        *REPORT_ORDER, "facility", "state", "fips", "cases", "deaths"
    )
    latest_df = (
        reports_df.filter("report_date IS NOT NULL")
        .groupBy("facility_id")
        .agg(
            F.max(sortable_report).alias("latest"),
            F.min("report_date").alias("first_report_date"),
            F.max("cases").alias("peak_cases"),
        )
        .select("*", "latest.*")
    )
    undated_df = reports_df.filter("report_date IS NULL")
    run_flows(
        out_dir,
        pace,
        Flow("facility_cases", latest_df, table.upsert),
        Flow(
            "undated_reports",
            undated_df,
            lambda batch_df: quarantine_table.upsert(batch_df.distinct()),
        ),
    )
    return table.read()


def stream_facility_weekly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count distinct reports, late reports and reporting facilities per state and week.

    Duplicates can arrive at any time, so all reports are tracked for deduplication, in a table
    rather than the state store. Only the weeks affected by a micro-batch are recomputed.
    """
    out_dir = resolve_output_dir(spark, out_dir, "stream_facility_weekly")
    week_keys = ["state", "week"]
    dedup_table = KeyedTable(
        spark,
        f"{out_dir}/seen_reports",
        _SEEN_REPORTS_SCHEMA,
        [*week_keys, "report_id"],
    )
    table = KeyedTable(spark, f"{out_dir}/facility_weeks", _WEEK_SCHEMA, week_keys)
    delay_days = datediff(utc_day("received_at"), "report_date")
    reports_df = (
        _read_report_stream(spark, data_dir, pace)
        .filter("state IS NOT NULL AND report_date IS NOT NULL")
        .withColumns(
            {"week": week_start("report_date"), "is_late": delay_days > LATE_AFTER_DAYS}
        )
        .select(*dedup_table.columns)
    )

    def aggregate_weekly_counts(deduplicated_df: DataFrame) -> DataFrame:
        return deduplicated_df.groupBy(*week_keys).agg(
            expr("count(*) AS reports"),
            expr("count(DISTINCT facility_id) AS facilities"),
            expr("count_if(is_late) AS late_reports"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        dedup_table.upsert(batch_df.distinct())
        table.follow(dedup_table, week_keys, aggregate_weekly_counts)

    run_flows(out_dir, pace, Flow("facility_weeks", reports_df, process_batch))
    return table.read()


def stream_facility_outbreaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain outbreaks per facility. A late report may extend an outbreak or merge two."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_facility_outbreaks")
    day_keys = ["facility_id", "report_date"]
    daily_table = KeyedTable(spark, f"{out_dir}/facility_days", _DAY_SCHEMA, day_keys)
    table = KeyedTable(
        spark, f"{out_dir}/outbreaks", _OUTBREAK_SCHEMA, ["facility_id", "start_date"]
    )
    metrics = ("cases", "deaths")

    def process_batch(batch_df: DataFrame) -> None:
        peaks_df = batch_df.groupBy(*day_keys).agg(
            *[F.max(metric).alias(metric) for metric in metrics]
        )
        merged_df = daily_table.with_stored(
            peaks_df, metrics, groups=batch_df.select("facility_id")
        ).withColumns(
            {metric: greatest(metric, f"stored.{metric}") for metric in metrics}
        )
        daily_table.upsert(
            merged_df.filter(~struct(*metrics).eqNullSafe(col("stored")))
        )
        table.follow(daily_table, ["facility_id"], outbreaks)

    reports_df = _read_report_stream(spark, data_dir, pace).filter(
        "report_date IS NOT NULL"
    )
    run_flows(
        out_dir,
        pace,
        Flow("outbreaks", reports_df.select(*day_keys, *metrics), process_batch),
    )
    return table.read()


def _read_report_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "facility_reports", pace.files_per_batch)
