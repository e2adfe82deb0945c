"""Streaming job for hospital reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from epitally.plans.geography import counties_with_fips
from epitally.plans.occupancy import (
    COUNTY_WEEK,
    occupancy_aggregates,
    filter_valid_reports,
)
from epitally.sources.tables import read_table, stream_table
from epitally.storage.folders import resolve_output_dir
from epitally.storage.keyed import KeyedTable
from epitally.storage.published import OCCUPANCY_METRICS_SCHEMA
from epitally.streaming.runner import Flow, Pace, run_flows

_SCHEMA = f"""
    state string, county string, fips string, collection_week date, reports bigint,
    {OCCUPANCY_METRICS_SCHEMA}"""


def stream_county_occupancy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain weekly county occupancy from hospital reports, which may arrive weeks late.

    The state store holds one set of aggregates per county FIPS code and week. Only updated
    aggregates are joined to the county lookup, which avoids shuffling a skewed county's raw rows.
    """
    out_dir = resolve_output_dir(spark, out_dir, "stream_county_occupancy")
    table = KeyedTable(spark, f"{out_dir}/reported_occupancy", _SCHEMA, COUNTY_WEEK)
    counties_df = counties_with_fips(read_table(spark, data_dir, "county_codes"))
    reports_df = filter_valid_reports(
        stream_table(spark, data_dir, "hospital_weeks", pace.files_per_batch)
    )
    occupancy_df = reports_df.groupBy("state", "fips", "collection_week").agg(
        count("*").alias("reports"), *occupancy_aggregates()
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(batch_df.join(counties_df, ["state", "fips"]))

    run_flows(out_dir, pace, Flow("reported_occupancy", occupancy_df, process_batch))
    return table.read()
