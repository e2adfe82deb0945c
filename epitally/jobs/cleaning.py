"""Clean the three raw sources and record discard metrics for each rule."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from epitally.functions.numbers import missing_to_null, to_number
from epitally.jobs.together import run_concurrently
from epitally.operators.cleaning import Rule, clean, conversion_rule, drop
from epitally.operators.filters import exactly_one_null
from epitally.plans.geography import SHARE_COLUMNS
from epitally.plans.occupancy import BED_METRICS, BED_COLUMN_PAIRS
from epitally.sources.cells import read_records, unpivot_records
from epitally.sources.feeds import ALL_FEEDS
from epitally.sources.tables import SCHEMAS, parse_column_types, read_tables
from epitally.storage.files import overwrite_parquet, write_parquet
from epitally.storage.folders import SUCCESS_MARKER, resolve_output_dir, touch
from epitally.storage.versions import get_next_version_path


def hospital_rules() -> list[Rule]:
    """Return rules that null out suppressed values, then drop rows the rollup cannot aggregate."""
    column_types = parse_column_types(SCHEMAS["hospital_weeks"])
    metric_columns = [
        column for column, dtype in column_types.items() if dtype == "double"
    ]
    pairs = {
        ward: map(BED_METRICS.get, pair) for ward, pair in BED_COLUMN_PAIRS.items()
    }
    return [
        *(
            conversion_rule("missing_marker", column, missing_to_null)
            for column in metric_columns
        ),
        *(
            drop("half_pair", ward, exactly_one_null(*pair))
            for ward, pair in pairs.items()
        ),
        drop("no_week", "collection_week", isnull("collection_week")),
    ]


def share_rules() -> list[Rule]:
    """Return rules that parse the four address ratio columns as numbers."""
    ratio_columns = [column for column in SHARE_COLUMNS if column.endswith("_ratio")]
    return [
        conversion_rule("not_numeric", column, to_number) for column in ratio_columns
    ]


def feed_cell_rules() -> list[Rule]:
    """Return the rule that parses cell values as numbers, with metrics tracked per feed."""
    return [
        conversion_rule("not_numeric", "value", to_number).per(
            "feed", [f.name for f in ALL_FEEDS]
        )
    ]


def clean_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the hospital file, address shares and feed cells; return discard counts per rule.

    Each source is read once. The three tables and ``cleaning_losses`` are written to one new
    version under ``cleaned``, which is marked complete only after all four writes succeed.
    """
    version_path = get_next_version_path(
        spark, f"{resolve_output_dir(spark, out_dir, 'cleaning')}/cleaned"
    )
    hospitals, shares = read_tables(spark, data_dir, "hospital_weeks", "zip_overlap")
    cells = unpivot_records(
        read_records(spark, data_dir, ALL_FEEDS), ALL_FEEDS, ["slot", "texts"]
    )
    cells = cells.selectExpr(
        "state", "feed", "name", "date", "get(texts, slot) AS value"
    )

    def clean_and_write(
        source: str, table: str, df: DataFrame, rules: list[Rule]
    ) -> list[dict]:
        metrics = clean(
            df, rules, partial(write_parquet, folder=f"{version_path}/{table}.parquet")
        )
        return [{"source": source, **metric._asdict()} for metric in metrics]

    source_metrics = run_concurrently(
        spark,
        lambda: clean_and_write(
            "hospital_weeks", "hospital_weeks", hospitals, hospital_rules()
        ),
        lambda: clean_and_write("zip_overlap", "zip_shares", shares, share_rules()),
        lambda: clean_and_write("feed_pages", "feed_cells", cells, feed_cell_rules()),
    )
    metrics_table = pa.Table.from_pylist(
        [metric for metrics in source_metrics for metric in metrics]
    )
    metrics_df = overwrite_parquet(
        spark.createDataFrame(metrics_table).coalesce(1),
        f"{version_path}/cleaning_losses.parquet",
    )
    touch(spark, f"{version_path}/{SUCCESS_MARKER}")
    return metrics_df
