"""Input table schemas and readers. Codes are stored as strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.storage.folders import is_file

_HOSPITAL_SCHEMA = """
    hospital_pk bigint, collection_week date, state string, hospital_name string,
    hospital_subtype string, address string, zip string, fips_code string,
    all_adult_hospital_inpatient_beds_7_day_avg double,
    all_adult_hospital_inpatient_bed_occupied_7_day_avg double,
    total_staffed_adult_icu_beds_7_day_avg double,
    staffed_adult_icu_bed_occupancy_7_day_avg double,
    total_beds_7_day_avg double, confirmed_patients_7_day_avg double,
    emergency_visits_7_day_sum double, remarks string"""

SCHEMAS = {
    "feed_pages": """
        page_id bigint, state string, feed string, fetched_at timestamp, page_offset int,
        body string""",
    "feed_services": "address string, state string, feed string, page_size int, max_offset int",
    "hospital_weeks": _HOSPITAL_SCHEMA,
    "hospital_updates": f"update_id bigint, received_at timestamp, {_HOSPITAL_SCHEMA}",
    "facility_reports": """
        report_id bigint, facility_id bigint, facility string, facility_type string,
        state string, fips string, report_date date, received_at timestamp, cases bigint,
        deaths bigint""",
    "county_codes": "line_no bigint, state string, county string, fips string",
    "county_labels": "line_no bigint, state string, county_name string",
    "county_population": "fips string, county string, population bigint",
    "zip_population": "zip string, population bigint",
    "group_population": "state string, breakdown string, group_name string, population bigint",
    "zip_overlap": """
        zip string, fips string, res_ratio string, bus_ratio string, oth_ratio string,
        tot_ratio string""",
    "zip_workbooks": "file_name string, release_date date, content binary",
    "map_features": "feature_id bigint, fips string, name string, arcs array<bigint>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a file or an optionally partitioned directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return _reorder_to_schema(df, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # A streaming source only accepts a single file through a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _reorder_to_schema(reader.parquet(path), name)


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a DDL schema without nested fields, as in ``SCHEMAS``."""
    return dict(field.split() for field in schema.split(","))


def _reorder_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Restore the declared column order, since Spark puts partition columns last."""
    columns = list(parse_column_types(SCHEMAS[name]))
    return df if df.columns == columns else df.select(*columns)
