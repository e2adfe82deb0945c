"""Recipes for exporting and publishing tables to downstream tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs.publish import publish_all
from epitally.jobs.refresh import describe_by_state
from epitally.plans.geography import county_names, zip_crosswalk
from epitally.plans.geography_sql import COUNTY_NAMES_SQL, ZIP_CROSSWALK_SQL
from epitally.sources.tables import read_table
from epitally.storage.files import read_csv, write_csv
from epitally.storage.folders import resolve_output_dir
from epitally.storage.published import Publication


def export_facility_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the facility reports to CSV and return the rows read back from the export."""
    reports = read_table(spark, data_dir, "facility_reports")
    csv_path = (
        f"{resolve_output_dir(spark, out_dir, 'facility_export')}/facility_reports.csv"
    )
    write_csv(reports, csv_path)
    return read_csv(spark, csv_path, reports.schema)


EXPORTED_REPORTS_SQL = """
SELECT report_id, facility_id,
    nullif(nullif(COLUMNS(['facility', 'facility_type', 'state', 'fips']), ''), 'NA'),
    report_date, received_at, cases, deaths
FROM facility_reports"""


def publish_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the two geographic lookups as named tables and return their row counts by state."""
    publication = Publication(spark, resolve_output_dir(spark, out_dir, "lookups"))
    builders = {
        "zip_crosswalk": partial(zip_crosswalk, spark, data_dir),
        "county_names": partial(county_names, spark, data_dir),
    }
    release = publish_all(publication, builders)
    return describe_by_state(release, builders).select(
        "table_name", "state", "row_count"
    )


LOOKUP_ROW_COUNTS_SQL = f"""
SELECT 'zip_crosswalk' AS table_name, state, count(*) AS row_count
FROM ({ZIP_CROSSWALK_SQL}) GROUP BY state
UNION ALL
SELECT 'county_names', state, count(*) FROM ({COUNTY_NAMES_SQL}) GROUP BY state"""
