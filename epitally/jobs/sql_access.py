"""Query the published tables in Spark SQL, with the library's SQL functions registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.numbers import RATE_BASE
from epitally.functions.sql import register_functions
from epitally.jobs.publish import publish_county_daily
from epitally.sources.tables import read_table
from epitally.storage.folders import resolve_output_dir
from epitally.storage.layout import SHARD_COLUMN
from epitally.storage.published import TABLES, Publication, Release

_MAP_LABELS = f"""
    WITH latest AS (
        SELECT fips,
            max_by(per_capita(cases, population), struct(date, state, county)) AS cases_per_100k
        FROM county_daily GROUP BY fips)
    SELECT feature_id, fips, name AS county_name, cases_per_100k,
        format_thousands(cases_per_100k) AS rate_label,
        one_in_n(cases_per_100k / {RATE_BASE}) AS fraction_label
    FROM {{features}} LEFT JOIN latest USING (fips)"""


def register_release_views(release: Release) -> None:
    """Register the SQL functions and a view named after each table in the release.

    Each panel also gets a table function such as ``zip_daily_of(state, fips)``, which returns one
    county's rows and reads only that county's shard.
    """
    register_functions(release.publication.spark)
    for name in filter(release.has, TABLES):
        release.create_view(name)
        if TABLES[name].keys:
            _register_lookup_function(release, name)


def query_published(
    spark: SparkSession, published_dir: str, statement: str, file_format: str = "csv"
) -> DataFrame:
    """Run SQL against the current release, with functions such as ``per_capita`` registered."""
    register_release_views(Publication(spark, published_dir, file_format).release())
    return spark.sql(statement)


def published_map_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the county panel and derive each map feature's labels from it using only SQL."""
    publication = Publication(
        spark, resolve_output_dir(spark, out_dir, "map_labels"), "parquet"
    )
    publish_county_daily(spark, data_dir, publication.folder, publication.file_format)
    register_release_views(publication.release())
    return spark.sql(_MAP_LABELS, features=read_table(spark, data_dir, "map_features"))


def _register_lookup_function(release: Release, name: str) -> None:
    layout, table = release.layout(name), TABLES[name]
    release.scan(name).createOrReplaceTempView(f"{name}_shards")
    param_names = [f"wanted_{key}" for key in layout.keys]
    release.publication.spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_of({" string, ".join(param_names)} string)
            RETURNS TABLE ({table.schema})
            RETURN SELECT {", ".join(table.columns)} FROM {name}_shards
            WHERE {SHARD_COLUMN} = {layout.shard_sql(*param_names)}
                AND {" AND ".join(f"{key} = wanted_{key}" for key in layout.keys)}"""
    )
