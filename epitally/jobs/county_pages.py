"""Export one ready-to-serve JSON document per county with all the data for its dashboard page.

The export is JSON Lines, sharded by state and county (``storage.layout``), so a county lookup
reads one shard. Each export is a new version whose name ends with its shard count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    from_json,
    sort_array,
    struct,
)

from epitally.plans.county import county_daily
from epitally.plans.demographics import demographic_rates
from epitally.plans.facilities import facility_cases
from epitally.plans.geography import COUNTY, county_names
from epitally.plans.trends import read_recent_zip_days, compare_recent_to_prior
from epitally.storage.folders import SUCCESS_MARKER_OPTIONS, exists, resolve_output_dir
from epitally.storage.layout import SHARD_COLUMN, ShardLayout
from epitally.storage.published import COUNTY_FIPS_KEY, TABLES, TableSpec
from epitally.storage.versions import get_current_version_path, get_next_version_path

# Element schema, sort order and county join keys for each array field in a document.
SECTIONS = {
    "days": TableSpec(TABLES["county_daily"].schema, ("date",), COUNTY_FIPS_KEY),
    "zips": TableSpec(
        """level string, state string, place string, fips string, recent_cases bigint,
        prior_cases bigint, change bigint, change_ratio double""",
        ("place",),
        COUNTY_FIPS_KEY,
    ),
    "facilities": TableSpec(
        """facility_id bigint, facility string, facility_type string, state string, fips string,
        county string, report_date date, cases bigint, deaths bigint""",
        ("facility_id",),
        COUNTY_FIPS_KEY,
    ),
    "demographics": TableSpec(
        """state string, breakdown string, group_name string, confirmed_cases bigint,
        deaths bigint, population bigint, cases_per_100k double, deaths_per_100k double""",
        ("breakdown", "group_name"),
        ("state",),
    ),
}

DOCUMENT_SCHEMA = ", ".join(
    [
        TABLES["county_names"].schema,
        *(
            f"{name} array<struct<{section.schema}>>"
            for name, section in SECTIONS.items()
        ),
    ]
)

_EXPORT = "county_pages.json"
_SHARDS_PREFIX = "shards-"


def build_county_documents(names: DataFrame, **section_dfs: DataFrame) -> DataFrame:
    """Join each section onto ``names`` as a sorted array of structs, without truncation."""
    pages = names.select(*TABLES["county_names"].columns)
    for name, section in SECTIONS.items():
        sortable_entry = struct(*section.order, struct(*section.columns).alias("entry"))
        sorted_entries = sort_array(collect_list(sortable_entry))["entry"]
        aggregated = (
            section_dfs[name].groupBy(*section.keys).agg(sorted_entries.alias(name))
        )
        pages = pages.join(aggregated.hint("merge"), list(section.keys), "left")
        pages = pages.withColumn(name, coalesce(name, array()))
    return pages.select(*TABLES["county_names"].columns, *SECTIONS)


def export_county_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per county and return a summary of each stored document."""
    out_dir = resolve_output_dir(spark, out_dir, "county_pages")
    zips = compare_recent_to_prior(read_recent_zip_days(spark, data_dir))
    documents = build_county_documents(
        county_names(spark, data_dir),
        days=county_daily(spark, data_dir),
        zips=zips.selectExpr("'zip' AS level", "zip AS place", "*"),
        facilities=facility_cases(spark, data_dir),
        demographics=demographic_rates(spark, data_dir),
    )
    write_documents(documents, out_dir)

    def build_sum_sql(array_expr: str) -> str:
        non_null = f"array_compact({array_expr})"
        return f"if(size({non_null}) = 0, NULL, aggregate({non_null}, 0L, (sum, n) -> try_add(sum, n)))"

    return read_documents(spark, out_dir).selectExpr(
        *COUNTY,
        "fips",
        "county_name",
        "days.cases AS daily_cases",
        "zips.place AS zip_codes",
        "facilities.facility_id AS facility_ids",
        "demographics.group_name AS group_names",
        "array_max(days.date) AS last_date",
        f"{build_sum_sql('days.new_deaths')} AS new_deaths_sum",
        f"{build_sum_sql('zips.recent_cases')} AS zip_recent_cases",
    )


def write_documents(documents: DataFrame, out_dir: str) -> None:
    """Write a new export version. Readers see the previous version until the write completes."""
    layout = ShardLayout.of(documents, COUNTY)
    label = f"{_SHARDS_PREFIX}{layout.shards}"
    version_path = get_next_version_path(
        documents.sparkSession, f"{out_dir}/{_EXPORT}", label
    )
    writer = layout.with_shard(layout.gather(documents)).write.options(
        **SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(SHARD_COLUMN).json(
        version_path, encoding="UTF-8", ignoreNullFields=False
    )


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all documents from the latest complete export using ``DOCUMENT_SCHEMA``."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(
        mode="FAILFAST", recursiveFileLookup=True
    )
    return reader.json(_find_latest_export(spark, export_dir))


def county_page(
    spark: SparkSession, export_dir: str, state: str, county: str
) -> DataFrame:
    """Return a county's exported JSON ``document``, if any, reading only its shard."""
    version_path = _find_latest_export(spark, export_dir)
    layout = ShardLayout(COUNTY, int(version_path.rpartition(_SHARDS_PREFIX)[2]))
    shard_path = f"{version_path}/{layout.folder_of(state, county)}"
    lines = spark.read.text(
        [shard_path] if exists(spark, shard_path) else [], lineSep="\n"
    )
    key = from_json("value", "state string, county string")
    return lines.filter((key.state == state) & (key.county == county)).toDF("document")


def _find_latest_export(spark: SparkSession, export_dir: str) -> str:
    version_path = get_current_version_path(spark, f"{export_dir}/{_EXPORT}")
    if version_path is None:
        raise FileNotFoundError(
            f"no county pages have been exported completely to {export_dir}"
        )
    return version_path
