"""Serve county lookup requests using only the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, min_by

from epitally.jobs.publish import publish_all
from epitally.jobs.refresh import builders_from_inputs
from epitally.operators.joins import broadcast_if_small, union_by_name
from epitally.plans.drilldown import DEFAULT_COUNTY
from epitally.sources.tables import read_table
from epitally.storage.folders import checkpoint, resolve_output_dir
from epitally.storage.published import TABLES, Publication, Release

# Published panel per geographic level. The level is also the name of the panel's location column.
PANELS = {"county": "county_daily", "zip": "zip_daily"}

_LEADING_COLUMNS = (
    *("county_name", "state", "level", "place", "date", "county", "fips"),
    *("population", "cases", "new_cases", "cases_per_100k"),
)


class CountyService:
    """Serves county lookup requests from a single release.

    County names are read and panel files are listed once, at initialization. Each request then
    reads only the shards that contain its counties.
    """

    def __init__(self, release: Release) -> None:
        grouped_names = release.read("county_names", order_as="listed_at").groupBy(
            "county_name", "state"
        )
        self._codes = checkpoint(
            grouped_names.agg(min_by("fips", "listed_at").alias("fips"))
        )
        self._panels = {
            level: (release.layout(table), release.scan(table))
            for level, table in PANELS.items()
        }

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the county and ZIP panel rows for each distinct ``county_name`` in ``requests``.

        Within each state, a name resolves to the first listed county that matches exactly. Unknown
        names return no rows. Each shard is read at most once per batch.
        """
        requested_names = requests.select("county_name")
        lookup_keys = broadcast_if_small(
            self._codes.join(requested_names, "county_name", "semi")
        )
        df = union_by_name(
            layout.lookup(panel, lookup_keys).withColumns(
                {"level": lit(level), "place": col(level)}
            )
            for level, (layout, panel) in self._panels.items()
        )
        return df.select(
            *dict.fromkeys([*_LEADING_COLUMNS, *TABLES["county_daily"].columns])
        )

    def counties(self, *county_names: str) -> DataFrame:
        """Return the result of ``answer`` for the given county display names."""
        name_column = explode(lit(list(county_names)).cast("array<string>")).alias(
            "county_name"
        )
        return self.answer(
            self._codes.sparkSession.range(1, numPartitions=1).select(name_column)
        )


def published_counties(
    spark: SparkSession,
    published_dir: str,
    county_names: Sequence[str],
    file_format: str = "csv",
) -> DataFrame:
    """Return the current release's county and ZIP panel rows for the given display names."""
    release = Publication(spark, published_dir, file_format).release()
    return CountyService(release).counties(*county_names)


def serve_county_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both panels and the county names, then look up every name in ``county_labels``."""
    service = CountyService(_publish_panels(spark, data_dir, out_dir))
    return service.answer(read_table(spark, data_dir, "county_labels"))


def serve_one_county(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    county_name: str = DEFAULT_COUNTY,
) -> DataFrame:
    """Publish both panels and the county names, then look up one name, reading only its shards."""
    return CountyService(_publish_panels(spark, data_dir, out_dir)).counties(
        county_name
    )


def _publish_panels(spark: SparkSession, data_dir: str, out_dir: str | None) -> Release:
    publication = Publication(
        spark, resolve_output_dir(spark, out_dir, "county_requests")
    )
    builders = builders_from_inputs(read_table(spark, data_dir, "feed_pages"), data_dir)
    required_tables = (*PANELS.values(), "county_names")
    return publish_all(publication, {name: builders[name] for name in required_tables})
