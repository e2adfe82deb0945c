"""Drill-down views for a county selected by display name, across all states with that name.

These are computed from the raw inputs. ``jobs.serve`` queries the published tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, min_by, try_divide

from epitally.operators.filters import filter_by_keys
from epitally.operators.joins import is_small
from epitally.plans.county import county_panel, read_counties
from epitally.plans.geography import assign_display_names, zip_crosswalk
from epitally.plans.occupancy import weekly_occupancy
from epitally.plans.trends import compare_recent_to_prior, get_recent_zip_days
from epitally.plans.zips import ZIP, build_enriched_histories, build_zip_panel
from epitally.sources.cells import get_current_cells, current_records
from epitally.sources.feeds import COUNTY_FEEDS, ZIP_CASES
from epitally.sources.tables import read_table, read_tables
from epitally.storage.folders import checkpoint

DEFAULT_COUNTY = "Quillmere"

_COUNTY_KEYS = ["state", "fips"]


def county_drilldown(
    spark: SparkSession, data_dir: str, county_name: str = DEFAULT_COUNTY
) -> DataFrame:
    """Return the county panel rows for ``county_name``; empty if no county matches."""
    pages, hospitals = _read_tables_for_county(
        spark, data_dir, county_name, "feed_pages", "hospital_weeks"
    )
    matched_counties = find_counties_by_name(spark, data_dir, county_name)
    counties = checkpoint(
        read_counties(spark, data_dir).join(matched_counties, _COUNTY_KEYS, "left_semi")
    )
    cells = get_current_cells(pages, COUNTY_FEEDS)
    if is_small(counties):
        # A county's headers all start with its slug, so filter out the rest before the shuffle.
        slugs = broadcast(counties.selectExpr("state AS in_state", "county AS slug"))
        cells = cells.join(
            slugs, expr("state = in_state AND startswith(name, slug)"), "semi"
        )
    return county_panel(cells, counties, weekly_occupancy(hospitals, counties))


def zip_drilldown(
    spark: SparkSession, data_dir: str, county_name: str = DEFAULT_COUNTY
) -> DataFrame:
    """Return the ZIP panel rows for the ZIPs that the crosswalk maps to ``county_name``."""
    matched_counties = find_counties_by_name(spark, data_dir, county_name)
    return build_zip_panel(
        _read_zip_histories_for_county(spark, data_dir, county_name).join(
            matched_counties, _COUNTY_KEYS, "left_semi"
        )
    )


def selected_county_zip_change(
    spark: SparkSession, data_dir: str, county_name: str = DEFAULT_COUNTY
) -> DataFrame:
    """Return recent cases, their change and their share of the county total for each ZIP."""
    changes = compare_recent_to_prior(
        get_recent_zip_days(
            _read_zip_histories_for_county(spark, data_dir, county_name)
        )
    )
    zips = changes.join(
        find_counties_by_name(spark, data_dir, county_name), _COUNTY_KEYS, "left_semi"
    )
    totals = zips.groupBy("state").agg(F.sum("recent_cases").alias("county_cases"))
    share = try_divide("recent_cases", "county_cases").alias("county_share")
    return zips.join(totals, "state").select(
        *ZIP, "fips", "recent_cases", "prior_cases", "change", "change_ratio", share
    )


def find_counties_by_name(
    spark: SparkSession, data_dir: str, county_name: str
) -> DataFrame:
    """Return the ``fips`` of each state's first county with exactly this display name."""
    counties = assign_display_names(
        *read_tables(spark, data_dir, "county_labels", "county_codes")
    )
    matches = counties.filter(col("county_name") == county_name)
    return matches.groupBy("state").agg(min_by("fips", "position").alias("fips"))


def _read_zip_histories_for_county(
    spark: SparkSession, data_dir: str, county_name: str
) -> DataFrame:
    (pages,) = _read_tables_for_county(spark, data_dir, county_name, "feed_pages")
    records = current_records(pages, [ZIP_CASES])
    population = read_table(spark, data_dir, "zip_population")
    return build_enriched_histories(records, population, zip_crosswalk(spark, data_dir))


def _read_tables_for_county(
    spark: SparkSession, data_dir: str, county_name: str, *table_names: str
) -> list[DataFrame]:
    """Read tables filtered to states with ``county_name``, to avoid parsing other states' pages."""
    labels = read_table(spark, data_dir, "county_labels")
    filter_states = filter_by_keys(
        labels.filter(col("county_name") == county_name).select("state")
    )
    return [
        filter_states(table) for table in read_tables(spark, data_dir, *table_names)
    ]
