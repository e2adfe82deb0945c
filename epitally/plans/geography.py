"""County reference data: FIPS codes, display names, populations and the ZIP-to-county crosswalk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc_nulls_last, sort_array

from epitally.functions.numbers import to_number
from epitally.operators.aggregates import best_per_group
from epitally.operators.joins import pair_by_position, find_length_mismatches
from epitally.sources.tables import read_tables
from epitally.sources.workbooks import parse_first_sheets, explode_sheet_rows
from epitally.storage.folders import checkpoint

COUNTY = ("state", "county")
SHARE_COLUMNS = ("zip", "fips", "res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")


def listed_counties(codes: DataFrame) -> DataFrame:
    """Return one row per state and county with its ``fips``, which is null for ``unknown``."""
    return codes.groupBy(*COUNTY).agg(F.min("fips").alias("fips"))


def counties_with_fips(codes: DataFrame) -> DataFrame:
    """Every distinct state, county and non-null ``fips``."""
    return codes.filter("fips IS NOT NULL").select(*COUNTY, "fips").distinct()


def county_by_fips(codes: DataFrame) -> DataFrame:
    """Return one county per state and ``fips``, the first alphabetically if several share a code."""
    return codes.groupBy("state", "fips").agg(F.min("county").alias("county"))


def counties_with_population(codes: DataFrame, population: DataFrame) -> DataFrame:
    """Join counties to their ``population`` on slug and FIPS code, dropping unmatched counties."""
    matched = codes.select(*COUNTY, "fips").join(population, ["county", "fips"])
    return best_per_group(matched, COUNTY, ["fips"])


def assign_display_names(labels: DataFrame, codes: DataFrame) -> DataFrame:
    """Match each state's display names to its counties with a FIPS code, by list ``position``.

    States whose two lists differ in length are excluded, because their names would be misaligned.
    """
    return pair_by_position(
        labels, codes.filter("fips IS NOT NULL"), ["state"], "line_no"
    )


def find_name_count_mismatches(labels: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the states that ``assign_display_names`` excludes, with both list lengths."""
    mismatches = find_length_mismatches(
        labels, codes.filter("fips IS NOT NULL"), ["state"]
    )
    return mismatches.toDF("state", "display_names", "coded_counties")


def county_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's display name, slug, FIPS code and list ``position``."""
    counties = assign_display_names(
        *read_tables(spark, data_dir, "county_labels", "county_codes")
    )
    return counties.select("state", "county_name", "county", "fips", "position")


def assign_zips(
    shares: DataFrame, codes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign each ZIP, per state it overlaps, to the listed county with the largest address share.

    Shares are compared numerically and unparseable values rank last. Ties go to the lowest ``fips``.
    """
    candidates = shares.filter("zip IS NOT NULL").join(county_by_fips(codes), "fips")
    with_share = candidates.withColumn("share", to_number("tot_ratio"))
    group_keys = [*within, "state", "zip"]
    best = best_per_group(
        with_share, group_keys, [desc_nulls_last("share"), "fips", "county"]
    )
    return best.select(*group_keys, "fips", "county")


def zip_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ZIP-to-county crosswalk from the address share table."""
    return assign_zips(*read_tables(spark, data_dir, "zip_overlap", "county_codes"))


def parse_share_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse the address share workbooks, rebalancing first because the files are few and large."""
    return parse_first_sheets(workbooks.hint("rebalance"), len(SHARE_COLUMNS))


def crosswalks_by_release(sheets: DataFrame, codes: DataFrame) -> DataFrame:
    """Build one crosswalk per ``release_date`` from all the sheets in that release."""
    return assign_zips(
        explode_sheet_rows(sheets, SHARE_COLUMNS), codes, within=["release_date"]
    )


def crosswalk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIPs added, removed or moved in each release, compared with the previous one."""
    workbooks, codes, population = read_tables(
        spark, data_dir, "zip_workbooks", "county_codes", "zip_population"
    )
    crosswalks = checkpoint(
        crosswalks_by_release(parse_share_workbooks(workbooks), codes)
    )
    releases = crosswalks.agg(sort_array(collect_set("release_date"))).scalar()
    with_releases = crosswalks.withColumn("releases", releases)
    next_release = "get(releases, int(array_position(releases, release_date)))"
    old = with_releases.selectExpr(
        f"{next_release} AS release_date", "state", "zip", "fips AS old_fips"
    )
    new = with_releases.filter("release_date > releases[0]").selectExpr(
        "release_date", "state", "zip", "fips AS new_fips"
    )
    joined = old.filter("release_date IS NOT NULL").join(
        new, ["release_date", "state", "zip"], "full"
    )
    changed = joined.filter("NOT old_fips <=> new_fips").join(population, "zip", "left")
    return changed.selectExpr(
        "release_date",
        "state",
        "zip",
        """CASE WHEN old_fips IS NULL THEN 'added'
                WHEN new_fips IS NULL THEN 'removed'
                ELSE 'moved' END AS change""",
        "old_fips",
        "new_fips",
        "population",
    )
