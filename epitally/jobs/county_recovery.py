"""Recover the county for hospital rows with a missing, unknown or unpadded FIPS code.

The occupancy aggregation silently drops these rows. The repaired file replaces the national
hospital file as its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ltrim, struct

from epitally.operators.joins import broadcast_if_small
from epitally.plans.geography import counties_with_fips, zip_crosswalk
from epitally.plans.hospitals import HOSPITAL_WEEK
from epitally.sources.tables import read_tables
from epitally.storage.files import write_issue_report, overwrite_parquet
from epitally.storage.folders import resolve_output_dir

UNMATCHED = "none"


def with_counties(
    hospitals: DataFrame, county_codes: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Add ``fips``, ``county`` and ``matched_by`` (the matching rule) to each row.

    Rules match within the row's state, in priority order: exact FIPS code (``code``), FIPS code
    ignoring leading zeros (``zeros``), then ZIP code (``zip``). Ties are broken by lowest code,
    then name. Each lookup has at most one row per join key, so the row count is preserved.
    """
    counties = counties_with_fips(county_codes)
    rules = {
        "code": (col("fips_code"), counties, col("fips")),
        "zeros": (
            _strip_leading_zeros("fips_code"),
            counties,
            _strip_leading_zeros("fips"),
        ),
        "zip": (col("zip"), crosswalk, col("zip")),
    }
    joined = hospitals
    for rule, (hospital_key, lookup, lookup_key) in rules.items():
        best_match = F.min(struct("fips", "county", lit(rule).alias("matched_by")))
        deduplicated = lookup.groupBy("state", lookup_key.alias("_key")).agg(
            best_match.alias(f"_by_{rule}")
        )
        keyed = joined.withColumn("_key", hospital_key)
        joined = keyed.join(broadcast_if_small(deduplicated), ["state", "_key"], "left")
    matched = joined.withColumn("_match", coalesce(*[f"_by_{rule}" for rule in rules]))
    return matched.select(*hospitals.columns, "_match.*").fillna(
        {"matched_by": UNMATCHED}
    )


def recover_hospital_counties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the hospital file with repaired county codes and report unmatched rows.

    In ``repaired/hospital_weeks``, ``fips_code`` is the recovered code and ``filed_fips_code`` the
    original. The returned DataFrame names them ``fips`` and ``fips_code``, respectively.
    """
    out_dir = resolve_output_dir(spark, out_dir, "county_recovery")
    hospitals, county_codes = read_tables(
        spark, data_dir, "hospital_weeks", "county_codes"
    )
    matched = with_counties(hospitals, county_codes, zip_crosswalk(spark, data_dir))
    fips_columns = {"fips_code": col("fips"), "filed_fips_code": col("fips_code")}
    repaired = matched.withColumns(fips_columns).drop("fips")
    stored = overwrite_parquet(repaired, f"{out_dir}/repaired/hospital_weeks.parquet")
    match_results = stored.selectExpr(
        *HOSPITAL_WEEK,
        "state",
        "zip",
        "filed_fips_code AS fips_code",
        "fips_code AS fips",
        "county",
        "matched_by",
    )
    unmatched = match_results.filter(col("matched_by") == UNMATCHED)
    write_issue_report(
        unmatched.drop("fips", "county", "matched_by"),
        out_dir,
        "hospital_rows_without_county",
    )
    return match_results


def _strip_leading_zeros(column: str) -> Column:
    return ltrim(column, lit("0"))
