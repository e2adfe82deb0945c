"""Tests for cleaning rules, their discard counts, and hospital county recovery."""

from datetime import date

from pyspark.sql.functions import col, isnull

from epitally.functions.numbers import to_number
from epitally.jobs.cleaning import clean_sources
from epitally.jobs.county_recovery import recover_hospital_counties
from epitally.operators.cleaning import clean, conversion_rule, drop
from epitally.plans.occupancy import county_occupancy_weekly, weekly_occupancy
from epitally.sources.cells_sql import CELLS_SQL
from epitally.sources.tables import read_table
from epitally.storage.versions import get_current_version_path
from tests.compare import assert_matches_sql, assert_same_frame, collect_sorted_rows
from tests.inputs import make_hospital_row, write_tables
from tests.measure import measured


def test_rules_apply_in_order_and_count_discards_in_single_scan(spark, tmp_path):
    rows = [("a", "1"), ("a", "-2"), ("a", "n/a"), ("b", None), ("b", "x"), (None, "y")]
    spark.createDataFrame(rows, "kind string, value string").write.parquet(
        f"{tmp_path}/in"
    )
    rules = [
        drop("unsorted", "kind", isnull("kind")),
        conversion_rule("not_numeric", "value", to_number).per("kind", ["a", "b", "c"]),
        drop("negative", "value", col("value") < 0),
    ]
    source_df = spark.read.parquet(f"{tmp_path}/in")
    with measured(spark) as metrics:
        discard_counts = clean(
            source_df, rules, lambda df: df.write.parquet(f"{tmp_path}/out")
        )
    assert metrics["inputRecords"] == len(rows)
    assert discard_counts == [
        ("unsorted", "kind", 6, 1),
        ("not_numeric", "a", 3, 1),
        ("not_numeric", "b", 2, 1),
        ("not_numeric", "c", 0, 0),
        ("negative", "value", 5, 1),
    ]
    cleaned_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert cleaned_rows == [("a", None), ("a", 1.0), ("b", None), ("b", None)]


def test_cleaning_scans_each_source_once_and_preserves_downstream_results(
    spark, messy, messy_dir, tmp_path
):
    with measured(spark) as metrics:
        clean_sources(spark, messy_dir, tmp_path)
    sources = ("hospital_weeks", "zip_overlap", "feed_pages")
    assert metrics["inputRecords"] == sum(len(messy[source]) for source in sources)
    version_path = get_current_version_path(spark, f"{tmp_path}/cleaned")
    assert_matches_sql(
        spark.read.parquet(f"{version_path}/feed_cells.parquet"), messy_dir, CELLS_SQL
    )
    codes_df = read_table(spark, messy_dir, "county_codes")
    occupancy_df = weekly_occupancy(
        read_table(spark, version_path, "hospital_weeks"), codes_df
    )
    assert_same_frame(occupancy_df, county_occupancy_weekly(spark, messy_dir))


def test_empty_sources_report_zero_counts_for_every_rule(spark, tmp_path):
    discard_counts_df = clean_sources(spark, write_tables(tmp_path))
    assert (
        collect_sorted_rows(discard_counts_df, "examined", "discarded") == [(0, 0)] * 31
    )


def test_county_recovery_uses_first_matching_rule_and_adds_rows_to_rollup(
    spark, tmp_path
):
    week = date(2021, 1, 1)
    beds = [10.0, 5.0, 2.0, 1.0]
    locations = [
        ("01", "z2"),
        ("1", "z2"),
        ("0001", None),
        (" 01", "z2"),
        (None, "z9"),
        ("", None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        hospital_weeks=[
            *(
                make_hospital_row(key, week, beds, fips, zip=z)
                for key, (fips, z) in enumerate(locations)
            ),
            make_hospital_row(6, week, beds, "01", None, zip="z2"),
        ],
        county_codes=[
            (1, "A", "north", "01"),
            (2, "A", "east", "001"),
            (3, "A", "south", "02"),
        ],
        zip_overlap=[{"zip": "z2", "fips": "02"}],
    )
    recovered_df = recover_hospital_counties(spark, data_dir, tmp_path / "out")
    assert [
        row[1:]
        for row in collect_sorted_rows(
            recovered_df, "hospital_pk", "county", "matched_by"
        )
    ] == [
        ("north", "code"),
        ("east", "zeros"),
        ("east", "zeros"),
        ("south", "zip"),
        *[(None, "none")] * 3,
    ]
    assert (
        spark.read.parquet(
            f"{tmp_path}/out/reports/hospital_rows_without_county"
        ).count()
        == 3
    )
    repaired_df = read_table(spark, f"{tmp_path}/out/repaired", "hospital_weeks")
    occupancy_df = weekly_occupancy(
        repaired_df, read_table(spark, data_dir, "county_codes")
    )
    assert collect_sorted_rows(occupancy_df, "county", "icu_beds") == [
        ("east", 4.0),
        ("north", 2.0),
        ("south", 2.0),
    ]
