"""Tests for address-share workbooks. The corrupt files are synthetic test data."""

import csv
from datetime import date

import pytest
from epitally.jobs.publish import publish_workbook_crosswalks
from epitally.plans.geography import SHARE_COLUMNS, crosswalk_changes
from tests.compare import collect_sorted_rows
from tests.inputs import make_workbook, write_tables

MARCH, JUNE, SEPTEMBER, DECEMBER = (date(2020, month, 1) for month in (3, 6, 9, 12))


def shares(*rows: tuple) -> bytes:
    sheet_rows = [
        (zip_code, fips, "0", None, "0", ratio) for zip_code, fips, ratio in rows
    ]
    return make_workbook([SHARE_COLUMNS, *sheet_rows])


@pytest.fixture(scope="module")
def releases(tmp_path_factory):
    march_workbook = shares(
        ("001", "01", "9.5E-3"), ("002", "01", None), (None, "01", "1")
    )
    extra_march_workbook = shares(
        ("001", "02", "0.4"), ("001", "11", "0.1"), ("001", "9", "1")
    )
    december_workbook = shares(
        ("001", "01", ".5"), ("001", "02", ".5"), ("002", "02", "1")
    )
    return write_tables(
        tmp_path_factory.mktemp("releases"),
        county_codes=[
            (1, "A", "north", "01"),
            (2, "A", "south", "02"),
            (3, "B", "far", "11"),
        ],
        zip_population=[("001", 500)],
        zip_workbooks=[
            ("march-a", MARCH, march_workbook),
            ("march-a (copy)", MARCH, march_workbook),
            ("march-b", MARCH, extra_march_workbook),
            ("june", JUNE, march_workbook[:150]),
            ("september", SEPTEMBER, shares(("001", "01", "1"), ("001", "11", "0.9"))),
            ("december", DECEMBER, december_workbook),
        ],
    )


def test_each_release_is_published_as_its_own_crosswalk(spark, releases, tmp_path):
    assert collect_sorted_rows(
        publish_workbook_crosswalks(spark, releases, tmp_path)
    ) == [
        (MARCH, "A", "001", "02", "south"),
        (MARCH, "A", "002", "01", "north"),
        (MARCH, "B", "001", "11", "far"),
        (SEPTEMBER, "A", "001", "01", "north"),
        (SEPTEMBER, "B", "001", "11", "far"),
        (DECEMBER, "A", "001", "01", "north"),
        (DECEMBER, "A", "002", "02", "south"),
    ]
    files = tmp_path.glob(
        f"release_crosswalks.csv/version-*/release_date={DECEMBER}/*.csv"
    )
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted((row["zip"], row["fips"]) for row in rows) == [
        ("001", "01"),
        ("002", "02"),
    ]


def test_crosswalk_changes_compare_against_previous_readable_release(spark, releases):
    assert collect_sorted_rows(crosswalk_changes(spark, releases)) == [
        (SEPTEMBER, "A", "001", "moved", "02", "01", 500),
        (SEPTEMBER, "A", "002", "removed", "01", None, None),
        (DECEMBER, "A", "002", "added", None, "02", None),
        (DECEMBER, "B", "001", "removed", "11", None, 500),
    ]
