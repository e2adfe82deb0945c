"""Tests for edge cases in the panel business rules, using hand-calculated expected values."""

from datetime import date
from itertools import accumulate

import pytest

from epitally.plans import (
    county,
    demographics,
    drilldown,
    facilities,
    geography,
    occupancy,
    statewide,
    trends,
    zips,
)
from tests.compare import collect_sorted_rows
from tests.inputs import (
    BASE_FETCH_TIME,
    days,
    make_hospital_row,
    make_page,
    write_tables,
)

WEEK = date(2020, 12, 25)
SUPPRESSED_VALUE = -999999.0

# Weekly new cases of 110, 0, 121, 0 and 134: an increase of exactly 10%, then just over 10%.
NORTH_TOTALS = [0] + [
    total for total in accumulate((110, 0, 121, 0, 134)) for _ in range(7)
]

# 21 new cases in a week among 20,000 residents is a daily rate of exactly 15 per 100,000.
SOUTH_TOTALS = [3 * day for day in range(8)] + [23] * 28


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pages = [
        make_page(
            "cases_by_county",
            days(north=NORTH_TOTALS, south=SOUTH_TOTALS, unknown=[1] * 36),
        ),
        make_page(
            "confirmed_deaths_by_county", days(unknown=[1, 2, 3, 4]), page_offset=8
        ),
        make_page("probable_deaths_by_county", days(unknown=[None, 10])),
        make_page(
            "confirmed_deaths_statewide", days(Count_=[1, 2, 3, 1]), page_offset=9
        ),
        make_page("probable_deaths_statewide", days(Count_=[10, 10, 10])),
        make_page("hospital_census", days(a=[5, None, 7], b=[1, 1, 1], c=[6, 1, 8])),
        make_page(
            "cases_by_zip",
            [{"ZIP": "007", "a": 10, "b": None, "c": 12}, {"ZIP": "7", "a": 1}],
        ),
        make_page(
            "cases_by_age", days(Age_80plus=[7, 8], Age_Unknown=[1, 1]), page_offset=15
        ),
        make_page(
            "confirmed_deaths_by_age",
            days(Age_80plus=[3], Age_Unknown=[1]),
            page_offset=5,
        ),
        make_page("probable_deaths_by_age", days(Age_80plus=[None], Age_Unknown=[1])),
        make_page("cases_by_race", days(African_American=[7]), page_offset=7),
        make_page(
            "confirmed_deaths_by_race", days(African_American=[3]), page_offset=7
        ),
        make_page("probable_deaths_by_race", days(African_American=[None])),
    ]
    overlap_ratios = [
        ("007", "01", "9.5E-3"),
        ("007", "02", "0.4"),
        ("007", "99", "0.6"),
    ]
    overlap_ratios += [("008", "03", "0.5"), ("008", "02", " .5"), ("009", "03", "n/a")]
    return write_tables(
        tmp_path_factory.mktemp("panels"),
        feed_pages=pages,
        county_codes=[
            (1, "A", "south", "02"),
            (2, "A", "unknown", None),
            (3, "A", "north", "01"),
            (4, "A", "west", "03"),
        ],
        county_labels=[(7, "A", "South"), (8, "A", "North"), (9, "A", "West")],
        county_population=[("01", "north", 30_000), ("02", "south", 20_000)],
        zip_population=[("007", 1000)],
        zip_overlap=[
            {"zip": zip_code, "fips": fips, "tot_ratio": ratio}
            for zip_code, fips, ratio in overlap_ratios
        ],
        hospital_weeks=[
            make_hospital_row(1, WEEK, [10.0, 8.0, None, SUPPRESSED_VALUE], "01"),
            make_hospital_row(2, WEEK, [10.0, 8.0, 4.0, SUPPRESSED_VALUE], "02"),
            make_hospital_row(3, WEEK, [10.0, 10.0, 2.0, 1.0], "03"),
            make_hospital_row(4, WEEK, [90.0, 0.0, 2.0, 2.0], "03"),
        ],
        facility_reports=[
            (1, 1, "Elm", "Prison", "A", "01", date(2020, 5, 1), BASE_FETCH_TIME, 4, 0),
            (
                2,
                1,
                "Elm",
                "Prison",
                "A",
                "02",
                date(2020, 5, 2),
                BASE_FETCH_TIME,
                3,
                None,
            ),
        ],
    )


def test_county_deaths_require_both_feeds_and_keep_unknown_county(spark, data_dir):
    assert collect_sorted_rows(
        county.county_deaths(spark, data_dir), "date", "fips", "deaths", "new_deaths"
    ) == [
        (date(2020, 4, 13), None, 3, None),
        (date(2020, 4, 14), None, 14, 11),
    ]


def test_state_deaths_use_confirmed_feed_dates_and_can_decrease(spark, data_dir):
    actual = collect_sorted_rows(
        statewide.state_deaths(spark, data_dir), "date", "deaths", "new_deaths"
    )
    assert [row[1:] for row in actual] == [(1, None), (2, 1), (13, 11), (11, -2)]


def test_census_dates_are_assigned_before_dropping_incomplete_rows(spark, data_dir):
    actual = collect_sorted_rows(
        statewide.state_hospitalizations(spark, data_dir), "date", "total_hospit"
    )
    assert actual == [(date(2020, 3, 26), 6), (date(2020, 3, 28), 8)]


def test_null_zip_total_yields_zero_new_cases_then_spike(spark, data_dir):
    actual = collect_sorted_rows(
        zips.zip_daily(spark, data_dir), "date", "zip", "cases", "new_cases"
    )
    assert [row[1:] for row in actual] == [
        ("007", 10, None),
        ("007", 0, 0),
        ("007", 12, 12),
    ]


def test_snapshots_use_latest_common_date_and_only_age_fills_nulls(spark, data_dir):
    assert collect_sorted_rows(demographics.age_snapshot(spark, data_dir)) == [
        ("A", "80+", 7, 3)
    ]
    assert collect_sorted_rows(demographics.race_snapshot(spark, data_dir)) == [
        ("A", "Black", 7, None)
    ]


def test_occupancy_distinguishes_zero_beds_from_missing_report(spark, data_dir):
    weekly_df = occupancy.county_occupancy_weekly(spark, data_dir)
    assert collect_sorted_rows(weekly_df, "county", *occupancy.AGGREGATE_COLUMNS) == [
        ("north", 10.0, 8.0, 0.8, 0.0, 0.0, None),
        ("south", None, None, None, None, None, None),
        ("west", 100.0, 10.0, 0.1, 4.0, 3.0, 0.75),
    ]
    assert occupancy.county_occupancy_weekly(spark, data_dir, states=["B"]).isEmpty()


def test_crosswalk_compares_ratios_numerically_among_known_counties(spark, data_dir):
    actual = collect_sorted_rows(
        geography.zip_crosswalk(spark, data_dir), "zip", "fips"
    )
    assert actual == [("007", "02"), ("008", "02"), ("009", "03")]


def test_trend_classification_at_threshold_boundaries(spark, data_dir):
    classes = {
        (row.county, (row.date - date(2020, 3, 15)).days): (row.level, row.direction)
        for row in trends.trend_class(spark, data_dir).collect()
    }
    assert [classes["south", day][0] for day in (6, 7, 8)] == [None, "high", "low"]
    directions = [classes["north", day][1] for day in (20, 21, 28, 35)]
    assert directions == [None, "steady", "steady", "increasing"]
    assert classes["south", 21][1] == "decreasing"


def test_drilldown_requires_exact_display_name_match(spark, data_dir):
    assert set(
        collect_sorted_rows(
            drilldown.county_drilldown(spark, data_dir, "North"), "fips"
        )
    ) == {("01",)}
    assert drilldown.zip_drilldown(spark, data_dir, "South").count() == 3
    assert drilldown.zip_drilldown(spark, data_dir, "south").isEmpty()


def test_facility_is_assigned_to_county_of_latest_report(spark, data_dir):
    assert facilities.facility_cases(spark, data_dir, "north").isEmpty()
    south_df = facilities.facility_cases(spark, data_dir, "south")
    assert collect_sorted_rows(south_df, "cases", "deaths") == [(3, None)]
