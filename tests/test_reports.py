"""Tests for reports derived from the panels, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from epitally.models import fits
from epitally.plans import (
    county,
    facilities,
    hospitals,
    patients,
    revisions,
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

COUNTIES = {
    "county_codes": [
        (1, "A", "north", "01"),
        (2, "A", "south_end", "02"),
        (3, "A", "west", "03"),
    ],
    "county_population": [("01", "north", 100_000), ("02", "south_end", 100_000)],
}


@pytest.fixture
def tables(tmp_path):
    return lambda *pages, **extra_tables: write_tables(
        tmp_path, feed_pages=pages, **COUNTIES, **extra_tables
    )


def april(day: int) -> date:
    return date(2020, 4, day)


def test_county_cases_as_of_each_fetch_date(spark, tables):
    data_dir = tables(
        make_page(
            "cases_by_county", days(north=[0, 1, 2, 3, 4, 5, 6, 7], south_end=[5] * 8)
        ),
        make_page("hospital_census", "<html>", hours=24),
        make_page(
            "cases_by_county", days(north=[0, 1, 2, 3, 4, 5, 6, 14, 22]), hours=48
        ),
    )
    actual = collect_sorted_rows(
        revisions.county_cases_as_of(spark, data_dir).drop("state")
    )
    last_date = date(2020, 3, 22)
    initial_rows = [
        ("north", last_date, 7, 1.0, 14, 2.0, 7),
        ("south_end", last_date, 5, 0.0, None, None, None),
    ]
    assert actual == [
        *[(date(2021, 1, day), *row) for day in (3, 4) for row in initial_rows],
        (date(2021, 1, 5), "north", date(2020, 3, 23), 22, 3.0, 22, 3.0, 0),
    ]


def test_revision_history_compares_numerically_and_ignores_absent_cells(spark, tables):
    values_by_hour = {0: 12, 1: "12.0", 2: None, 30: None, 31: 12}
    pages = [
        make_page("cases_by_county", days(a=[value], b=[1]), hour)
        for hour, value in values_by_hour.items()
    ]
    pages += [make_page("cases_by_county", days(b=[1]), 3)]
    pages += [make_page("cases_by_county", days(a=[value]), 50) for value in (99, 12)]
    history_df = revisions.feed_revision_history(spark, tables(*pages))
    hours = [
        (unix_seconds(bound) - BASE_FETCH_TIME.timestamp()) / 3600
        for bound in ("valid_from", "valid_to")
    ]
    assert collect_sorted_rows(history_df, "name", "version", "value", *hours) == [
        ("a", 1, 12.0, 0, 2),
        ("a", 2, None, 2, 31),
        ("a", 3, 12.0, 31, None),
    ]


def test_facility_totals_are_forward_filled_across_county_changes(spark, tables):
    submissions = [(1, 13, "01", 4, 1), (1, 15, "02", None, 3)]
    submissions += [(2, 14, "01", 9, 9), (2, 14, "01", 2, None)]
    reports = [
        (
            report_id,
            facility,
            None,
            None,
            "A",
            fips,
            april(day),
            BASE_FETCH_TIME,
            cases,
            deaths,
        )
        for report_id, (facility, day, fips, cases, deaths) in enumerate(submissions)
    ]
    confirmed_deaths = days(north=[0, 4, 4, 4], south_end=[1, 1, 2, 6])
    data_dir = tables(
        make_page("confirmed_deaths_by_county", confirmed_deaths, page_offset=10),
        make_page("probable_deaths_by_county", days(north=[0] * 4, south_end=[0] * 4)),
        facility_reports=reports,
    )
    assert collect_sorted_rows(
        facilities.facility_county_daily(spark, data_dir).drop("state")
    ) == [
        ("01", april(13), 1, 4, 1),
        ("01", april(14), 2, 6, 1),
        ("01", april(15), 1, 2, 0),
        ("02", april(15), 1, 4, 3),
    ]
    result_df = facilities.facility_death_share(spark, data_dir)
    shares = collect_sorted_rows(result_df, "fips", "date", "facility_share")
    assert [share for _, _, share in shares] == [None, 0.25, 0, 0, 0, 0, 1.5, 0.5]


def test_reporting_gaps_ignore_weeks_missing_statewide(spark, tables):
    weeks = [april(3) + timedelta(weeks=i) for i in range(6)]
    reported_weeks = {1: [0, 1, 3, 4, 5], 2: [0, 0, 4], 3: [4, 5]}
    reports = [
        make_hospital_row(key, weeks[i], [])
        for key in reported_weeks
        for i in reported_weeks[key]
    ]
    gaps_df = hospitals.hospital_reporting_gaps(spark, tables(hospital_weeks=reports))
    assert collect_sorted_rows(gaps_df) == [
        ("A", 2, weeks[1], weeks[3], 2, False),
        ("A", 2, weeks[5], weeks[5], 1, True),
    ]


def test_recent_change_is_measured_from_latest_date_in_state(spark, tables):
    north_cases = list(accumulate([0] + [1] * 14 + [3] * 14))
    data_dir = tables(
        make_page(
            "cases_by_county", days(north=north_cases[:10], south_end=range(0, 20, 2))
        ),
        make_page("cases_by_county", days(north=north_cases[10:]), page_offset=10),
    )
    assert collect_sorted_rows(trends.recent_change(spark, data_dir)) == [
        ("county", "A", "north", "01", 42, 14, 28, 2.0),
        ("county", "A", "south_end", "02", None, 18, None, None),
    ]


def test_high_incidence_spells_use_inclusive_threshold_and_earliest_peak(spark, tables):
    north_cases = list(accumulate([0, 105, 0, 0, 0, 0, 0, 0, 104, 36, 0]))
    spells_df = trends.high_incidence_spells(
        spark, tables(make_page("cases_by_county", days(north=north_cases)))
    )
    first_start, second_start, last_date = (date(2020, 3, day) for day in (22, 24, 25))
    assert collect_sorted_rows(spells_df.drop("state", "county")) == [
        (first_start, first_start, 1, 0, pytest.approx(15), first_start, False),
        (second_start, last_date, 2, 36, pytest.approx(20), second_start, True),
    ]


def test_positivity_uses_feed_values_and_preserves_nulls(spark, tables):
    records = days(
        South_End_Percent_Positive=[" 12.5 ", "n/a"],
        SOUTH_END_ROLLING_AVG=[150, None],
        elsewhere_percent_positive=[1, 1],
    )
    assert collect_sorted_rows(
        county.county_positivity(
            spark, tables(make_page("positivity_by_county", records))
        )
    ) == [
        ("A", date(2020, 3, 30), "south_end", "02", 0.125, 1.5),
        ("A", date(2020, 3, 31), "south_end", "02", None, None),
    ]


def test_zip_cases_are_apportioned_by_share_and_assigned_to_primary_county(
    spark, tables
):
    shares = [
        ("1", "01", "0.75"),
        ("1", "01", "0.5"),
        ("1", "02", "0.25"),
        ("2", "02", "n/a"),
    ]
    data_dir = tables(
        make_page("cases_by_zip", [{"ZIP": "1", "day": 100}, {"ZIP": "2", "day": 8}]),
        make_page("cases_by_county", days(north=[90]), page_offset=27),
        zip_overlap=[
            {"zip": zip_code, "fips": fips, "tot_ratio": ratio}
            for zip_code, fips, ratio in shares
        ],
    )
    assert collect_sorted_rows(zips.zip_cases_apportioned(spark, data_dir)) == [
        ("A", "north", "01", april(11), 1, 75.0, 100, 90),
        ("A", "south_end", "02", april(11), 2, 25.0, 8, None),
    ]


def test_case_death_lag_recovers_known_lag_and_fatality_ratio(spark, tables):
    # The deaths feed starts 14 days after the cases feed.
    deaths = list(accumulate(Random(16).choices(range(20), k=50)))
    data_dir = tables(
        make_page("cases_statewide", days(count=[10 * total for total in deaths])),
        make_page("confirmed_deaths_statewide", days(count=deaths)),
    )
    expected = ("A", 14, 43, pytest.approx(1), pytest.approx(0.1))
    assert collect_sorted_rows(fits.case_death_lag(spark, data_dir)) == [expected]


def test_hospital_census_is_apportioned_using_latest_week_with_patients(spark, tables):
    submissions = [
        ("01", 27, 10.0),
        ("01", 27, 20.0),
        ("02", 27, 10.0),
        ("02", 27, float("inf")),
    ]
    submissions += [
        ("99", 27, 50.0),
        ("01", 28, -999999.0),
        ("01", 29, float("nan")),
        ("03", 29, 2.0),
    ]
    reports = [
        make_hospital_row(
            1, date(2020, 3, day), [], fips, confirmed_patients_7_day_avg=avg_patients
        )
        for fips, day, avg_patients in submissions
    ]
    census_page = make_page(
        "hospital_census", days(a=[4, 8, 12, 16], b=[None] * 4, c=[4] * 4)
    )
    result_df = patients.county_hospitalizations(
        spark, tables(census_page, hospital_weeks=reports)
    )
    actual = collect_sorted_rows(
        result_df, F.day("date"), "fips", F.day("collection_week"), "acute", "icu"
    )
    expected = [(27, 27, (6, 2, None)), (28, 27, (9, 3, None)), (29, 29, (0, None, 16))]
    assert actual == [
        (day, fips, week, acute, None)
        for day, week, allocations in expected
        for fips, acute in zip(("01", "02", "03"), allocations)
    ]


def test_case_count_overflow_nulls_only_affected_county(spark, tables):
    records = days(north=[0, 9e18, -9e18, 0, 0, 9e18, 0, 0, 0, 0], south_end=range(10))
    result_df = county.county_cases(
        spark, tables(make_page("cases_by_county", records))
    )
    last_day_df = result_df.filter("date = DATE '2020-03-24'")
    assert collect_sorted_rows(last_day_df, "county", "new_cases_avg") == [
        ("north", None),
        ("south_end", 1.0),
    ]


def test_death_count_overflow_nulls_only_affected_date(spark, tables):
    confirmed_page = make_page(
        "confirmed_deaths_statewide", days(count=[9e18, 5]), page_offset=11
    )
    probable_page = make_page("probable_deaths_statewide", days(count=[9e18, 1]))
    result_df = statewide.state_deaths(spark, tables(confirmed_page, probable_page))
    assert collect_sorted_rows(result_df, "deaths") == [(None,), (6,)]
