"""Tests for streaming jobs with out-of-order input across batches and restarts."""

from random import Random

import pytest
from epitally.streaming import facility_streams, hospital_streams, page_streams
from tests.compare import collect_sorted_rows
from tests.inputs import days, append_table_file, make_page

STREAMED_TABLES = {
    page_streams.stream_feed_cells: "feed_pages",
    page_streams.stream_county_cases: "feed_pages",
    page_streams.stream_daily_headline: "feed_pages",
    page_streams.stream_fetch_recovery: "feed_pages",
    hospital_streams.stream_county_occupancy: "hospital_weeks",
    facility_streams.stream_facility_cases: "facility_reports",
    facility_streams.stream_facility_weekly: "facility_reports",
    facility_streams.stream_facility_outbreaks: "facility_reports",
}


def test_newer_record_without_cells_supersedes_late_arriving_record(spark, tmp_path):
    append_table_file(
        tmp_path, "feed_pages", [make_page("cases_statewide", [{"DATE": 1}], hours=1)]
    )
    page_streams.stream_feed_cells(spark, str(tmp_path), tmp_path / "out")
    late_pages = [
        make_page("cases_statewide", days(count=[5, 6])),
        make_page("cases_statewide", "<html>"),
    ]
    append_table_file(tmp_path, "feed_pages", late_pages)
    page_streams.stream_feed_cells(spark, str(tmp_path), tmp_path / "out")
    store = page_streams.CellStore(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(store.cells(), "value") == [(6.0,)]
    assert collect_sorted_rows(store.quarantine.read(), "body", "status") == [
        ("<html>", "malformed")
    ]
