"""Tests for feed fetching, using synthetic files and stubbed responses."""

import hashlib
from epitally.jobs.refresh import refresh_from_services
from epitally.sources.tables import read_table
from epitally.storage.published import Publication
from tests.compare import collect_sorted_rows
from tests.inputs import make_arrow_table, days, make_response_body, write_tables

MANIFEST_SCHEMA = (
    "page_id bigint, state string, feed string, page_offset int, url string"
)


def make_services(spark, *feeds: str, page_size: int = 2, max_offset: int = 199):
    """Build a ``feed_services`` DataFrame for state A, with each feed at ``<feed>/<offset>``."""
    services = [
        (f"{feed}/{{offset}}", "A", feed, page_size, max_offset) for feed in feeds
    ]
    return spark.createDataFrame(make_arrow_table("feed_services", services))


def test_second_refresh_applies_updates_and_retains_data_for_failed_pages(
    spark, tmp_path
):
    services = [
        ("totals-{offset}", "A", "cases_statewide", 2, 100),
        ("postal_{offset}.json", "A", "cases_by_zip", 1, 100),
        ("gone/{offset}", "A", "tests_statewide", 10, 25),
    ]
    data_dir = write_tables(
        tmp_path / "in", feed_services=services, zip_population=[("007", 10)]
    )
    out_dir = f"{tmp_path}/out"
    first_page, second_page = (tmp_path / f"totals-{offset}" for offset in (0, 2))

    first_page.write_text(make_response_body(days(count=[1, 3]), more=True))
    second_page.write_text(make_response_body(days(count=[7])))
    (tmp_path / "postal_0.json").write_text(
        make_response_body([{"ZIP": "007", "a": 0}], more=True)
    )
    (tmp_path / "postal_1.json").write_text(
        make_response_body([{"ZIP": "007", "a": 50}])
    )
    summary_df = refresh_from_services(spark, data_dir, tmp_path.as_uri(), out_dir)
    expected = [("state_daily", 3, 11), ("zip_daily", 1, 50)]
    assert (
        collect_sorted_rows(summary_df, "table_name", "row_count", "cases_sum")
        == expected
    )
    assert spark.read.parquet(f"{out_dir}/reports/failed_pages").count() == 3

    first_page.write_text(make_response_body(days(count=[1, 4]), more=True))
    second_page.write_text("<html>")
    (tmp_path / "postal_0.json").write_text(
        make_response_body([{"ZIP": "007", "a": 1}], more=True)
    )
    refresh_from_services(spark, data_dir, tmp_path.as_uri(), out_dir)
    publication = Publication(spark, out_dir)
    assert collect_sorted_rows(
        publication.read("state_daily"), "cases", "new_cases"
    ) == [(1, None), (4, 3), (7, 3)]
    assert collect_sorted_rows(publication.read("zip_daily"), "cases") == [(50,)]
    assert (
        read_table(spark, out_dir, "feed_pages")
        .filter("feed = 'tests_statewide'")
        .count()
        == 3
    )
    incomplete_df = spark.read.parquet(f"{out_dir}/reports/incomplete_feeds")
    assert collect_sorted_rows(incomplete_df, "feed") == [
        ("cases_statewide",),
        ("tests_statewide",),
    ]
