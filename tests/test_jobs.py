"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import csv
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from epitally import cli
from epitally.jobs import (
    compaction,
    compaction_sql,
    incremental,
    incremental_sql,
    publish,
    rebuild,
    refresh,
    refresh_sql,
    serve,
)
from epitally.plans import (
    county,
    county_sql,
    drilldown_sql,
    geography_sql,
    quality_sql,
    statewide,
    statewide_sql,
)
from epitally.sources.cells import get_current_cells
from epitally.sources.cells_sql import CELLS_SQL
from epitally.sources.feeds import ALL_FEEDS
from epitally.sources.tables import read_table
from epitally.storage.published import TABLES, Publication
from tests.compare import (
    assert_matches_sql,
    assert_same_frame,
    run_query,
    collect_sorted_rows,
)
from tests.inputs import (
    BASE_FETCH_TIME,
    make_arrow_table,
    days,
    make_page,
    write_tables,
)


def read_csv_rows(folder: Path) -> list[dict]:
    """Read all rows in a CSV directory with the standard library reader, in filename order."""
    files = sorted(folder.rglob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def get_latest_version_path(table_dir: Path) -> Path:
    """Return the path to the latest version of a published table."""
    return max(table_dir.glob("version-*"))


def test_daily_refresh_is_idempotent(spark, messy_dir, tmp_path):
    def refresh_and_read_tables():
        refresh.daily_refresh(spark, messy_dir, tmp_path)
        return {
            table_dir.stem: sorted(
                tuple(row.values())
                for row in read_csv_rows(get_latest_version_path(table_dir))
            )
            for table_dir in tmp_path.glob("*.csv")
        }

    first_run = refresh_and_read_tables()
    assert first_run == refresh_and_read_tables()
    assert set(first_run) == set(refresh.REFRESHED_TABLES)
    assert "NA" in first_run["county_daily"][0]
    failed_pages_df = spark.read.parquet(f"{tmp_path}/reports/failed_pages").select(
        "page_id", "status"
    )
    failed_pages_sql = f"SELECT page_id, status FROM ({quality_sql.PAGE_AUDIT_SQL}) WHERE status <> 'good'"
    assert_matches_sql(failed_pages_df, messy_dir, failed_pages_sql)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/unnamed_states")
    ) == [("C", 1, 2)]


def test_rebuild_leaves_failed_table_unpublished_and_keeps_others(
    spark, messy_dir, tmp_path, monkeypatch
):
    def failing_panel(records):
        failing_expr = expr("if(state = 'B', raise_error('stop'), cases)")
        return statewide.state_panel(records).withColumn("cases", failing_expr)

    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError)
    ):
        patch.setattr(refresh, "state_panel", failing_panel)
        rebuild.rebuild(spark, messy_dir, tmp_path)
    publication = Publication(spark, str(tmp_path), "parquet")
    assert not publication.has("state_daily")
    files_before_retry = set(tmp_path.glob("*.parquet/*/part-*"))

    attempts = dict(
        collect_sorted_rows(
            rebuild.rebuild(spark, messy_dir, tmp_path), "table_name", "attempt"
        )
    )
    assert attempts == {name: 2 if name == "state_daily" else 1 for name in TABLES}
    assert files_before_retry < set(tmp_path.glob("*.parquet/*/part-*"))
    assert_matches_sql(
        publication.read("state_daily"), messy_dir, statewide_sql.STATE_DAILY_SQL
    )
    assert_matches_sql(
        publication.read("county_daily"), messy_dir, county_sql.COUNTY_DAILY_SQL
    )


def test_occupancy_files_are_sorted_and_filtered_by_state(spark, messy_dir, tmp_path):
    publish.publish_occupancy(spark, messy_dir, tmp_path, states=["A", "B"])
    history = read_csv_rows(
        get_latest_version_path(tmp_path / "county_occupancy_weekly.csv")
    )
    keys = [(row["state"], row["collection_week"], row["fips"]) for row in history]
    assert keys == sorted(keys)
    latest_weeks = {state: week for state, week, _ in keys}
    assert set(latest_weeks) == {"A", "B"}
    expected = [
        row for row in history if row["collection_week"] == latest_weeks[row["state"]]
    ]
    latest = read_csv_rows(
        get_latest_version_path(tmp_path / "county_occupancy_latest.csv")
    )
    assert sorted(latest, key=lambda row: (row["state"], row["fips"])) == expected


def test_sorted_export_is_ordered_by_line_number_across_files(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    publish.export_sorted_hospitals(spark, data_dir, tmp_path)
    export_dir = tmp_path / "sorted_hospitals.csv"
    row_count = read_table(spark, data_dir, "hospital_weeks").count()
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert [int(row["line_no"]) for row in read_csv_rows(export_dir)] == list(
        range(1, row_count + 1)
    )


def test_hospital_updates_handle_out_of_order_and_replayed_batches(
    spark, messy, messy_dir, tmp_path
):
    updates = Random(8).sample(
        messy["hospital_updates"], len(messy["hospital_updates"])
    )
    for batch_id, batch in enumerate([updates[:120], updates[120:], updates[:120]]):
        data_dir = write_tables(
            tmp_path / f"in-{batch_id}", **{**messy, "hospital_updates": batch}
        )
        occupancy_df = incremental.update_county_occupancy(
            spark, data_dir, tmp_path / "out"
        )
    full_recompute_sql = f"SELECT * REPLACE (false AS is_new) FROM ({incremental_sql.UPDATED_OCCUPANCY_SQL})"
    assert_matches_sql(occupancy_df, messy_dir, full_recompute_sql)
    merged_df = incremental.merge_hospital_updates(spark, messy_dir, tmp_path / "out")
    assert_matches_sql(merged_df, messy_dir, incremental_sql.MERGED_BED_FIGURES_SQL)
    quarantined_df = incremental.HospitalStore(
        spark, f"{tmp_path}/out"
    ).set_aside.read()
    undated_sql = (
        "SELECT DISTINCT * FROM hospital_updates WHERE collection_week IS NULL"
    )
    assert_matches_sql(quarantined_df, messy_dir, undated_sql)


def test_county_case_update_backfills_missed_days_and_is_idempotent(
    spark, messy, messy_dir, tmp_path
):
    early_pages = [
        page for page in messy["feed_pages"] if page["fetched_at"] < BASE_FETCH_TIME
    ]
    early_dir = write_tables(tmp_path / "in", **{**messy, "feed_pages": early_pages})
    for data_dir in (early_dir, messy_dir, messy_dir):
        stored_df = incremental.update_county_cases(spark, data_dir, tmp_path / "out")
    unchanged_sql = (
        f"SELECT *, 'unchanged' AS change FROM ({county_sql.COUNTY_CASES_SQL})"
    )
    assert_matches_sql(stored_df, messy_dir, unchanged_sql)


def write_single_county_tables(folder: Path, pages: list[dict]) -> str:
    lookups = {
        "county_codes": [(1, "A", "north", "01")],
        "county_population": [("01", "north", 9)],
    }
    return write_tables(folder, feed_pages=pages, **lookups)


def test_late_arriving_page_is_ingested(spark, tmp_path):
    pages = [
        make_page("cases_by_county", days(north=[1, 2])),
        make_page("cases_by_county", days(north=[5, 6, 7]), hours=72, page_offset=4),
    ]
    incremental.update_county_cases(
        spark, write_single_county_tables(tmp_path / "before", pages), tmp_path / "out"
    )
    pages.append(make_page("cases_by_county", days(north=[3, 4]), page_offset=2))
    data_dir = write_single_county_tables(tmp_path / "after", pages)
    stored_df = incremental.update_county_cases(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(stored_df, "cases", "new_cases") == [
        (1, None),
        *[(total, 1) for total in range(2, 8)],
    ]


def test_county_cases_are_recomputed_only_from_first_change(spark, tmp_path):
    def make_pages_df(totals, hours):
        pages = [make_page("cases_by_county", days(north=totals), hours)]
        return spark.createDataFrame(make_arrow_table("feed_pages", pages))

    counties = county.read_counties(spark, write_single_county_tables(tmp_path, []))
    store = incremental.CountyCaseStore(counties, f"{tmp_path}/out")
    totals = list(range(30))
    store.take_in(make_pages_df(totals, 0))
    store.records.take_in(make_pages_df(totals, 2))
    store.records.take_in(make_pages_df([99] * 30, 1))
    assert store.pending()[1].isEmpty()
    store.records.take_in(make_pages_df([*totals[:29], 36, 37], 3))
    recomputed = collect_sorted_rows(
        store.pending()[1], "cases", "new_cases", "new_cases_avg"
    )
    assert recomputed == [(36, 8, 2), (37, 1, 2)]


def test_refresh_scans_archive_once(spark, messy, messy_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pages_df = read_table(spark, messy_dir, "feed_pages")
    publication = Publication(spark, str(tmp_path))
    refresh.refresh(
        pages_df.mapInArrow(count_rows, pages_df.schema), messy_dir, publication
    )
    assert rows_read.value == len(messy["feed_pages"])

    result_df = serve.published_counties(
        spark, str(tmp_path), ["Quillmere", "Quillmere", "Nowhere"]
    )
    assert all(str(tmp_path) in file for file in result_df.inputFiles())
    county_df = result_df.filter("level = 'county'").select(
        TABLES["county_daily"].columns
    )
    assert_matches_sql(county_df, messy_dir, drilldown_sql.COUNTY_DRILLDOWN_SQL)
    zip_df = result_df.filter("level = 'zip'").withColumnRenamed("place", "zip")
    zip_df = zip_df.select(TABLES["zip_daily"].columns)
    assert_matches_sql(zip_df, messy_dir, drilldown_sql.ZIP_DRILLDOWN_SQL)


def test_compaction_keeps_all_pages_and_live_tier_reproduces_archive_results(
    spark, messy_dir, tmp_path
):
    def read_both_tiers():
        live_df = compaction.read_tier(spark, str(tmp_path))
        return live_df.union(
            compaction.read_tier(spark, str(tmp_path), compaction.HISTORY)
        )

    first_run = collect_sorted_rows(
        compaction.compact_archive(spark, messy_dir, tmp_path), "page_id", "tier"
    )
    assert_same_frame(
        read_both_tiers(), read_table(spark, messy_dir, "feed_pages").distinct()
    )
    assert (
        collect_sorted_rows(
            compaction.store_tiers(read_both_tiers(), str(tmp_path)), "page_id", "tier"
        )
        == first_run
    )
    live_df = compaction.read_tier(spark, str(tmp_path))
    assert_matches_sql(get_current_cells(live_df, ALL_FEEDS), messy_dir, CELLS_SQL)
    summary_df = refresh.daily_refresh(spark, messy_dir, compacted_dir=str(tmp_path))
    assert_matches_sql(summary_df, messy_dir, refresh_sql.REFRESH_SUMMARY_SQL)


def test_pages_archived_after_compaction_are_included_without_reparsing_history(
    spark, tmp_path, monkeypatch
):
    pages = [
        make_page("cases_by_county", days(north=range(n)), hours=n) for n in (1, 2, 3)
    ]
    out_dir = f"{tmp_path}/tiers"
    compaction.compact_archive(
        spark, write_single_county_tables(tmp_path / "before", pages), out_dir
    )
    pages += [
        make_page("cases_by_county", days(north=range(n)), hours=n) for n in (0, 5)
    ]
    data_dir = write_single_county_tables(tmp_path / "after", pages)
    summary_df = refresh.daily_refresh(spark, data_dir, compacted_dir=out_dir)
    assert collect_sorted_rows(summary_df, "table_name", "row_count") == [
        ("county_daily", 5)
    ]

    parsed_page_ids = []
    original_current_records = compaction.current_records

    def spy_current_records(candidates, feeds):
        parsed_page_ids.extend(collect_sorted_rows(candidates, "page_id"))
        return original_current_records(candidates, feeds)

    monkeypatch.setattr(compaction, "current_records", spy_current_records)
    for _ in range(2):
        tiers_df = compaction.compact_archive(spark, data_dir, out_dir)
        assert_matches_sql(tiers_df, data_dir, compaction_sql.PAGE_TIERS_SQL)
    assert parsed_page_ids == [(row["page_id"],) for row in pages[2:]]


def test_cli_passes_options_and_saves_results(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["publish_zip_crosswalk", "--data-dir", messy_dir, "--out-dir", str(tmp_path)]
    )
    read_table_args = [
        "published_table",
        "--published-dir",
        str(tmp_path),
        "--name",
        "zip_crosswalk",
    ]
    cli.main([*read_table_args, "--save", f"{tmp_path}/copy.csv"])
    expected_count = run_query(messy_dir, geography_sql.ZIP_CROSSWALK_SQL).num_rows
    assert len(read_csv_rows(tmp_path / "copy.csv")) == expected_count
    with pytest.raises(SystemExit):
        cli.main([*read_table_args, "--save", str(tmp_path)])
    args = cli.build_parser().parse_args(
        ["trend_class", "--data-dir", "x", "--high-rate", "7.5"]
    )
    assert (args.high_rate, args.days) == (7.5, 14)
