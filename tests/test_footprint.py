"""Tests for shuffle volume, output size and partition skew, using synthetic data."""

import gzip
import random
import re

import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from epitally.jobs import publish
from epitally.operators.isotonic import fit_isotonic
from epitally.operators.joins import align
from epitally.plans import county, revisions, trends, zips
from epitally.sources.cells import get_current_cells, current_records, unpivot_records
from epitally.sources.feeds import COUNTY_CASES
from epitally.storage.published import TABLES, Publication
from tests.compare import collect_sorted_rows
from tests.inputs import make_arrow_table, days, make_page, write_tables
from tests.measure import measured, get_physical_plan
from tests.test_plans import get_shuffle_keys
from tests.test_releases import make_table

ZIP_SCHEMA = TABLES["zip_daily"].schema


def session_with_parallelism(spark, num_partitions: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def measure_shuffle_bytes(df) -> int:
    with measured(df.sparkSession) as metrics:
        df.write.format("noop").mode("append").save()
    return metrics["shuffleWriteBytes"]


def test_panel_from_large_inputs_is_gzipped_unless_plain_csv_is_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("epitally.storage.published.PLAIN_CSV_INPUT_BYTES", 1000)
    source_path = str(tmp_path / "made up")
    make_table(spark, ZIP_SCHEMA, 5000, state="'A'", cases="id").coalesce(
        1
    ).write.parquet(source_path)
    panel_df = spark.read.parquet(source_path).drop("position")
    for plain_csv in (False, True):
        release = Publication(spark, str(tmp_path), plain_csv=plain_csv).write(
            "zip_daily", panel_df
        )
        assert collect_sorted_rows(release.read("zip_daily")) == collect_sorted_rows(
            panel_df
        )
    (gzip_path,), (csv_path,) = tmp_path.rglob("part-*.csv.gz"), tmp_path.rglob(
        "part-*.csv"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == csv_path.read_bytes()
    assert gzip_path.stat().st_size < csv_path.stat().st_size / 4


def test_failed_publish_releases_shuffles(spark, tmp_path, monkeypatch):
    cleanup_calls = []
    monkeypatch.setattr(publish, "release_shuffles", cleanup_calls.append)
    with pytest.raises(ZeroDivisionError):
        publish.publish_all(
            Publication(spark, str(tmp_path)), {"zip_daily": lambda: 1 / 0}
        )
    assert cleanup_calls == [spark]


def test_revision_history_shuffles_record_blocks_instead_of_cells(spark, tmp_path):
    original = list(range(40))
    revised = [*range(15), -1, -2, *range(17, 41)]
    fetches = [
        (original, 0),
        (original, 1),
        (revised, 1),
        (revised, 24),
        (original, 48),
    ]
    pages = [
        make_page("cases_by_county", days(north=counts), hours)
        for counts, hours in fetches
    ]
    history_df = revisions.feed_revision_history(
        spark, write_tables(tmp_path, feed_pages=pages)
    )
    assert get_shuffle_keys(history_df)[:2] == [
        "state, feed, block",
        "state, feed, block, day",
    ]
    values = [
        value
        for *_, value in collect_sorted_rows(history_df, "date", "version", "value")
    ]
    assert values == [15, -1, 15, 16, -2, 16]


def test_zip_panel_write_is_not_skewed(spark, tmp_path):
    zip_codes = [str(code) for code in range(320)]
    records = [{"ZIP": code, "first": 1, "second": 2} for code in zip_codes]
    tables = {
        "feed_pages": [make_page("cases_by_zip", records)],
        "zip_population": [(code, 10) for code in zip_codes],
    }
    panel_df = publish.publish_zip_daily(
        spark, write_tables(tmp_path, **tables), f"{tmp_path}/out"
    )
    rows_per_file = [
        count
        for _, count in collect_sorted_rows(panel_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 640 and max(rows_per_file) < 64


def test_county_series_are_not_coalesced_into_few_partitions(spark, tmp_path):
    names = [f"county{i}" for i in range(80)]
    data_dir = write_tables(
        tmp_path,
        feed_pages=[make_page("cases_by_county", days(**dict.fromkeys(names, [1, 2])))],
        county_codes=[(line, "A", name, name) for line, name in enumerate(names)],
        county_population=[(name, name, 10) for name in names],
    )
    panel_df = county.county_daily(spark, data_dir)
    rows_per_partition = [
        count
        for _, count in collect_sorted_rows(
            panel_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(rows_per_partition) == 160 and max(rows_per_partition) < 80


def test_isotonic_fit_passes_only_values_to_non_arrow_udf(spark):
    points_df = spark.createDataFrame(
        enumerate([10, 15, 14, 20]), "day int, cases bigint"
    )
    fitted_df = fit_isotonic(
        points_df.withColumn("key", lit(1)), ["key"], "day", "cases", "fit"
    )
    assert re.search(
        r"BatchEvalPython \[\w+\([^,]*cases[^,]*\)#", get_physical_plan(fitted_df)
    )
    assert dict(collect_sorted_rows(fitted_df, "day", "fit")) == {
        0: 10,
        1: 14.5,
        2: 14.5,
        3: 20,
    }


def test_compacting_wide_records_reduces_shuffle_and_preserves_cells(spark):
    rng = random.Random(1)
    series = {
        f"county{i}": [rng.randrange(10 ** rng.randrange(5)) for _ in range(60)]
        for i in range(80)
    }
    series["odd"] = [None, "", '"', "1,2", " 12 ", "é\\"] * 10
    pages = [make_page("cases_by_county", [*days(**series), {"DATE": None}])]
    pages_df = spark.createDataFrame(make_arrow_table("feed_pages", pages))
    feeds = [COUNTY_CASES]
    compact_df = get_current_cells(pages_df, feeds)
    baseline_df = unpivot_records(current_records(pages_df, feeds), feeds)
    assert measure_shuffle_bytes(compact_df) < 0.7 * measure_shuffle_bytes(baseline_df)
    assert collect_sorted_rows(compact_df) == collect_sorted_rows(baseline_df)


def test_recent_zip_cases_prune_history_before_shuffle(spark, tmp_path):
    def make_history(code: int, num_days: int) -> dict:
        return {
            "ZIP": str(code),
            **{f"day_{day}": code * day * day for day in range(num_days)},
        }

    lengths = [0, 1, 27, 28, 29, 30, *[900] * 30]
    pages = [
        make_page(
            "cases_by_zip", [make_history(*entry) for entry in enumerate(lengths)]
        ),
        make_page("cases_by_zip", [make_history(7, 35)], hours=1),
    ]
    population = [(str(code), 10) for code in range(len(lengths))]
    data_dir = write_tables(tmp_path, feed_pages=pages, zip_population=population)
    pruned_df = trends.read_recent_zip_days(spark, data_dir)
    baseline_df = trends.get_recent_zip_days(zips.read_histories(spark, data_dir))
    assert measure_shuffle_bytes(pruned_df) < measure_shuffle_bytes(baseline_df) / 5
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(baseline_df)
