"""Tests for atomic multi-table releases and shard pruning on lookups."""

import csv
import json
import threading

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from epitally.jobs import county_pages
from epitally.jobs.publish import publish_all
from epitally.jobs.serve import CountyService
from epitally.jobs.sql_access import register_release_views
from epitally.sources.tables import parse_column_types
from epitally.storage.folders import write_text_atomically
from epitally.storage.layout import SHARD_COLUMN, ShardLayout
from epitally.storage.published import TABLES, Publication, gathered_by_county
from tests.compare import collect_sorted_rows
from tests.measure import measured, get_physical_plan


def make_table(spark, schema: str, size: int, **columns: str):
    """Build synthetic rows from SQL expressions over ``id``, with nulls in unspecified columns."""
    fields = parse_column_types(schema).items()
    exprs = [
        f"CAST({columns.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in fields
    ]
    return spark.range(size).selectExpr(*exprs, "id AS position")


def make_snapshot_builders(spark, cases_expr: str, **overrides: str) -> dict:
    def make_builder(name: str):
        column_exprs = {
            "state": "'A'",
            "confirmed_cases": overrides.get(name, cases_expr),
        }
        return lambda: make_table(spark, TABLES[name].schema, 1, **column_exprs)

    return {name: make_builder(name) for name in ("age_snapshot", "race_snapshot")}


def test_publish_all_commits_tables_atomically(spark, tmp_path):
    def read_case_counts(release) -> list[int]:
        return [
            release.read(name).first().confirmed_cases
            for name in make_snapshot_builders(spark, "0")
        ]

    publication = Publication(spark, str(tmp_path))
    failing_builders = make_snapshot_builders(
        spark, "2", race_snapshot="raise_error('stop')"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_all(publication, failing_builders)
    assert not publication.has("age_snapshot")

    first_release = publish_all(publication, make_snapshot_builders(spark, "1"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_all(publication, failing_builders)
    assert len(list(tmp_path.glob("age_snapshot.csv/*/_SUCCESS"))) == 3
    assert read_case_counts(publication.release()) == [1, 1]

    publish_all(publication, make_snapshot_builders(spark, "3"))
    assert read_case_counts(publication.release()) == [3, 3]
    assert (
        read_case_counts(first_release)
        == read_case_counts(publication.release(1))
        == [1, 1]
    )
    with pytest.raises(FileNotFoundError):
        publication.release(3)


def test_concurrent_reader_never_sees_missing_or_partial_release_file(spark, tmp_path):
    file, texts, seen, done = (
        tmp_path / "RELEASE",
        ["a" * 90_000, "b" * 70_000],
        set(),
        False,
    )
    write_text_atomically(spark, str(file), texts[0])

    def poll_release_file():
        while not done:
            seen.add(file.read_text() if file.exists() else None)

    reader_thread = threading.Thread(target=poll_release_file)
    reader_thread.start()
    try:
        for text in texts * 3:
            write_text_atomically(spark, str(file), text)
    finally:
        done = True
        reader_thread.join()
    assert seen <= set(texts)
    assert [path.name for path in tmp_path.iterdir()] == ["RELEASE"]


def test_empty_panel_is_published_with_header(spark, tmp_path):
    empty_df = make_table(spark, TABLES["zip_daily"].schema, 0)
    release = Publication(spark, str(tmp_path)).write("zip_daily", empty_df)
    assert release.read("zip_daily").isEmpty()
    (file,) = tmp_path.glob("zip_daily.csv/*/*/*.csv")
    assert file.read_text().strip().split(",") == TABLES["zip_daily"].columns


def test_python_shard_lookup_matches_spark_assignment(spark):
    layout = ShardLayout(("state", "county"), 1000)
    keys = [("A", "north"), ("É", "st/odo"), ("", "")]
    sharded_df = layout.with_shard(
        spark.createDataFrame(keys, "state string, county string")
    )
    assert all(
        layout.folder_of(*key) == f"{SHARD_COLUMN}={shard}"
        for *key, shard in collect_sorted_rows(sharded_df)
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_county_lookup_prunes_partitions_in_each_panel(spark, tmp_path, file_format):
    session = spark.newSession()
    num_counties = 300
    size = 30_000
    session.conf.set("spark.sql.shuffle.partitions", 32)
    # Skew the data by putting a third of the counties in one state.
    column_exprs = {
        "state": f"greatest(id % {num_counties}, 100)",
        "fips": f"id % {num_counties}",
        "cases": "id",
    }

    def make_builder(name: str, num_rows: int):
        df = make_table(
            session, TABLES[name].schema, num_rows, county_name="id", **column_exprs
        )
        return lambda: gathered_by_county(df)

    sizes = {"county_daily": size, "zip_daily": size, "county_names": num_counties}
    publication = Publication(session, str(tmp_path), file_format)
    publish_all(
        publication,
        {name: make_builder(name, num_rows) for name, num_rows in sizes.items()},
    )
    service = CountyService(publication.release())
    with measured(session) as metrics:
        result_df = service.counties("7", "7", "nowhere")
        actual = collect_sorted_rows(result_df, "level", "cases")
    expected_cases = list(range(7, size, num_counties))
    assert actual == [
        (level, cases) for level in ("county", "zip") for cases in expected_cases
    ]
    assert "dynamicpruning" in get_physical_plan(result_df)
    assert metrics["inputRecords"] < 2 * size / 15
    assert service.counties().isEmpty()

    register_release_views(publication.release())
    with measured(session) as metrics:
        actual = collect_sorted_rows(
            session.sql("SELECT cases FROM zip_daily_of('100', '7')")
        )
    assert (
        actual == [(cases,) for cases in expected_cases]
        and metrics["inputRecords"] < size / 15
    )

    if file_format == "csv":
        _, folder, num_shards = (
            (tmp_path / "RELEASE").read_text().splitlines()[-1].split("\t")
        )
        shard_dir = (
            tmp_path
            / folder
            / ShardLayout(("state", "fips"), int(num_shards)).folder_of("100", "7")
        )
        (file,) = shard_dir.glob("*.csv")
        rows = csv.DictReader(file.read_text().splitlines())
        assert (
            sorted(int(row["cases"]) for row in rows if row["fips"] == "7")
            == expected_cases
        )


def test_county_page_is_complete_and_served_from_its_shard(spark, tmp_path):
    def export_pages(county_name: str) -> None:
        key_exprs = {
            "state": "if(id >= 0, 'A', 'B')",
            "county": "id % 64",
            "fips": "id % 64",
        }
        names_df = make_table(
            spark,
            TABLES["county_names"].schema,
            64,
            county_name=county_name,
            **key_exprs,
        )
        sizes = {"days": 6400, "zips": 0, "facilities": 1, "demographics": 2}
        column_exprs = {
            "date": "DATE '2021-01-01' - int(id)",
            "group_name": "1 - id",
            **key_exprs,
        }
        section_dfs = {
            name: make_table(
                spark, county_pages.SECTIONS[name].schema, size, **column_exprs
            )
            for name, size in sizes.items()
        }
        county_pages.write_documents(
            county_pages.build_county_documents(names_df, **section_dfs), str(tmp_path)
        )

    export_pages("'Old'")
    export_pages(r"""'St. "Odé"\n'""")
    with measured(spark) as metrics:
        ((page_json,),) = collect_sorted_rows(
            county_pages.county_page(spark, str(tmp_path), "A", "0")
        )
    assert metrics["inputRecords"] < 20
    document = json.loads(page_json)
    assert (document["county_name"], document["zips"]) == ('St. "Odé"\n', [])
    dates = [day["date"] for day in document["days"]]
    assert dates == sorted(dates) and (len(dates), dates[-1]) == (100, "2021-01-01")
    assert list(document["days"][0]) == TABLES["county_daily"].columns
    assert document["facilities"][0]["cases"] is None
    assert [group["group_name"] for group in document["demographics"]] == ["0", "1"]
    assert county_pages.county_page(spark, str(tmp_path), "B", "0").isEmpty()
