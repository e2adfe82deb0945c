"""Tests for CSV I/O, published tables, keyed tables, and the shared scratch directory."""

import math
from datetime import date
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from epitally.session import WORKLOAD_DEFAULTS
from epitally.sources.large_csv import read_csv_records, read_large_csv
from epitally.sources.tables import read_table
from epitally.storage import folders
from epitally.storage.files import read_csv, write_csv
from epitally.storage.keyed import KeyedTable
from epitally.storage.published import Publication, UnknownTableError
from tests.compare import assert_same_table, collect_sorted_rows
from tests.measure import measured

EDGE_CASE_STRINGS = [
    "007",
    "  padded\t",
    " ",
    " NA",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    "#hash",
    "unité 病院 🏥",
    "a/b=c%20",
    "a\uffffb",
    "\ufffe1\ufffe0\uffff",
]
SCHEMA = "k int, grp string, v int"


@pytest.mark.parametrize("read", [read_csv, read_large_csv])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, read):
    rng = Random(13)
    tokens = [*' \t\r\n",\\#;\0\u0085\u2028\ufeff\ufffe\uffff01', "NA", "x"]

    def generate_text():
        text = "".join(rng.choices(tokens, k=rng.randrange(5)))
        return None if text in ("", "NA") else text

    schema = "first string, k int, last string"
    original_df = spark.createDataFrame(
        [(generate_text(), key, generate_text()) for key in range(5000)], schema
    )
    write_csv(original_df, f"{tmp_path}/texts")
    loaded_df = read(spark, f"{tmp_path}/texts", schema)
    assert collect_sorted_rows(loaded_df, "k", "first", "last") == collect_sorted_rows(
        original_df, "k", "first", "last"
    )


def test_single_csv_file_is_split_across_partitions(spark, tmp_path):
    rng, schema = Random(14), "k int, text string"
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(1, 30)))
        for _ in range(120)
    ]
    texts += ["many\nlines\n" * 400, "one long line " * 400, 'a\n"' * 800]
    original_df = spark.createDataFrame(
        list(enumerate(rng.sample(texts, len(texts)))), schema
    )
    write_csv(original_df.coalesce(1), f"{tmp_path}/one")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records_df = read_csv_records(session, f"{tmp_path}/one", ["k", "text"])
    assert records_df.select(spark_partition_id()).distinct().count() > 10
    assert collect_sorted_rows(
        read_large_csv(session, f"{tmp_path}/one", schema)
    ) == collect_sorted_rows(original_df)


def test_only_split_boundary_records_are_shuffled_or_stored(spark, tmp_path):
    text_expr = (
        r"""concat(sha2(string(id), 256), repeat('\n"more", ', int(id % 9))) AS text"""
    )
    original_df = spark.range(40_000, numPartitions=1).selectExpr("id", text_expr)
    write_csv(original_df, f"{tmp_path}/one")
    file_size = next(tmp_path.glob("one/*.csv")).stat().st_size
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", file_size // 9)
    with measured(session) as metrics:
        loaded_df = read_large_csv(session, f"{tmp_path}/one", "id bigint, text string")
        # The second pass reuses the byte ranges from the first, even if the split size has changed.
        session.conf.set("spark.sql.files.maxPartitionBytes", file_size // 4)
        arrow_table = loaded_df.toArrow()
    assert_same_table(arrow_table, original_df.toArrow())
    assert 0 < metrics["shuffleWriteBytes"] + metrics["outputBytes"] < file_size / 100


def test_misplaced_quote_raises_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "stray.csv").write_text('a,b\n1,5" pipe\n2,x\n3,6" pipe\n')
    with pytest.raises((PySparkException, Py4JJavaError), match="a quote is misplaced"):
        read_large_csv(spark, f"{tmp_path}/stray.csv", "a int, b string").collect()


def test_paired_quotes_in_unquoted_field_are_literal_and_unclosed_quote_raises(
    spark, tmp_path
):
    file = tmp_path / "sloppy.csv"
    schema = "a int, b string"
    file.write_text('a,b\n1,the "North" wing\n')
    assert collect_sorted_rows(read_large_csv(spark, str(file), schema)) == [
        (1, 'the "North" wing')
    ]
    file.write_text('a,b\n1,x\n2,"cut of')
    with pytest.raises((PySparkException, Py4JJavaError), match="a quote is misplaced"):
        read_large_csv(spark, str(file), schema).collect()


@pytest.mark.parametrize("read", [read_csv, read_large_csv])
def test_reads_external_csv_and_rejects_schema_mismatch(spark, tmp_path, read):
    file = tmp_path / "other.csv"
    file.write_bytes('\ufeffa,b\r\n"NA",""\r\n,NA\r\n01,"2"\r\n'.encode())
    actual = collect_sorted_rows(read(spark, str(file), "a string, b int"))
    assert actual == [(None, None), (None, None), ("01", 2)]
    for mismatched_schema in ("b string, a int", "a string, b date"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            read(spark, str(file), mismatched_schema).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_publication_replaces_tables_and_serves_only_committed_versions(
    spark, tmp_path, file_format
):
    publication = Publication(spark, str(tmp_path), file_format)
    for zip_code in ("001", "002"):
        row = {"county": "north", "fips": "01", "state": "A", "zip": zip_code}
        publication.write("zip_crosswalk", spark.createDataFrame([row]))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stop'), 'B') AS state"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        placeholder_columns = dict.fromkeys(["zip", "fips", "county"], lit("x"))
        publication.write("zip_crosswalk", failing_df.withColumns(placeholder_columns))
    publication.release().create_view("zip_crosswalk")
    assert collect_sorted_rows(spark.sql("SELECT * FROM zip_crosswalk")) == [
        ("A", "002", "01", "north")
    ]
    with pytest.raises(UnknownTableError):
        publication.read("../zip_crosswalk")
    (tmp_path / f"county_names.{file_format}" / "version-0000000001").mkdir(
        parents=True
    )
    with pytest.raises(FileNotFoundError):
        publication.read("county_names")


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], changes_per_snapshot=2)
    assert collect_sorted_rows(table.read()) == []
    initial_rows = [(None, "a", 0), (1, "a", 0), (1, "a", 0), (2, "a", 0)]
    table.upsert(spark.createDataFrame(initial_rows, SCHEMA))
    for step in range(1, 5):
        table.upsert(
            spark.createDataFrame([(1, "a", step), (step + 2, "b", step)], SCHEMA)
        )
    inserted_rows = [(step + 2, "b", step) for step in range(1, 5)]
    assert collect_sorted_rows(table.read()) == [
        (None, "a", 0),
        (1, "a", 4),
        (2, "a", 0),
        *inserted_rows,
    ]
    assert collect_sorted_rows(table.read(version=1)) == initial_rows
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.upsert(spark.createDataFrame([(1, "a", 1)], SCHEMA))
    failing_expr = "int(if(id = 7, raise_error('stop'), 2)) AS v"
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(
            spark.range(8).selectExpr("int(id) AS k", "'a' AS grp", failing_expr)
        )
    assert collect_sorted_rows(table.read()) == [(1, "a", 1)]
    table.upsert(spark.createDataFrame([(1, "a", 3)], SCHEMA))
    assert (table.version, collect_sorted_rows(table.read())) == (2, [(1, "a", 3)])


def test_downstream_table_refreshes_incrementally_and_writes_only_changes(
    spark, tmp_path
):
    source = KeyedTable(
        spark, f"{tmp_path}/source", SCHEMA, ["k"], changes_per_snapshot=1
    )
    totals = KeyedTable(
        spark, f"{tmp_path}/totals", "grp string, total bigint", ["grp"]
    )

    def refresh_totals():
        totals.follow(
            source, ["grp"], lambda df: df.groupBy("grp").agg(F.sum("v").alias("total"))
        )

    initial_rows = [(1, "a", 1), (2, "b", 2), (3, "c", 3), (4, "d", 4)]
    source.upsert(spark.createDataFrame(initial_rows, SCHEMA))
    refresh_totals()
    source.upsert(spark.createDataFrame([(1, "b", 1)], SCHEMA))
    source.upsert(spark.createDataFrame([(3, "c", 3), (5, "e", 5)], SCHEMA))
    refresh_totals()
    refresh_totals()
    assert collect_sorted_rows(totals.read_with_change(since=1)) == [
        ("b", 3, "updated"),
        ("c", 3, "unchanged"),
        ("d", 4, "unchanged"),
        ("e", 5, "inserted"),
    ]
    assert spark.read.parquet(f"{tmp_path}/totals/*-changes-*").count() == 3


def test_scratch_dirs_resolve_under_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert folders.resolve_output_dir(configured_session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.resolve_output_dir(make_cluster_session({}), None, "job")


def test_read_table_does_not_modify_session_config(spark, messy_dir):
    session = spark.newSession()
    read_table(session, messy_dir, "feed_pages")
    assert {session.conf.get(key, None) for key in WORKLOAD_DEFAULTS} == {None}
