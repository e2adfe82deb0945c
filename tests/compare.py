"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    assert_same_table(df.toArrow(), run_query(data_dir, sql))


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal within floating-point tolerance, ignoring row order."""
    assert _get_schema(actual) == _get_schema(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def _get_schema(table: pa.Table) -> list[tuple[str, str]]:
    relation = duckdb.from_arrow(table)
    return list(zip(relation.columns, map(str, relation.types)))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = [
        f'"{f.name}"' for f in table.schema if not pa.types.is_floating(f.type)
    ]
    rounded_keys = [
        f'round("{f.name}", 5)' for f in table.schema if pa.types.is_floating(f.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )
