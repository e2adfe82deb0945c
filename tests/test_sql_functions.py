"""Parity tests for the SQL functions and the column expressions of the same names."""

import math
import re
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from epitally.functions import dates, labels, numbers, text
from epitally.functions.sql import FUNCTIONS, register_functions
from epitally.jobs.sql_access import published_map_labels, query_published
from epitally.plans.maps import map_metrics
from tests.compare import assert_same_frame, collect_sorted_rows
from tests.measure import get_physical_plan

NUMBERS = [
    None,
    0.0,
    -1.5,
    0.005,
    0.0625,
    0.375,
    1.0,
    1234.5,
    1e-300,
    1e300,
    math.nan,
    math.inf,
]
COUNTS = [None, 0, -3, 7000, 2**63 - 1]
TEXTS = [
    *(
        None,
        "",
        "St. Odo's-Été",
        "age_0_to_9",
        "age_80plus",
        "white",
        "1584266400000",
        "9" * 30,
    ),
    *(
        "253402300799999",
        "253402300800000",
        "2020-02-29",
        "2021-02-29",
        "0000-01-01",
        "3/15/20",
    ),
    *(
        "03/15/2020",
        "2/30/20",
        "3/15/202",
        "d_06_15_2020",
        "x1_2_21",
        "x111_2_21",
        "2020-01-01\n",
    ),
]

SQL_TO_COLUMN_BUILDERS = {
    "per_capita(x, n)": lambda: numbers.per_capita("x", "n"),
    "per_capita(n, x, base => 1000)": lambda: numbers.per_capita("n", "x", 1000),
    "percent_to_fraction(x)": lambda: numbers.percent_to_fraction("x"),
    "safe_ratio(n, x)": lambda: numbers.safe_ratio("n", "x"),
    "add_measures(n, n)": lambda: numbers.add_measures("n", "n"),
    "slugify(s)": lambda: text.slugify("s"),
    "age_band_label(s)": lambda: text.age_band_label("s"),
    "recode(s, map('white', 'White'))": lambda: text.recode("s", {"white": "White"}),
    "parse_date(s)": lambda: dates.parse_date("s"),
    "date_from_header(s)": lambda: dates.date_from_header("s"),
    "one_in_n(x)": lambda: labels.one_in_n("x"),
    "one_in_n(x, 1e-6, 'beds')": lambda: labels.one_in_n("x", 1e-6, "beds"),
    "format_thousands(x)": lambda: labels.format_thousands("x"),
}


@pytest.fixture(scope="module")
def values(spark):
    register_functions(spark)
    rng = Random(1)
    rows = [(x, n, None) for x, n in product(NUMBERS, COUNTS)]
    rows += [(rng.random(), 1, s) for s in TEXTS * 20]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["x", "n", "s"]))


@pytest.mark.parametrize("call", SQL_TO_COLUMN_BUILDERS)
def test_sql_function_matches_column_expression(values, call):
    comparison_df = values.select(
        "*", expr(call).alias("sql"), SQL_TO_COLUMN_BUILDERS[call]().alias("expression")
    )
    assert (
        comparison_df.schema["sql"].dataType
        == comparison_df.schema["expression"].dataType
    )
    assert collect_sorted_rows(comparison_df.where("NOT sql <=> expression")) == []


def test_parity_cases_cover_every_sql_function():
    assert {call.partition("(")[0] for call in SQL_TO_COLUMN_BUILDERS} == set(FUNCTIONS)


def test_sql_on_published_view_builds_map_labels_without_python_udfs(
    spark, messy_dir, tmp_path
):
    labelled_df = published_map_labels(spark.newSession(), messy_dir, tmp_path)
    assert_same_frame(labelled_df, map_metrics(spark, messy_dir))
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(labelled_df))
    query = "SELECT DISTINCT format_thousands(population) FROM county_daily WHERE fips = '005'"
    result_df = query_published(spark.newSession(), str(tmp_path), query, "parquet")
    assert collect_sorted_rows(result_df) == [("0",)]


def test_database_functions_are_available_to_other_sessions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE dashboard LOCATION '{tmp_path}'")
    register_functions(spark, "dashboard")
    label_df = spark.newSession().sql("SELECT dashboard.one_in_n(0.375)")
    assert collect_sorted_rows(label_df) == [("3 in 8 residents",)]
