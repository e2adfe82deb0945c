"""Tests for the general-purpose operators on small DataFrames."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from epitally.operators import (
    aggregates,
    columns,
    filters,
    joins,
    ordering,
    reshape,
    series,
)
from epitally.operators.isotonic import fit_isotonic
from tests.compare import collect_sorted_rows

TOTALS = [10, 12, 15, 14, 20, 20, 27, 31, 38]


def apply_series_operator(spark, values, operator, **options):
    shuffled = Random(0).sample(list(enumerate(values)), len(values))
    df = spark.createDataFrame(
        [("k", *point) for point in shuffled], ["key", "step", "value"]
    )
    column = operator("value", series.series_window("key", order="step"), **options)
    return [result for _, result in collect_sorted_rows(df.select("step", column))]


def test_delta_keeps_negative_corrections_and_increase_clamps_to_zero(spark):
    assert apply_series_operator(spark, TOTALS, series.delta) == [
        None,
        2,
        3,
        -1,
        6,
        0,
        7,
        4,
        7,
    ]
    assert apply_series_operator(spark, TOTALS, series.increase) == [
        None,
        2,
        3,
        0,
        6,
        0,
        7,
        4,
        7,
    ]


def test_rolling_mean_requires_seven_non_null_values(spark):
    values = [None, 2, 3, 0, 6, 0, 7, 4, 7, None]
    assert apply_series_operator(spark, values, series.rolling_mean) == [None] * 7 + [
        22 / 7,
        27 / 7,
        None,
    ]


def test_running_total_propagates_nulls_unless_skipped(spark):
    values = [1, 2, None, 4]
    assert apply_series_operator(spark, values, series.running_total) == [
        1,
        3,
        None,
        None,
    ]
    assert apply_series_operator(
        spark, values, series.running_total, skip_nulls=True
    ) == [1, 3, 3, 7]


def test_ratio_of_sums_is_not_a_mean_of_ratios(spark):
    wards = [("a", 10.0, 10.0), ("a", 90.0, 0.0), ("b", None, None)]
    aggregated_df = (
        spark.createDataFrame(wards, "key string, beds double, used double")
        .groupBy("key")
        .agg(aggregates.sum_or_zero("beds"), aggregates.ratio_of_sums("used", "beds"))
    )
    assert collect_sorted_rows(aggregated_df) == [("a", 100.0, 0.1), ("b", 0.0, None)]


def test_subtotals_distinguish_grand_total_from_literal_all_value(spark):
    df = spark.createDataFrame([("all", 1), ("b", 2)], "kind string, amount int")
    totals_df = aggregates.subtotals(
        df, {"kind": ["kind"], "total": []}, [F.sum("amount")]
    )
    assert collect_sorted_rows(totals_df) == [
        ("kind", "all", 1),
        ("kind", "b", 2),
        ("total", "all", 3),
    ]


def test_number_rows_follows_sort_order_with_many_ties(spark):
    values = [5] * 2000 + list(range(1500)) + [None] * 500
    Random(1).shuffle(values)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = ordering.number_rows(df, [desc_nulls_last("value")], "line")
    expected = sorted((v for v in values if v is not None), reverse=True) + [None] * 500
    assert collect_sorted_rows(numbered_df) == list(enumerate(expected, start=1))


def test_number_within_is_consecutive_across_range_buckets(spark):
    line_numbers = sorted(Random(2).sample(range(-400_000, 400_000), 300))
    rows = [(i % 2, line) for i, line in enumerate(line_numbers)]
    df = spark.createDataFrame(rows, "k int, line long")
    numbered_df = ordering.number_within(df, ["k"], "line", "place")
    assert collect_sorted_rows(numbered_df, "line", "place") == [
        (line, i // 2 + 1) for i, line in enumerate(line_numbers)
    ]


def test_rank_descending_counts_higher_values(spark):
    rng = Random(3)
    choices = [None, 0.0, 0.0, -1.5, 1e-7, 1.1e-7, 0.3, 0.3001, 250.0]
    rows = [(rng.choice("ab"), rng.choice(choices)) for _ in range(200)]
    df = spark.createDataFrame(rows, "key string, value double")
    ranked = collect_sorted_rows(ordering.rank_descending(df, ["key"], "value", "rank"))
    assert len(ranked) == len(rows)
    for key, value, rank in ranked:
        group_values = [v for k, v in rows if k == key and v is not None]
        assert rank == (
            None if value is None else 1 + sum(other > value for other in group_values)
        )


def test_keep_latest_filters_globally_or_per_group(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", None)]
    df = spark.createDataFrame(rows, "k string, d int")
    assert collect_sorted_rows(filters.keep_latest(df, "d")) == [("a", 2), ("a", 2)]
    assert collect_sorted_rows(filters.keep_latest(df, "d", ["k"])) == [
        ("a", 2),
        ("a", 2),
        ("b", 1),
    ]


def test_pushdown_filter_applies_only_up_to_max_values(spark):
    keys_df, df = spark.range(3), spark.range(6)
    assert collect_sorted_rows(
        df.filter(filters.build_pushdown_filter(keys_df, max_values=3))
    ) == collect_sorted_rows(keys_df)
    assert collect_sorted_rows(
        df.filter(filters.build_pushdown_filter(keys_df, max_values=2))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("max_keys", [1, 2])
def test_deduplicate_by_key_removes_duplicates_regardless_of_max_keys(spark, max_keys):
    rows = [("a", 1)] * 50 + [("b", 2), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "body string, id int")
    assert collect_sorted_rows(filters.deduplicate_by_key(df, "id", max_keys)) == [
        (None, 3),
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 1, 3)]),
        ("left", [(None, 1, 3), ("a", 2, None)]),
        ("full", [(None, 1, 3), ("a", 2, None), ("b", None, 4)]),
    ],
)
def test_align_matches_null_keys(spark, how, expected):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert (
        collect_sorted_rows(joins.align([left_df, right_df], ["key"], how)) == expected
    )


def test_broadcast_if_small_respects_row_limit(spark):
    def get_join_plan(max_rows):
        lookup_df = joins.broadcast_if_small(spark.range(10), max_rows)
        return (
            spark.range(100)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(9)


def test_weekly_to_daily_repeats_values_for_each_day(spark):
    friday = date(2020, 12, 25)
    daily_df = reshape.weekly_to_daily(
        spark.createDataFrame([(friday, 0.8)], "w date, r double"), "w"
    )
    assert collect_sorted_rows(daily_df, "date", "r") == [
        (friday + timedelta(day), 0.8) for day in range(7)
    ]


def test_pivot_wider_restores_measures_after_unpivot_split(spark):
    schema = "k int, north_bay_pos double, north_bay_avg double"
    wide_df = spark.createDataFrame([(1, 2.0, None)], schema)
    long_df = reshape.unpivot_split(wide_df, ["k"], ["pos", "avg"], "county")
    pivoted_df = reshape.pivot_wider(
        long_df, ["k", "county"], "measure", "value", ["pos", "avg"]
    )
    assert long_df.count() == 2
    assert collect_sorted_rows(pivoted_df) == [(1, "north_bay", 2.0, None)]


def test_columns_are_renamed_and_cast_and_sentinels_become_null(spark):
    raw_df = spark.createDataFrame(
        [("12.0", "n/a", "3/15/20", -999999)], ["A.b", "a b", "1st", "N"]
    )
    assert columns.clean_column_names(raw_df).columns == ["a_b", "a_b_2", "x1st", "n"]
    typed_df = columns.cast_columns(
        raw_df, {"A.b": "bigint", "a b": "double", "1st": "date"}
    )
    assert collect_sorted_rows(columns.sentinel_to_null(typed_df)) == [
        (12, None, date(2020, 3, 15), None)
    ]


def test_isotonic_fit_matches_min_max_formula(spark):
    rng = Random(4)
    all_series = [[10, 15, 14, 20], [7], [1, 1, 2], [9, 5, -3]]
    all_series += [
        [step + rng.randrange(-9, 9) for step in range(25)] for _ in range(20)
    ]
    points = [
        (k, i, v) for k, values in enumerate(all_series) for i, v in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(points, len(points)), "k int, i int, value long"
    )
    fitted = collect_sorted_rows(fit_isotonic(df, ["k"], "i", "value", "fit"))
    assert [row[:3] for row in fitted] == points
    assert [row[3] for row in fitted[:4]] == [10, 14.5, 14.5, 20]
    for k, i, _, fit in fitted:
        values = all_series[k]
        ends = range(i + 1, len(values) + 1)
        expected = max(
            min(sum(values[a:b]) / (b - a) for b in ends) for a in range(i + 1)
        )
        assert fit == pytest.approx(expected)
