"""Tests for interval joins, merges and subtraction against pairwise and per-day brute force."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from epitally.operators.intervals import Span, merge_spans, overlap_join, subtract_spans
from epitally.plans.outbreaks import outbreak_spell_overlaps
from tests.compare import collect_sorted_rows
from tests.measure import measured, get_physical_plan


def spans(rng: Random) -> list[tuple]:
    """Generate short, long, reversed, open-ended and duplicate intervals around the epoch."""
    intervals = []
    for interval_id in range(120):
        start = date(1970, 1, 1) + timedelta(rng.randint(-90, 90))
        end = start + timedelta(rng.choice([-3, 0, 0, 1, 6, 31, 32, 900]))
        intervals.append((rng.choice(["a", "a", "b", None]), interval_id, start, end))
    return [
        *intervals,
        *intervals[:5],
        ("a", -1, None, date(1970, 1, 1)),
        ("a", -2, date(1970, 1, 1), None),
    ]


@pytest.mark.parametrize(
    ("keys", "bin_days"), [(["key"], 1), (["key"], 32), ([], 7), ([], 10**6)]
)
def test_overlap_join_matches_pairwise_comparison(spark, keys, bin_days):
    left_rows = spans(Random(1))
    right_rows = spans(Random(2))
    left_df = spark.createDataFrame(left_rows, "key string, one int, a date, b date")
    right_df = spark.createDataFrame(
        right_rows, "key string, other int, c date, d date"
    )
    joined_df = overlap_join(
        left_df, right_df, keys, Span("a", "b"), Span("c", "d"), bin_days
    )
    assert collect_sorted_rows(joined_df, "one", "other") == sorted(
        (left_id, right_id)
        for left_key, left_id, a, b in left_rows
        for right_key, right_id, c, d in right_rows
        if all((a, b, c, d)) and max(a, c) <= min(b, d)
        if not keys or (left_key is not None and left_key == right_key)
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(joined_df))


def test_outbreak_spell_overlaps_uses_equi_join_on_bins(spark, sample_dir):
    plan = get_physical_plan(outbreak_spell_overlaps(spark, sample_dir))
    assert re.search(r"SortMergeJoin \[state#\d+, fips#\d+, _bin#", plan)
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def date_range(start: date | None, end: date | None) -> list[date]:
    return (
        [start + timedelta(n) for n in range((end - start).days + 1)]
        if start and end
        else []
    )


def group_consecutive_days(days: Iterable[date]) -> list[list[date]]:
    runs = groupby(enumerate(sorted(days)), lambda pair: pair[1] - timedelta(pair[0]))
    return [[day for _, day in run] for _, run in runs]


def random_short_intervals(rng: Random) -> list[tuple]:
    return [interval for interval in spans(rng) if len(date_range(*interval[2:])) < 10]


def test_merge_spans_matches_per_day_counts(spark):
    intervals = random_short_intervals(Random(3))
    expected = []
    for key in (None, "a", "b"):
        date_ranges = [
            date_range(*interval[2:]) for interval in intervals if interval[0] == key
        ]
        counts = Counter(day for days in date_ranges for day in days)
        for run in group_consecutive_days(counts):
            interval_count = sum(days[0] in run for days in date_ranges if days)
            peak_day = max(run, key=counts.get)
            expected.append(
                (key, run[0], run[-1], interval_count, counts[peak_day], peak_day)
            )
    df = spark.createDataFrame(intervals, "key string, one int, a date, b date")
    assert collect_sorted_rows(merge_spans(df, ["key"], Span("a", "b"))) == expected
    assert merge_spans(df.limit(0), ["key"], Span("a", "b")).isEmpty()


def test_merge_spans_aggregates_hot_key_before_shuffle(spark):
    intervals_df = spark.range(500_000, numPartitions=2).selectExpr(
        "'a' AS key",
        "DATE '2021-01-01' + pmod(hash(id), 100) AS a",
        "a + int(id % 9) AS b",
    )
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            merge_spans(intervals_df, ["key"], Span("a", "b")), "a", "b", "spans"
        )
    assert actual == [(date(2021, 1, 1), date(2021, 4, 18), 500_000)]
    assert metrics["shuffleWriteBytes"] < 20_000


def test_subtract_spans_matches_set_difference_of_days(spark):
    left_rows = spans(Random(4))
    right_rows = random_short_intervals(Random(5))
    expected = []
    for key, left_id, *bounds in left_rows:
        covered = {
            day
            for row in right_rows
            if key and row[0] == key
            for day in date_range(*row[2:])
        }
        expected += [
            (left_id, run[0], run[-1])
            for run in group_consecutive_days(set(date_range(*bounds)) - covered)
        ]
    left_df = spark.createDataFrame(left_rows, "key string, one int, a date, b date")
    right_df = spark.createDataFrame(right_rows, left_df.schema)
    input_span = Span("a", "b")
    output_span = Span("c", "d")
    result_df = subtract_spans(
        left_df, right_df, ["key"], input_span, input_span, output_span
    )
    assert collect_sorted_rows(result_df, "one", *output_span) == sorted(expected)
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(result_df))
    unchanged_df = subtract_spans(
        left_df, right_df.limit(0), ["key"], input_span, input_span, output_span
    )
    assert collect_sorted_rows(unchanged_df, "one", *output_span) == sorted(
        row[1:] for row in left_rows if date_range(*row[2:])
    )
