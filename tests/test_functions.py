"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import lit

from epitally.functions import dates, labels, numbers, text

NAN = math.nan


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(func, types: str, cases: list[tuple]) -> None:
        columns = [f"c{index}" for index in range(len(cases[0]) - 1)]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, types.split())
        )
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        actual = [row[0] for row in df.select(func(*columns)).collect()]
        assert actual == [case[-1] for case in cases]

    return assert_cases


def test_clean_name(check):
    cases = [
        ("O'Hara-Bay", "ohara_bay"),
        ("__Count_", "count"),
        (" 1/2/21", "x1_2_21"),
        ("Été Sud", "t_sud"),
        ("%", ""),
    ]
    check(text.clean_name, "string", cases)


def test_clean_names_adds_numeric_suffix_to_duplicates(check):
    cases = [
        (["A b", "c", "a_B", "A-B", "C"], ["a_b", "c", "a_b_2", "a_b_3", "c_2"]),
        ([], []),
    ]
    check(text.clean_names, "array<string>", cases)


def test_slugify_keeps_hyphens_and_accents_and_does_not_trim(check):
    cases = [("St. Anne's", "st_annes"), ("ÉTÉ-Sud ", "été-sud_"), (None, None)]
    check(text.slugify, "string", cases)


def test_age_band_label_and_recode(check):
    check(
        text.age_band_label,
        "string",
        [("age_0_to_9", "0-9"), ("age_80plus", "80+"), ("x", "")],
    )
    relabel = partial(text.recode, labels={"a": "A!"})
    check(relabel, "string", [("a", "A!"), ("b", "b"), (None, None)])


def test_to_number_parses_only_decimal_strings(check):
    valid = [
        ("12.0", 12.0),
        (" 12 ", 12.0),
        ("-9.5E-3", -0.0095),
        ("+.5", 0.5),
        ("5.", 5.0),
    ]
    invalid = [
        "n/a",
        "",
        " ",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1,000",
        "12\n",
        "\t1",
        "1e",
        None,
    ]
    check(numbers.to_number, "string", valid + [(value, None) for value in invalid])


def test_counts_truncate_toward_zero(check):
    check(
        numbers.to_count,
        "double",
        [(12.9, 12), (-12.9, -12), (1e30, None), (None, None)],
    )
    check(numbers.count_or_zero, "double", [(None, 0), (3.5, 3)])


def test_missing_to_null_replaces_sentinel_and_nan(check):
    check(
        numbers.missing_to_null,
        "double",
        [(-999999.0, None), (NAN, None), (-3.0, -3.0)],
    )


def test_floor_at_zero_and_add_measures_propagate_nulls(check):
    check(numbers.floor_at_zero, "bigint", [(-1, 0), (4, 4), (None, None)])
    check(numbers.add_measures, "bigint bigint", [(3, 1, 4), (3, None, None)])


def test_ratios_are_null_for_zero_or_null_denominator(check):
    ratios = [(0.0, 0.0, None), (3.0, 0.0, None), (NAN, 1.0, None), (1.0, 4.0, 0.25)]
    check(numbers.safe_ratio, "double double", ratios)
    check(
        numbers.per_capita,
        "bigint bigint",
        [(5, 50_000, 10.0), (5, 0, None), (5, None, None)],
    )
    check(numbers.percent_to_fraction, "double", [(25.0, 0.25)])


def test_parse_date_accepts_epoch_millis_iso_and_us_formats(check):
    expected = date(2021, 1, 2)
    valid = ["1609631999999", "2021-01-02", "1/2/21", "01/02/2021"]
    invalid = [
        "2/30/20",
        "2021-13-01",
        "2021-1-2",
        "1/2/021",
        "-5",
        "1/2/21 ",
        "9" * 25,
        "",
        None,
    ]
    cases = [(value, expected) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(dates.parse_date, "string", cases)


def test_date_from_header(check):
    cases = [
        ("d_06_15_2020", date(2020, 6, 15)),
        ("x1_2_21", date(2021, 1, 2)),
        ("x10_1_2020", date(2020, 10, 1)),
        ("d_06_15_2020_2", None),
        ("x110_1_2020", None),
        ("x2_30_20", None),
        ("footnote", None),
    ]
    check(dates.date_from_header, "string", cases)


def test_weeks_start_on_friday_and_days_are_utc(check):
    friday = date(2020, 12, 25)
    check(dates.week_start, "date", [(friday, friday), (date(2020, 12, 31), friday)])
    end_of_day = datetime(2020, 12, 25, 23, 59, 59, 999_999, UTC)
    check(dates.utc_day, "timestamp", [(end_of_day, friday)])


def test_format_thousands_rounds_half_up(check):
    check(
        labels.format_thousands, "double", [(1234.5, "1,235"), (0.4, "0"), (None, None)]
    )


def test_one_in_n_formats_ratio_as_label(check):
    expected = {
        0.005: "0 in 1",
        0.0625: "1 in 16",
        0.25: "1 in 4",
        0.375: "3 in 8",
        2.0: "2 in 1",
    }
    cases = [(ratio, f"{label} residents") for ratio, label in expected.items()]
    check(labels.one_in_n, "double", [*cases, (None, None)])


@pytest.mark.parametrize("tolerance", [0.5, 0.01, 1e-6])
def test_one_in_n_converges_for_worst_case_ratio(spark, tolerance):
    inverse_golden_ratio = (math.sqrt(5) - 1) / 2
    label = (
        spark.range(1)
        .select(labels.one_in_n(lit(inverse_golden_ratio), tolerance))
        .first()[0]
    )
    h, _, k, _ = label.split()
    assert Fraction(int(h), int(k)) in (
        0,
        Fraction(inverse_golden_ratio).limit_denominator(int(k)),
    )
    assert tolerance * int(k) ** 2 >= inverse_golden_ratio - 1e-6
