"""Date interval operations: overlap joins, merging and subtraction.

By default, Spark compares every pair of spans within a key, or all pairs if there is no key. Here
each span is exploded into the date bins it touches and joined only within those bins. To avoid
duplicates, a pair is kept only in the bin containing its first overlapping day.

Merging needs no join. Starts and ends are counted per day before the shuffle, so each key is
reduced to at most one row per day, regardless of how many spans it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    zip_with,
)

from epitally.operators.joins import salted_join
from epitally.operators.series import series_window, running_total

BIN_DAYS = 32


class Span(NamedTuple):
    """The inclusive start and end date columns of a span. For single days they are the same."""

    start: str
    end: str


def overlap_days(left: Span, right: Span) -> Column:
    """Count the days two spans share, including both ends; 0 or less if they do not overlap."""
    return datediff(least(left.end, right.end), greatest(left.start, right.start)) + 1


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    bin_days: int = BIN_DAYS,
) -> DataFrame:
    """Join rows with equal ``keys`` and overlapping spans. Non-key column names must differ.

    Null keys never match, nor do spans with a null bound or an end before the start. Duplicate rows
    produce duplicate matches. ``bin_days`` affects only performance and should be close to the
    typical span length. Hot keys are spread across bins, and Spark splits any that remain skewed.
    """

    def to_bin(day: Column | str) -> Column:
        return floor(unix_date(day) / bin_days)

    def explode_bins(df: DataFrame, span: Span) -> DataFrame:
        bins = sequence(to_bin(span.start), to_bin(span.end))
        return _filter_valid_spans(df, span).withColumn("_bin", explode(bins))

    if bin_days < 1:
        raise ValueError(f"a bin holds at least one day, not {bin_days}")
    pairs = explode_bins(left, left_span).join(
        explode_bins(right, right_span).hint("merge"), [*keys, "_bin"]
    )
    is_first_bin = col("_bin") == to_bin(greatest(left_span.start, right_span.start))
    return pairs.filter(is_first_bin & (overlap_days(left_span, right_span) > 0)).drop(
        "_bin"
    )


def merge_spans(df: DataFrame, keys: Sequence[str], span: Span) -> DataFrame:
    """Merge overlapping or adjacent spans per key, keeping the column names of ``span``.

    ``spans`` counts the inputs in each merged period, ``peak`` is the maximum active on one day,
    and ``peak_date`` is the first such day. Duplicate rows are counted separately, null is treated
    as a regular key, and invalid spans are dropped.
    """

    def make_event(day: Column, delta: int) -> Column:
        return struct(day.alias("_day"), lit(delta).alias("_step"))

    events = array(
        make_event(col(span.start), 1), make_event(date_add(span.end, 1), -1)
    )
    daily = (
        _filter_valid_spans(df, span)
        .select(*keys, inline(events))
        .groupBy(*keys, "_day")
    )
    daily = daily.agg(
        expr("sum(_step) AS _change"), expr("count_if(_step > 0) AS _begun")
    )
    window = series_window(*keys, order="_day")
    active_counts = daily.withColumn(
        "_open", running_total("_change", window, skip_nulls=True)
    )
    period_id = running_total(expr("int(_open = _change)"), window, skip_nulls=True)
    periods = active_counts.withColumn("_period", period_id).groupBy(*keys, "_period")
    return periods.agg(
        F.min("_day").alias(span.start),
        date_sub(F.max("_day"), 1).alias(span.end),
        expr("sum(_begun) AS spans"),
        expr("max(_open) AS peak"),
        expr("min_by(_day, struct(-_open, _day)) AS peak_date"),
    ).drop("_period")


def subtract_spans(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: Span,
    right_span: Span,
    output_span: Span,
) -> DataFrame:
    """Subtract ``right`` spans from each ``left`` row, returning one row per remaining interval.

    ``output_span`` names the result's date columns. Only spans with equal ``keys`` are subtracted,
    so a row with a null key keeps its full span. Fully covered or invalid spans produce no rows.
    Duplicate rows produce duplicate output.
    """
    if not keys:
        raise ValueError("spans are subtracted within at least one key")
    right_interval = struct(
        col(right_span.start).alias("start"), col(right_span.end).alias("end")
    )
    merged = merge_spans(right, keys, right_span).groupBy(*keys)
    intervals_by_key = merged.agg(
        sort_array(collect_list(right_interval)).alias("_covers")
    )
    joined = salted_join(
        _filter_valid_spans(left, left_span),
        intervals_by_key,
        keys,
        left_span.start,
        "left",
    )

    left_start, left_end = map(col, left_span)
    overlapping = F.filter(
        "_covers", lambda span: (span.start <= left_end) & (span.end >= left_start)
    )
    joined = joined.withColumn("_covers", coalesce(overlapping, array()))
    gap_starts = transform("_covers", lambda span: date_add(span.end, 1))
    gap_ends = transform("_covers", lambda span: date_sub(span.start, 1))
    gaps = zip_with(
        array_prepend(gap_starts, left_start),
        array_append(gap_ends, left_end),
        lambda start, end: struct(
            start.alias(output_span.start), end.alias(output_span.end)
        ),
    )
    return _filter_valid_spans(joined.select(*left.columns, inline(gaps)), output_span)


def _filter_valid_spans(df: DataFrame, span: Span) -> DataFrame:
    """Keep rows whose span has non-null bounds and starts on or before its end."""
    return df.filter(col(span.start) <= col(span.end))
