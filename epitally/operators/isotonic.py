"""Isotonic regression: the least-squares non-decreasing fit to each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    inline,
    sort_array,
    struct,
    udf,
)


def fit_isotonic(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each row's keys, ``order_col`` and ``value_col``, with its fit in ``output_col``.

    Values must be non-null. Each series is collected into one array, so its length must be bounded,
    as a daily series is. Only the values are sent to Python, in batches of 100 series; an Arrow
    batch would hold 10,000.
    """
    points = sort_array(collect_list(struct(order_col, value_col)))
    series = df.groupBy(*keys).agg(points.alias("_points"))
    arrays_df = series.select(*keys, f"_points.{order_col}", f"_points.{value_col}")
    fit_udf = udf(_pool_adjacent_violators, "array<double>", useArrow=False)
    fitted = arrays_df.withColumn(output_col, fit_udf(value_col))
    return fitted.select(*keys, inline(arrays_zip(order_col, value_col, output_col)))


def _pool_adjacent_violators(values: list[float]) -> list[float]:
    """Merge adjacent blocks until their means are non-decreasing (Ayer et al., 1955)."""
    if values == sorted(values):
        return list(map(float, values))
    totals, sizes = [], []
    for total in values:
        size = 1
        while totals and totals[-1] * size > total * sizes[-1]:
            total, size = total + totals.pop(), size + sizes.pop()
        totals.append(total)
        sizes.append(size)
    return [
        float(total) / size for total, size in zip(totals, sizes) for _ in range(size)
    ]
