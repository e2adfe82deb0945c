"""Number formatting for map labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    floor,
    format_number,
    format_string,
    get,
    lit,
    sequence,
    struct,
    transform,
    try_add,
    try_divide,
    try_multiply,
)

from epitally.functions.core import ColumnOrName, as_column, alias_columns

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def format_thousands(value: ColumnOrName) -> Column:
    """Round half up to an integer and add thousands separators: 1234.5 becomes ``1,235``."""
    return format_number(F.round(value, 0), 0)


def one_in_n(
    share: ColumnOrName, tolerance: float = 0.01, noun: str = "residents"
) -> Column:
    """Format a proportion as ``h in k residents``: 0.0625 becomes ``1 in 16 residents``.

    ``h/k`` is the first continued-fraction convergent whose remainder is at most
    ``tolerance * k * k``. Denominators grow at least as fast as the Fibonacci numbers and
    remainders are below 1, so a small, bounded number of convergents is always sufficient.
    """
    depth = math.ceil(math.log(max(1 / tolerance, 1), _GOLDEN_RATIO) / 2) + 1
    within_tolerance = F.filter(
        _convergents(as_column(share), depth),
        lambda c: c["remainder"] <= lit(tolerance) * c["k"] * c["k"],
    )
    labels = transform(
        within_tolerance,
        lambda c: format_string("%d in %d %s", c["h"], c["k"], lit(noun)),
    )
    return get(labels, 0)


def _convergents(value: Column, depth: int) -> Column:
    """Return the integer part of ``value`` and the next ``depth`` convergents, with remainders."""

    def make_convergent(h: Column, k: Column, remainder: Column) -> Column:
        fields = {"h": h.cast("bigint"), "k": k.cast("bigint"), "remainder": remainder}
        return struct(*alias_columns(fields))

    def append_convergent(acc: Column, _step: Column) -> Column:
        current = element_at(acc, -1)
        previous = element_at(acc, -2)
        reciprocal = try_divide(lit(1.0), current["remainder"])
        term = floor(reciprocal)
        h, k = (
            try_add(try_multiply(term, current[field]), previous[field])
            for field in "hk"
        )
        return array_append(acc, make_convergent(h, k, reciprocal - term))

    integer_part = floor(value)
    seed = array(
        make_convergent(lit(1), lit(0), lit(None).cast("double")),
        make_convergent(integer_part, lit(1), value.cast("double") - integer_part),
    )
    return aggregate(sequence(lit(1), lit(depth)), seed, append_convergent)
