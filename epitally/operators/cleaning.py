"""Rule-based table cleaning that counts what each rule discards in the same pass.

Metrics come from an ``Observation`` on the cleaned table, so they need no second scan and match
the write exactly. Write that table without a further shuffle: Spark counts a retried task exactly
once only if it belongs to the job's final stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

_KEPT = "_kept"


class Loss(NamedTuple):
    """The number of rows or values that a rule examined and discarded for one ``subject``."""

    rule: str
    subject: str
    examined: int
    discarded: int


@dataclass(frozen=True)
class Rule:
    """A cleaning step: ``discards`` flags rows that lose data and ``changes`` updates columns.

    Metrics are reported for each entry in ``subjects``, over the rows matching its condition.
    """

    name: str
    discards: Column
    changes: Mapping[str, Column]
    subjects: Mapping[str, Column]

    def per(self, column: str, values: Sequence[str]) -> Rule:
        """Return a copy of this rule with metrics broken down by the given column values."""
        subjects = {value: col(column) == value for value in values}
        return Rule(self.name, self.discards, self.changes, subjects)


def conversion_rule(
    name: str, column: str, convert: Callable[[Column], Column]
) -> Rule:
    """Build a rule that converts a column and counts values that become null as discarded."""
    converted = convert(col(column))
    becomes_null = isnotnull(column) & isnull(converted)
    return Rule(name, becomes_null, {column: converted}, {column: lit(True)})


def drop(name: str, subject: str, condition: Column) -> Rule:
    """Build a rule that drops rows where ``condition`` is true, excluding them from later rules."""
    should_drop = coalesce(condition, lit(False))
    return Rule(
        name, should_drop, {_KEPT: col(_KEPT) & ~should_drop}, {subject: lit(True)}
    )


def clean(
    df: DataFrame, rules: Sequence[Rule], write: Callable[[DataFrame], None]
) -> list[Loss]:
    """Apply the rules in order and pass the result to ``write``, which must consume every row.

    Returns a ``Loss`` for each rule and subject, including those that examined no rows.
    """
    flagged_df = df.withColumn(_KEPT, lit(True))
    metric_exprs = []
    metric_keys = []
    for rule_index, rule in enumerate(rules):
        flag_col = f"_discarded_by_{rule_index}"
        flagged_df = flagged_df.withColumns(
            {flag_col: when(col(_KEPT), rule.discards), **rule.changes}
        )
        for subject, condition in rule.subjects.items():
            subject_flag = when(condition, col(flag_col))
            metric_exprs.append(
                count(subject_flag).alias(f"examined_{len(metric_keys)}")
            )
            metric_exprs.append(
                count_if(subject_flag).alias(f"discarded_{len(metric_keys)}")
            )
            metric_keys.append((rule.name, subject))
    observation = Observation()
    write(
        flagged_df.observe(observation, *metric_exprs).filter(_KEPT).select(df.columns)
    )
    metrics = observation.get
    return [
        Loss(*metric_key, metrics[f"examined_{index}"], metrics[f"discarded_{index}"])
        for index, metric_key in enumerate(metric_keys)
    ]
