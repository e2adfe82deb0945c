"""Filter wide rows by a set of ids that may be too large to broadcast.

A Bloom filter is broadcast instead, sized by the number of ids up to a limit. Only rows that pass
it are shuffled for the exact join. Up to ``FILTER_CAPACITY`` ids, the false positive rate is at
most about 1%; beyond that the rate rises, but the result remains exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from epitally.storage.folders import checkpoint

IDS_PER_SLOT = 4

# Only occupied slots are broadcast, at about 40 bytes each. The largest filter takes 170 MB.
MIN_SLOTS = 1 << 16
MAX_SLOTS = 1 << 22
FILTER_CAPACITY = IDS_PER_SLOT * MAX_SLOTS


@dataclass(frozen=True)
class IdSet:
    """Distinct integer ``ids``, possibly including null, and a Bloom filter of 64-bit ``masks``."""

    column: str
    ids: DataFrame
    masks: DataFrame
    slots: int

    @classmethod
    def of(cls, df: DataFrame, column: str, slots: int | None = None) -> IdSet:
        """Build a set from the values of ``column``, which is also the join key when filtering."""
        ids = checkpoint(df.select(col(column).alias("id")).distinct())
        slots = slots or min(max(ids.count() // IDS_PER_SLOT, MIN_SLOTS), MAX_SLOTS)
        by_slot = ids.groupBy(expr(f"{_slot_sql('id', slots)} AS slot"))
        return cls(
            column,
            ids,
            by_slot.agg(expr(f"bit_or({_bitmask_sql('id')}) AS mask")),
            slots,
        )

    def probably_inside(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return self._filtered(df, "semi")

    def inside(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is in the set."""
        return self._compared(df, "semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose id is not in the set."""
        return self._filtered(df, "anti").union(self._compared(df, "anti"))

    def _filtered(self, df: DataFrame, how: str) -> DataFrame:
        slot = _slot_sql(f"asked.{self.column}", self.slots)
        bits = _bitmask_sql(f"asked.{self.column}")
        might_contain = expr(f"bloom.slot = {slot} AND bloom.mask & {bits} = {bits}")
        return df.alias("asked").join(
            broadcast(self.masks.alias("bloom")), might_contain, how
        )

    def _compared(self, df: DataFrame, how: str) -> DataFrame:
        ids_match = expr(f"asked.{self.column} <=> listed.id")
        return self.probably_inside(df).join(
            self.ids.alias("listed").hint("merge"), ids_match, how
        )


def _slot_sql(value: str, slots: int) -> str:
    return f"pmod(xxhash64(bigint({value})), {slots:d})"


def _bitmask_sql(value: str) -> str:
    """Return SQL that sets three hashed bits. A shift uses only the low six bits of its amount."""
    bits = (
        f"shiftleft(1L, shiftright(hash(bigint({value})), {offset}))"
        for offset in (0, 6, 12)
    )
    return f"({' | '.join(bits)})"
