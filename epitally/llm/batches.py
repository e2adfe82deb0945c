"""Apply vectorized functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.llm.arrays import run_offsets

# An operator's peak memory use can reach about 40 times the size of its input text.
BATCH_BYTES = 3 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose last column has about ``max_size`` bytes or elements.

    Values are never split, so a slice exceeds that size by at most one value.
    """
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_offsets(cumulative_sizes // max_size).tolist()):
            yield batch.slice(start, stop - start)
    # Spark reuses the Python worker for later tasks, so release memory that the JVM may need.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_values(
    df: DataFrame,
    keep: Sequence[str],
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray | list]],
    derived_ddl: str,
    max_size: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``func`` derives from ``input_col``.

    ``derived_ddl`` is the schema of the derived columns, which replace any ``keep`` columns of the
    same name. No shuffle is required.
    """
    derived_schema = StructType.fromDDL(derived_ddl)
    keep = [name for name in keep if name.lower() not in derived_schema.names]
    schema = StructType([*df.select(*keep).schema, *derived_schema])
    input_df = df.select(*keep, input_col).toDF(*map(str, range(len(keep) + 1)))
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_size):
            *passthrough_cols, values = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *func(values)], schema=arrow_schema
            )

    return input_df.mapInArrow(process_batches, schema)


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row from flat field arrays and list offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
