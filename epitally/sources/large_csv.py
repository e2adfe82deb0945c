"""Read a large CSV file in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task because a split may start inside a quoted field.
The quote state can be derived from the preceding *toggles*: lines with an odd number of quotes.
The first pass counts toggles per split to index where each split's records start. The second pass
assembles records within each split. Only the few that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    inline,
    isnull,
    lit,
    lower,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from epitally.operators.columns import map_columns
from epitally.storage.files import CSV_READ_OPTIONS
from epitally.storage.folders import checkpoint

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# ``from_csv`` treats U+FFFF as a line terminator, so escape it with U+FFFE during parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))

# The first pass keeps a split's edge only if it is at most the split length divided by this value.
_EDGE_LIMIT_DIVISOR = 256

_SPLIT_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "header": pa.string(),
        "toggles": pa.int64(),
        "head": pa.string(),
        "tail": pa.string(),
    }
)


class _FileSplit(NamedTuple):
    file: str
    start: int
    length: int


def read_large_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files of any size with a header row, matching ``storage.files.read_csv``.

    Quotes are only allowed in quoted fields (RFC 4180); a misplaced quote fails the read.
    """
    text = col("text")
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    records = read_csv_records(spark, path, StructType.fromDDL(schema).names)
    parsed = records.select(inline(array(from_csv(text, schema, CSV_READ_OPTIONS))))
    return map_columns(
        parsed, _unescape, [name for name, dtype in parsed.dtypes if dtype == "string"]
    )


def read_csv_records(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> DataFrame:
    """Read the raw ``text`` of each CSV record, validating file headers against ``columns``."""
    lines = _read_lines(spark, path)
    split_stats = _scan_splits(lines, in_full=set())
    split_index = _build_split_index(split_stats, ",".join(columns))
    # Safe to collect: at most one row per input split, and the driver already lists all splits.
    boundary_rows = split_index.where("starts_inside OR ends_inside").collect()
    mid_record_splits = {
        _FileSplit(*row[:3]) for row in boundary_rows if row.starts_inside
    }
    records = lines.mapInArrow(
        partial(_iter_inner_records, mid_record_splits), "file string, text string"
    )
    records = records.withColumn("is_joined", col("text").contains("\n"))
    if boundary_rows:
        if splits_to_rescan := {
            _FileSplit(*row[:3]) for row in boundary_rows if row.lacks_edge
        }:
            split_stats = _scan_splits(lines, in_full=splits_to_rescan)
        records = records.union(
            _assemble_boundary_records(split_stats, split_index).select("*", lit(True))
        )
    text = expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    is_valid = ~col("is_joined") | col("text").rlike(_RECORD_PATTERN)
    validated = when(is_valid, col("text")).otherwise(
        _raise_file_error("a quote is misplaced")
    )
    return (
        records.withColumn("text", text)
        .where("text != ''")
        .select(validated.alias("text"))
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as lines, with split boundaries that are stable across passes.

    Spark recomputes splits per query based on the available cores. An RDD keeps its initial splits.
    """
    lines = (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS length",
            "value",
        )
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines.rdd(), lines.schema()), spark
    )


def _build_split_index(split_stats: DataFrame, expected_header: str) -> DataFrame:
    """Count the toggles ``before`` each split and flag whether a record spans its start or end."""
    header_matches = (
        lower(regexp_replace("header", r'"|\r\z', "")) == expected_header.lower()
    )
    toggles = when(~header_matches, _raise_file_error("the header is not as declared"))
    toggle_counts = split_stats.select(
        *_FileSplit._fields,
        toggles.otherwise(col("toggles")).alias("toggles"),
        isnull("head").alias("no_head"),
        isnull("tail").alias("no_tail"),
    )
    cumulative_toggles = F.sum("toggles").over(
        Window.partitionBy("file").orderBy("start")
    )
    return toggle_counts.withColumn("through", cumulative_toggles).selectExpr(
        *_FileSplit._fields,
        "through - toggles AS before",
        "before % 2 = 1 AS starts_inside",
        "through % 2 = 1 AND toggles > 0 AS ends_inside",
        "starts_inside AND no_head OR ends_inside AND no_tail AS lacks_edge",
    )


def _assemble_boundary_records(
    split_stats: DataFrame, split_index: DataFrame
) -> DataFrame:
    """Reassemble records that span splits, keyed by the ordinal of their opening toggle."""
    edges = split_stats.join(split_index, list(_FileSplit._fields)).selectExpr(
        "file",
        "start",
        """stack(2, starts_inside, before, head, ends_inside, before + toggles, tail)
           AS (crosses, record, lines)""",
    )
    fragments = sort_array(collect_list(struct("start", "lines")))["lines"]
    text = regexp_replace(array_join(fragments, ""), r"\n\z", "").alias("text")
    return edges.where("crosses").groupBy("file", "record").agg(text).drop("record")


def _scan_splits(lines: DataFrame, in_full: set[_FileSplit]) -> DataFrame:
    """Count each split's toggles and capture its edges, ``head`` and ``tail``.

    The head ends at the first toggle and the tail starts at the last. Only edges can be part of a
    record that spans splits. Long edges rarely are, so they are null unless the split is listed in
    ``in_full``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, header, chunks in _iter_splits(batches):
            limit = np.inf if split in in_full else split.length // _EDGE_LIMIT_DIVISOR
            toggle_count, head, tail = 0, "", ""
            for chunk in chunks:
                toggles = np.flatnonzero(_compute_quote_parity(chunk)).tolist()
                if not toggle_count:
                    head = _extend_edge(
                        head, chunk[: toggles[0] + 1] if toggles else chunk, limit
                    )
                if toggles:
                    tail, chunk = "", chunk[toggles[-1] :]
                tail = _extend_edge(tail, chunk, limit)
                toggle_count = toggle_count + len(toggles)
            row = (*split, header, toggle_count, head, tail)
            yield pa.record_batch([[value] for value in row], schema=_SPLIT_SCAN_SCHEMA)

    return checkpoint(
        lines.mapInArrow(scan_partition, from_arrow_schema(_SPLIT_SCAN_SCHEMA))
    )


def _iter_inner_records(
    inside: set[_FileSplit], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield records contained in one split. ``inside`` holds the splits that start mid-record."""
    for split, _, chunks in _iter_splits(batches):
        skip_head, pending_lines = split in inside, []
        for chunk in chunks:
            if skip_head:
                if not len(toggles := np.flatnonzero(_compute_quote_parity(chunk))):
                    continue
                skip_head, chunk = False, chunk[toggles[0] + 1 :]
            chunk = pa.concat_arrays([*pending_lines, chunk])
            record_ends = (
                np.flatnonzero(np.cumsum(_compute_quote_parity(chunk)) % 2 == 0) + 1
            )
            offsets = np.append(0, record_ends).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(offsets, chunk), "\n")
            pending_lines = [chunk[offsets[-1] :]]
            yield pa.record_batch(
                {"file": pa.repeat(split.file, len(texts)), "text": texts}
            )


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_FileSplit, str | None, Iterator[pa.Array]]]:
    """Yield each split in a partition with its header line, if any, and chunks of data lines."""

    def iter_chunks() -> Iterator[tuple[_FileSplit, pa.Array]]:
        for batch in filter(len, batches):
            changed = (
                pc.not_equal(batch[key][1:], batch[key][:-1])
                for key in ("file", "start")
            )
            boundaries = np.flatnonzero(pc.or_(*changed)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                split = _FileSplit(
                    *(batch[key][start].as_py() for key in _FileSplit._fields)
                )
                yield split, batch["value"][start:stop].cast(pa.string())

    for split, group in groupby(iter_chunks(), itemgetter(0)):
        chunks, header = map(itemgetter(1), group), None
        if split.start == 0:
            first_chunk = next(chunks)
            chunks = chain([first_chunk[1:]], chunks)
            header = first_chunk[0].as_py()
        yield split, header, chunks


def _compute_quote_parity(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy() % 2


def _extend_edge(edge: str | None, lines: pa.Array, limit: float) -> str | None:
    """Append newline-terminated lines to an edge, or return None once it exceeds ``limit``."""
    size = len(lines) + pc.sum(pc.binary_length(lines), min_count=0).as_py()
    if edge is None or len(edge) + size > limit:
        return None
    return edge + "".join(f"{line}\n" for line in lines.to_pylist())


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return text


def _raise_file_error(message: str) -> Column:
    return raise_error(concat(lit(f"{message} in "), "file"))
