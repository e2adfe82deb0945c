"""Read HTTP captures from WARC files into a DataFrame."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.llm.batches import BATCH_BYTES
from epitally.llm.warc_records import FIELDS, read_records
from epitally.operators.joins import shuffle_partitions

RANGE_BYTES = 128 << 20

_RECORD_SCHEMA = f"""file string, offset long, {" string, ".join(FIELDS)} string, status int,
    headers array<struct<name: string, value: string>>, payload binary, problem string"""

_ROW_BYTES = 1000


def read_warc_files(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all WARC files in ``folder``, of any size, into the same rows as ``parse_warc``.

    Spark lists the files, and tasks stream byte ranges through PyArrow, which supports mounted
    directories, HDFS, S3 and GCS. If a range starts inside a payload that is itself a WARC file
    stored uncompressed, the remaining records of that nested file are also returned.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.select("path", starts.alias("start")).repartition(
        shuffle_partitions(files)
    )

    def read_range(path: str, start: int) -> Iterator[dict]:
        file_system, name = FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), ":/@")
        )
        with file_system.open_input_file(name) as file:
            yield from read_records(file, name, start, start + range_bytes)

    return _extract_records(ranges, read_range)


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files (``path``, ``content``) into one row per record.

    Each row has its ``file``, ``offset`` and the main WARC fields. HTTP responses also have a
    ``status``, ``headers`` with lowercase names, and the raw ``payload`` as transferred. For other
    records, the entire block is the payload. Unparseable dates become null.

    Each corrupt region of a file yields one row describing the ``problem``; all valid records
    before and after it are kept. A null or empty file yields no rows.
    """

    def read_content(path: str | None, content: bytes | None) -> Iterator[dict]:
        return read_records(io.BytesIO(content or b""), path or "")

    return _extract_records(files.select("path", "content"), read_content)


def _extract_records(
    sources: DataFrame, reader: Callable[..., Iterator[dict]]
) -> DataFrame:
    """Call ``reader`` with each row's ``path`` and second column, and return the records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, source in zip(batch["path"].to_pylist(), batch.columns[1]):
                for record in reader(path, source.as_py()):
                    rows.append({"file": path, **record})
                    buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    records = sources.mapInArrow(parse_batches, _RECORD_SCHEMA)
    return records.withColumn("captured_at", try_to_timestamp("captured_at"))
