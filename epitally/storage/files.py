"""Read and write full tables as CSV or Parquet directories."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.storage.folders import SUCCESS_MARKER_OPTIONS

NULL_TEXT = "NA"

# Values may contain newlines, so CSV files are not splittable and their size must be capped.
ROWS_PER_CSV_FILE = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

CSV_READ_OPTIONS = {**_CSV_DIALECT, "emptyValue": NULL_TEXT, "mode": "FAILFAST"}

# Higher compression levels are several times slower and barely reduce file size.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

log = logging.getLogger(__name__)


def write_csv(
    frame: DataFrame, folder: str, split_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Overwrite ``folder`` as CSV with headers, writing nulls as ``NA`` and strings unchanged."""
    frame.write.options(
        **_CSV_DIALECT,
        **SUCCESS_MARKER_OPTIONS,
        **(_GZIP_OPTIONS if gzip else {}),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).partitionBy(*split_by).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema. Empty and ``NA`` fields become null, even if quoted.

    The read fails if the header does not match the schema or a field has the wrong type.
    Intended for ``write_csv`` output; use ``sources.large_csv`` for files of arbitrary size.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(path, schema=schema)


def write_parquet(
    frame: DataFrame,
    folder: str,
    split_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``folder`` with ``frame`` as Parquet."""
    writer = frame.write.options(**SUCCESS_MARKER_OPTIONS, **(options or {}))
    writer.partitionBy(*split_by).parquet(folder, mode="overwrite")


def overwrite_parquet(
    frame: DataFrame,
    folder: str,
    split_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite ``folder`` with ``frame`` as Parquet and read the result back."""
    write_parquet(frame, folder, split_by, options)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    return written_df.select(*frame.columns) if split_by else written_df


def write_issue_report(issues_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write rows that need manual review under ``reports/`` and log their count."""
    folder = f"{out_dir}/reports/{name}"
    report_df = overwrite_parquet(issues_df, folder)
    if count := report_df.count():
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, folder)
    return report_df
