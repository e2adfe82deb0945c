"""Parse the first sheet of each .xlsx workbook as text on the executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, inline, substring_index

# Exceptions that a truncated, encrypted or corrupt file can raise.
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BLOCK = 10_000
_ROWS_TYPE = pa.list_(
    pa.struct([("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])
)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the .xlsx files in ``folder`` into ``file_name`` and ``content`` columns."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    )
    return files.select(substring_index("path", "/", -1).alias("file_name"), "content")


def parse_first_sheets(workbooks: DataFrame, num_columns: int) -> DataFrame:
    """Replace each workbook's ``content`` with blocks of ``rows`` from its first listed sheet.

    Only the first ``num_columns`` columns are read, and empty rows are skipped. An unreadable
    workbook gets null rows and an error message in ``problem`` instead of failing the job. A task
    holds one sheet in memory at a time, which the file format limits to about a million rows.
    """
    metadata_schema = workbooks.drop("content").schema
    output_schema = f"{metadata_schema.toDDL()}, rows array<struct<row_no:int, cells:array<string>>>, problem string"
    metadata_columns = metadata_schema.names

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                try:
                    rows = _read_first_sheet(content.as_py(), num_columns)
                    blocks, error_message = batched(rows, _ROWS_PER_BLOCK), None
                except _READ_ERRORS as error:
                    blocks, error_message = [None], f"{type(error).__name__}: {error}"
                metadata = batch.select(metadata_columns).slice(index, 1)
                for block in blocks:
                    result = metadata.append_column(
                        "rows", pa.array([block], _ROWS_TYPE)
                    )
                    yield result.append_column(
                        "problem", pa.array([error_message], pa.string())
                    )

    return workbooks.mapInArrow(parse_partition, output_schema)


def explode_sheet_rows(
    sheets: DataFrame, columns: Sequence[str], header_rows: int = 1
) -> DataFrame:
    """Explode ``parse_first_sheets`` output into rows with a ``row_no``, skipping the header."""
    metadata_columns = sheets.drop("rows", "problem").columns
    cells = [get("cells", index).alias(name) for index, name in enumerate(columns)]
    rows = sheets.select(*metadata_columns, inline("rows")).filter(
        col("row_no") > header_rows
    )
    return rows.select(*metadata_columns, "row_no", *cells)


def get_unreadable_workbooks(sheets: DataFrame) -> DataFrame:
    """Return the workbooks that ``parse_first_sheets`` could not read, with the error message."""
    return sheets.filter("problem IS NOT NULL").drop("rows")


def _read_first_sheet(
    content: bytes, num_columns: int
) -> list[tuple[int, list[str | None]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared_strings = []
        if strings_part in archive.namelist():
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
        rows, row_no = [], 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells = _parse_row_cells(row, shared_strings, num_columns)
            if any(cells):
                rows.append((row_no, cells))
        return rows


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str]:
    """Return the archive paths of the first listed sheet and the shared strings table."""
    targets, strings_part = {}, "xl/sharedStrings.xml"
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.get("Id")] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, value in sheet.items()
        if _strip_namespace(attribute) == "id"
    ]
    return targets[sheet_rel_ids[0]], strings_part


def _parse_row_cells(
    row: Element, shared_strings: list[str], num_columns: int
) -> list[str | None]:
    cells: list[str | None] = [None] * num_columns
    column = 0
    for cell in row:
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if column > num_columns:
            continue
        for child in cell:
            tag = _strip_namespace(child.tag)
            if tag == "is":
                cells[column - 1] = _extract_text(child) or None
            elif tag == "v" and child.text:
                text = (
                    shared_strings[int(child.text)]
                    if cell.get("t") == "s"
                    else child.text
                )
                cells[column - 1] = text or None
    return cells


def _parse_column_number(cell_ref: str) -> int:
    """Return the one-based column number of a cell reference such as ``AB12``, or 0 if absent."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Extract a string item's text, including rich text runs but excluding phonetic guides."""
    return "".join(
        (
            (child.text or "")
            if _strip_namespace(child.tag) == "t"
            else _extract_text(child)
        )
        for child in item
        if _strip_namespace(child.tag) in ("t", "r")
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[Element]:
    """Stream the XML elements with the given local name, ignoring namespaces."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == local_name:
                yield element
                element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
