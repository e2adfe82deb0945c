"""Builders for small input tables. All data built with them is synthetic test data."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.plans.occupancy import BED_METRICS
from epitally.sources.tables import SCHEMAS, parse_column_types

BASE_FETCH_TIME = datetime(2021, 1, 3, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}
_id_counter = count(1)


def make_arrow_table(name: str, rows: Sequence[dict | tuple]) -> pa.Table:
    """Build the named input table from tuples or dicts, filling missing columns with null."""
    fields = parse_column_types(SCHEMAS[name]).items()
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_tables(folder: Path, **tables: Sequence[dict | tuple] | None) -> str:
    """Write the input tables to ``folder``. Omitted tables are empty; those set to None are skipped."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def append_table_file(folder: Path, name: str, rows: Sequence[dict | tuple]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"{next(_id_counter)}.parquet"
    )


def make_response_body(records: Sequence[dict | None], more: bool = False) -> str:
    """Build a JSON response body from ``records``. None produces a feature with no attributes."""
    features = [{} if record is None else {"attributes": record} for record in records]
    return json.dumps(
        {"features": features, **({"exceededTransferLimit": True} if more else {})}
    )


def make_page(
    feed: str, body: str | Sequence[dict | None] | None, hours: float = 0, **columns
) -> dict:
    """Build a page row from a raw body or records, fetched ``hours`` after ``BASE_FETCH_TIME``."""
    return {
        "page_id": next(_id_counter),
        "state": "A",
        "feed": feed,
        "fetched_at": BASE_FETCH_TIME + timedelta(hours=hours),
        "page_offset": 0,
        "body": (
            body if body is None or isinstance(body, str) else make_response_body(body)
        ),
        **columns,
    }


def days(**series: Sequence) -> list[dict]:
    """Build daily records with one attribute per series."""
    base_attributes = {"OBJECTID": 1, "DATE": None}
    return [
        base_attributes | dict(zip(series, values)) for values in zip(*series.values())
    ]


def make_hospital_row(
    key: int, week, values: Sequence[float | None], fips="01", state="A", **more
) -> dict:
    """Build a hospital row. ``values`` holds total and used inpatient beds, then total and used ICU beds."""
    metrics = dict(zip(BED_METRICS.values(), values))
    location = {"state": state, "fips_code": fips}
    return {"hospital_pk": key, "collection_week": week, **location, **metrics, **more}


def make_workbook(rows: Sequence[Sequence[str | None]]) -> bytes:
    """Build a workbook with ``rows`` from row 1 of its first sheet, which is stored as ``sheet2.xml``.

    Cell encodings cycle through shared strings, inline strings and plain values.
    """
    shared_strings, row_elements = [], []
    for row_num, row in enumerate(rows, start=1):
        cells = []
        for index, text in enumerate(row):
            if text is None:
                continue
            shared_strings.append(f"<si><t>{escape(text)}</t></si>")
            encodings = [
                f' t="s"><v>{len(shared_strings) - 1}</v>',
                f' t="inlineStr"><is><t>{escape(text)}</t></is>',
                f"><v>{escape(text)}</v>",
            ]
            cells.append(
                f'<c r="{chr(ord("A") + index)}{row_num}"{encodings[(row_num + index) % 3]}</c>'
            )
        row_elements.append(f'<row r="{row_num}">{"".join(cells)}</row>')
    return make_workbook_from_xml("".join(row_elements), "".join(shared_strings))


def make_workbook_from_xml(rows_xml: str, strings_xml: str) -> bytes:
    """Build a workbook from raw XML for the first sheet's rows and the shared strings."""
    sheet_template = (
        '<worksheet xmlns="urn:made-up"><sheetData>{}</sheetData></worksheet>'
    )
    parts = {
        "xl/workbook.xml": """<workbook xmlns="urn:made-up" xmlns:r="urn:links"><sheets>
            <sheet name="Shares" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="a" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="2"><c r="A2"><v>9</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
        "xl/sharedStrings.xml": f"<sst>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
