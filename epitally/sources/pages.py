"""Validate archived JSON responses and extract their records.

A page is *good* if its entire body is a valid JSON object with a ``features`` array. A
*record* is the ``attributes`` object of one element of that array. Attributes are stored as
two parallel arrays, so the schema stays fixed even if a feed adds a column every day.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    expr,
    get,
    map_keys,
    map_values,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from epitally.functions.core import bind_once, alias_columns
from epitally.functions.numbers import to_number
from epitally.functions.text import clean_names
from epitally.operators.filters import deduplicate_by_key

STATUS_GOOD = "good"
ROW_ID = "objectid"
PAGE_COLUMNS = ("page_id", "state", "feed", "fetched_at")
PAGE_OFFSET_KEY = ("state", "feed", "page_offset")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# A page can reach 1 MB, so keep row groups small enough to fit in any reader's memory.
# Use zstd because headers repeat at distances beyond the default codec's compression window.
PAGE_FILE_OPTIONS = {"parquet.block.row.count.limit": "256", "compression": "zstd"}

# Spark ignores anything after the first JSON value, so wrap the body in an array with a marker.
# The body is a single complete value if the marker directly follows it. The marker is a hash of
# the body, so the body cannot close the array and inject a matching marker.
_MARKER = "string(xxhash64(body))"
_IS_JSON = f"""
    slice(from_json(concat('[', body, ',"', {_MARKER}, '"]'), 'array<string>', {_STRICT_JSON_OPTIONS}), 2, 2)
    <=> array({_MARKER})"""


def _build_envelope_sql(feature_type: str) -> str:
    """Build SQL that parses a body's features and detects schema mismatches in a single pass.

    The body could also reopen the wrapping array here, so a marker is placed on both sides of it.
    """
    page_fields = f"features: array<{feature_type}>, exceededTransferLimit: boolean, marker: string"
    wrapped_body = f"""concat(
        '{{"pages":[{{"marker":"', {_MARKER}, '"}},', body, ',{{"marker":"', {_MARKER}, '"}}]}}')"""
    return f"from_json({wrapped_body}, 'pages array<struct<{page_fields}>>, _corrupt_record string', {_STRICT_JSON_OPTIONS})"


def _build_json_field_sql(name: str, field_type: str, body: str = "body") -> str:
    return f"from_json({body}, '{name} {field_type}', {_STRICT_JSON_OPTIONS}).{name}"


# Nearly every page matches the schema. Only the rest are reparsed, one element at a time.
_MATCHES_SCHEMA = f"""
    envelope._corrupt_record IS NULL AND size(envelope.pages) = 3
    AND get(envelope.pages, 0).marker = {_MARKER}
    AND get(envelope.pages, 2).marker = get(envelope.pages, 0).marker"""
_PAGE = "get(envelope.pages, 1)"
_RAW_FEATURES = _build_json_field_sql("features", "array<string>")

# Parsed as text, a string containing a JSON-encoded record looks like a real record. Its quotes are
# escaped, though, so after masking the escapes only non-string elements still contain a quote.
_MASKED_FEATURES = _build_json_field_sql(
    "features", "array<string>", r"""regexp_replace(body, r'\\(?:["\\]|u0022)', '_')"""
)
_FALLBACK_ATTRIBUTES = f"""
    zip_with({_RAW_FEATURES}, {_MASKED_FEATURES}, (text, blanked) ->
        if(contains(blanked, '"'), {_build_json_field_sql("attributes", "map<string,string>", "text")}, NULL))"""


def with_status(pages: DataFrame) -> DataFrame:
    """Add ``status``, ``record_count`` (for good pages only) and ``has_more`` to each page.

    The status is the first match among ``empty``, ``malformed``, ``good``,
    ``service_error`` and ``no_features``. ``has_more`` indicates whether the service reported
    another page.
    """
    parsed = pages.selectExpr(
        "*", f"{_build_envelope_sql('struct<>')} AS envelope"
    ).selectExpr(
        *pages.columns,
        f"""CASE WHEN {_MATCHES_SCHEMA} THEN array_size({_PAGE}.features)
                 WHEN {_IS_JSON} THEN array_size({_RAW_FEATURES}) END AS features""",
        f"""CASE WHEN {_MATCHES_SCHEMA} THEN {_PAGE}.exceededTransferLimit
                 ELSE {_build_json_field_sql("exceededTransferLimit", "boolean")} END IS TRUE AS announced""",
    )
    status_sql = rf"""
        CASE WHEN features IS NOT NULL THEN '{STATUS_GOOD}'
             WHEN body IS NULL OR btrim(body, ' \t\r\n') = '' THEN 'empty'
             WHEN NOT ({_IS_JSON}) THEN 'malformed'
             WHEN {_build_json_field_sql("error", "string")} IS NOT NULL THEN 'service_error'
             ELSE 'no_features' END"""
    # The generator blocks predicate pushdown on these columns, which would repeat the parsing.
    return parsed.selectExpr(
        *pages.columns,
        f"""inline(array(named_struct(
            'status', {status_sql},
            'record_count', features,
            'has_more', announced AND features IS NOT NULL)))""",
    )


def with_attributes(pages: DataFrame) -> DataFrame:
    """Replace each good body with ``attributes``: one header-to-text map per element, in order.

    Elements that are not records become null maps. Invalid pages keep their body and get a null
    array. Already parsed pages are returned unchanged, so they can be used in place of raw ones.
    """
    if "attributes" in pages.columns:
        return pages
    envelope_sql = _build_envelope_sql("struct<attributes: map<string,string>>")
    attributes_sql = f"""
        CASE WHEN {_MATCHES_SCHEMA} THEN {_PAGE}.features.attributes
             WHEN {_IS_JSON} THEN {_FALLBACK_ATTRIBUTES} END"""
    parsed = pages.selectExpr("*", f"{envelope_sql} AS envelope")
    parsed = parsed.selectExpr(*pages.columns, f"{attributes_sql} AS attributes")
    return parsed.withColumn("body", expr("if(attributes IS NULL, body, NULL)"))


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Explode each good page into one row per record.

    ``position`` is the offset from the start of the feed. The service's row ID is dropped; the
    first remaining attribute is the lead (``lead_name``, ``lead_text``), and ``names`` and
    ``texts`` hold the cleaned names and raw values of the rest, in source order.
    """
    parsed = with_attributes(pages).withColumns(_get_first_record_layout())
    elements = parsed.select(*PAGE_COLUMNS, "page_offset", _explode_attributes())
    return elements.filter("element.texts IS NOT NULL").selectExpr(
        *PAGE_COLUMNS,
        "bigint(page_offset) + index AS position",
        "element.*",
    )


def extract_numeric_records(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ID, extract their records and parse the values into ``numbers``."""
    records = extract_page_records(deduplicate_by_key(pages, "page_id"))
    return records.withColumn("numbers", transform("texts", to_number)).drop("texts")


def _build_record(texts: Column, layout: Column) -> Column:
    """Build a struct of a record's lead and remaining attributes from its raw values and layout."""
    id_pos = layout["id_at"]
    size = array_size(texts)
    without_id = concat(F.slice(texts, 2, id_pos - 2), F.slice(texts, id_pos + 1, size))
    after_lead = (
        when(id_pos == 0, F.slice(texts, 2, size))
        .when(id_pos <= 2, F.slice(texts, 3, size))
        .otherwise(without_id)
    )
    fields = {
        "lead_name": layout["lead_name"],
        "lead_text": try_element_at(texts, layout["lead_at"]),
        "names": layout["names"],
        "texts": after_lead,
    }
    return struct(*alias_columns(fields))


def _infer_layout(headers: Column) -> Column:
    """Infer the row ID position, lead position and cleaned names from a record's headers."""

    def build_layout(names: Column) -> Column:
        id_pos = array_position(names, ROW_ID).cast("int")
        names_without_id = array_remove(names, ROW_ID)
        fields = {
            "id_at": id_pos,
            "lead_at": when(id_pos == 1, 2).otherwise(1),
            "lead_name": get(names_without_id, 0),
            "names": F.slice(names_without_id, 2, array_size(names)),
        }
        return struct(*alias_columns(fields))

    return bind_once(clean_names(headers), build_layout)


@cache
def _get_first_record_layout() -> dict[str, Column]:
    """Return the headers and layout of a page's first record, which the rest usually share."""
    headers = expr("map_keys(get(attributes, 0))")
    return {"first_headers": headers, "first_layout": _infer_layout(headers)}


@cache
def _explode_attributes() -> Column:
    """Explode ``attributes`` into ``index`` and ``element``, a struct that describes a record."""

    def build_element(attributes: Column) -> Column:
        headers = map_keys(attributes)
        shared_layout = when(headers == col("first_headers"), col("first_layout"))
        layout_expr = shared_layout.otherwise(_infer_layout(headers))
        return bind_once(
            layout_expr, lambda layout: _build_record(map_values(attributes), layout)
        )

    return posexplode(transform("attributes", build_element)).alias("index", "element")
