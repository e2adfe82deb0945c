"""Convert feed pages to the long format that every panel is built from.

Each refresh fetches a feed's full history, so each day or location is delivered many times. The
*current* record is the most recently fetched one, and it fully replaces earlier versions. A *cell*
is one attribute after a record's lead attribute, with a ``name``, a ``date`` and a ``value``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    desc,
    expr,
    from_json,
    get,
    reverse,
    size,
    to_json,
    transform,
    when,
)

from epitally.functions.core import bind_once
from epitally.functions.dates import date_from_header
from epitally.functions.numbers import to_number
from epitally.functions.text import slugify
from epitally.operators.aggregates import best_per_group
from epitally.sources.feeds import Feed, Layout, build_feed_predicate, filter_by_layout
from epitally.sources.pages import extract_page_records
from epitally.sources.tables import read_table

RECORD_KEY = ("state", "feed", "record_key")
RECORD_VERSION = ("fetched_at", "page_id", "position")
RECORD_CONTENT = ("names", "texts")
SERIES_KEY = ("state", "feed", "name")
BLOCK_KEY = ("state", "feed", "block")

# Consecutive days repeat their headers, which compress only if the days are shuffled together.
BLOCK_DAYS = 16

# The headers ``a``, ``A`` and ``a_2`` produce the cleaned name ``a_2`` twice; keep the last one.
# Only names that end in a digit can be duplicated.
_IS_DUPLICATE_NAME = """
    substr(names[slot], -1) <= '9'
    AND array_contains(slice(names, slot + 2, size(names)), names[slot])"""


def extract_keyed_records(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Extract all record versions for the given feeds and add a ``record_key`` column.

    Daily records are keyed by position and location records by location. Location records with
    no location are dropped.
    """
    key_by_layout = {
        Layout.DAY_ROWS: expr("string(position)"),
        Layout.DAY_COLUMNS: col("lead_text"),
        Layout.DATED_COLUMNS: slugify("lead_text"),
    }
    records = extract_page_records(pages.filter(build_feed_predicate(feeds)))
    # Where dates are derived from column order, drop the headers to reduce shuffle size.
    names_by_layout = dict.fromkeys(Layout, col("names"))
    names_by_layout[Layout.DAY_COLUMNS] = expr("CAST(NULL AS array<string>)")
    keyed_records = records.withColumns(
        {
            "record_key": _select_by_layout(feeds, key_by_layout),
            "names": _select_by_layout(feeds, names_by_layout),
        }
    )
    return keyed_records.filter("state IS NOT NULL AND record_key IS NOT NULL")


def pack_records(records: DataFrame) -> DataFrame:
    """Serialize ``names`` and ``texts`` to JSON strings for cheaper sorts and shuffles.

    An array uses 16 bytes for even the shortest number.
    """
    return records.withColumns({column: to_json(column) for column in RECORD_CONTENT})


def unpack_records(records: DataFrame) -> DataFrame:
    """Deserialize the JSON strings produced by ``pack_records`` back into arrays."""
    arrays = {column: from_json(column, "array<string>") for column in RECORD_CONTENT}
    return records.withColumns(arrays)


def with_block(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add the ``block`` shuffle key to keyed records: a range of days or a single location."""
    block_by_layout = dict.fromkeys(Layout, col("record_key"))
    block_by_layout[Layout.DAY_ROWS] = expr(f"string(floor(position / {BLOCK_DAYS}))")
    return records.withColumn("block", _select_by_layout(feeds, block_by_layout))


def current_records(
    pages: DataFrame, feeds: Sequence[Feed], wide: bool = False
) -> DataFrame:
    """Return the latest record per day or location; ``wide`` packs records for the shuffle."""
    records = extract_keyed_records(pages, feeds)
    if wide:
        return unpack_records(get_latest_records(pack_records(records), feeds))
    return get_latest_records(records, feeds)


def get_latest_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Deduplicate the output of ``extract_keyed_records``, keeping the latest record per key."""
    newest_first = [desc(column) for column in RECORD_VERSION]
    # With a single feed, omit it from the key so a join on state and location reuses this shuffle.
    keys = RECORD_KEY if len(feeds) > 1 else ("state", "record_key")
    return best_per_group(records, keys, newest_first)


def get_current_cells(pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the current records' cells: ``state``, ``feed``, ``name``, ``date``, ``value``."""
    return unpivot_records(current_records(pages, feeds, wide=True), feeds)


def read_records(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Read the current records from the page archive in ``data_dir``."""
    return current_records(read_table(spark, data_dir, "feed_pages"), feeds)


def read_cells(spark: SparkSession, data_dir: str, feeds: Sequence[Feed]) -> DataFrame:
    """Read the current cells from the page archive in ``data_dir``."""
    return get_current_cells(read_table(spark, data_dir, "feed_pages"), feeds)


def unpivot_records(
    records: DataFrame,
    feeds: Sequence[Feed],
    keep: Sequence[str] = (),
    keep_undated: bool = False,
) -> DataFrame:
    """Unpivot keyed records into cells without a shuffle, preserving null values.

    ``keep`` lists record columns to pass through and may include ``slot``, a cell's index in its
    record. With ``keep_undated``, every record yields at least one row; non-cell rows have no date.
    """

    def when_layout(layout: Layout, value: Column) -> Column:
        return when(expr(build_feed_predicate(filter_by_layout(feeds, layout))), value)

    # Compute layout-specific columns once per record; each is null for the other layouts.
    dated_records = records.withColumns(
        {
            "day": when_layout(Layout.DAY_ROWS, offset_to_date(feeds)),
            "first_day": when_layout(Layout.DAY_COLUMNS, offset_to_date(feeds, "0")),
            "header_dates": when_layout(Layout.DATED_COLUMNS, _parse_header_dates()),
            "values": transform("texts", to_number),
        }
    )
    cells = dated_records.selectExpr(
        "*", "posexplode_outer(values) AS (slot, value)"
    ).select(
        "state",
        "feed",
        expr("if(day IS NULL, record_key, names[slot]) AS name"),
        expr(f"""coalesce(
                if(day IS NULL OR slot IS NULL OR {_IS_DUPLICATE_NAME}, NULL, day),
                date_add(first_day, slot),
                header_dates[slot]
            ) AS date"""),
        "value",
        *keep,
    )
    return cells if keep_undated else cells.filter("date IS NOT NULL")


def offset_to_date(feeds: Sequence[Feed], offset: str = "position") -> Column:
    """Return the date ``offset`` days after the start date of each row's feed."""
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN "
        + (f"DATE '{feed.first_day}'" if feed.first_day else "NULL")
        for feed in feeds
    )
    return expr(f"date_add(CASE feed {when_clauses} END, int({offset}))")


def value_at(index: int) -> Column:
    """Return the numeric value at a zero-based attribute index, excluding the lead attribute."""
    return to_number(get("texts", index))


def value_by_name(name: Column | str, record: str | None = None) -> Column:
    """Return the numeric value of the last attribute with this cleaned name, or null if absent.

    Reads from the struct column named by ``record`` if given, otherwise from the row itself.
    """
    prefix = f"{record}." if record else ""
    position_from_end = array_position(reverse(f"{prefix}names"), name).cast("int")
    index = size(f"{prefix}names") - position_from_end
    return to_number(get(f"{prefix}texts", index))


@cache
def _parse_header_dates() -> Column:
    """Parse a date from each of ``names``, nulling all but the last occurrence of each date."""

    def mask_duplicates(dates: Column) -> Column:
        def keep_if_last(date: Column, index: Column) -> Column:
            remaining_dates = F.slice(dates, index + 2, size(dates))
            return when(array_position(remaining_dates, date) == 0, date)

        non_null_dates = array_compact(dates)
        all_distinct = size(array_distinct(non_null_dates)) == size(non_null_dates)
        return when(all_distinct, dates).otherwise(transform(dates, keep_if_last))

    return bind_once(transform("names", date_from_header), mask_duplicates)


def _select_by_layout(
    feeds: Sequence[Feed], expr_by_layout: Mapping[Layout, Column]
) -> Column:
    """Select an expression by feed layout, omitting unused layouts so their inputs are pruned."""
    first_layout, *other_layouts = dict.fromkeys(feed.layout for feed in feeds)
    result = expr_by_layout[first_layout]
    for layout in other_layouts:
        has_layout = expr(build_feed_predicate(filter_by_layout(feeds, layout)))
        result = when(has_layout, expr_by_layout[layout]).otherwise(result)
    return result
