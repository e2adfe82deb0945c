"""Tests for feed page parsing. All malformed response bodies here are synthetic."""

import json
from datetime import date
from random import Random

import pytest

from epitally.sources import feeds
from epitally.sources.cells import get_current_cells
from epitally.sources.pages import (
    extract_numeric_records,
    extract_page_records,
    with_status,
)
from tests.compare import collect_sorted_rows
from tests.inputs import make_arrow_table, days, make_page

RECORD = '{"attributes":{"d":1,"a":2}}'

# JSON injection suffixes: each closes or reopens an array or object that might wrap the body.
FORGED_ENDINGS = [
    '],"x":[1',
    ',"end"] junk',
    '],"reached_end":true}<html>',
    ',{"marker":"0"}]}',
    f'],"pages":[{{}},{{"features":[{RECORD}]}}',
]

STATUS_AND_ELEMENTS = {
    None: ("empty", None),
    " \t\r\n": ("empty", None),
    "<html>": ("malformed", None),
    f'{{"features":[{RECORD},{RECORD[:-5]}': ("malformed", None),
    f'{{"features":[{RECORD}]': ("malformed", None),
    f'{{"features":[{RECORD}]}} and more': ("malformed", None),
    f'{{"features":[{RECORD}]}},{{}}': ("malformed", None),
    f'{{"features":[{RECORD}]}}]}}': ("malformed", None),
    f'{{"features":[{RECORD},]}}': ("malformed", None),
    **{
        f'{{"features":[{RECORD}]}}{suffix}': ("malformed", None)
        for suffix in FORGED_ENDINGS
    },
    f"{{'features':[{RECORD}]}}": ("malformed", None),
    '{"features":[{"attributes":{"d":1,"a":NaN}}]}': ("malformed", None),
    '{"features":[{"attributes":{"d":1,"a":01}}]}': ("malformed", None),
    '{"error":{"code":400}}': ("service_error", None),
    '{"features":{"a":[]},"error":""}': ("service_error", None),
    '{"error":null}': ("no_features", None),
    '{"features":"[]"}': ("no_features", None),
    f'{{"Features":[{RECORD}]}}': ("no_features", None),
    f'[{{"features":[{RECORD}]}}]': ("no_features", None),
    '[{"error":1}]': ("no_features", None),
    "null": ("no_features", None),
    "7": ("no_features", None),
    '{"features":[],"error":1}': ("good", 0),
    f' {{"features":[{RECORD}]}}\n': ("good", 1),
    f'{{"features":[1,null,[{RECORD}],{{"attributes":[]}},"x",{{}},{RECORD}]}}': (
        "good",
        7,
    ),
}


@pytest.fixture(scope="module")
def frame(spark):
    return lambda *pages: spark.createDataFrame(make_arrow_table("feed_pages", pages))


def test_each_page_gets_first_matching_status(frame):
    pages_df = frame(*[make_page("f", body) for body in STATUS_AND_ELEMENTS])
    actual = {
        row.body: (row.status, row.record_count)
        for row in with_status(pages_df).collect()
    }
    assert actual == STATUS_AND_ELEMENTS


def test_only_valid_pages_yield_records_and_skipped_elements_advance_position(frame):
    pages_df = frame(
        *[make_page("f", body, page_offset=10) for body in STATUS_AND_ELEMENTS]
    )
    assert collect_sorted_rows(extract_page_records(pages_df), "position", "texts") == [
        (10, ["2"]),
        (16, ["2"]),
    ]


def test_double_encoded_record_is_skipped_but_advances_position(frame):
    double_encoded = json.dumps(RECORD)
    record_with_escapes = r'{"attributes":{"d":"\\","a":"say \"2\""}}'
    body = f"""{{"features":[{double_encoded},{double_encoded.replace('\\"', "\\u0022")},{record_with_escapes}]}}"""
    assert collect_sorted_rows(
        extract_page_records(frame(make_page("f", body))), "position", "texts"
    ) == [(2, ['say "2"'])]


def test_has_more_requires_json_boolean_true(frame):
    bodies = [
        f'{{"features":[],"exceededTransferLimit":{flag}}}'
        for flag in ("true", '"true"', 1)
    ]
    pages_df = with_status(frame(*[make_page("f", body) for body in bodies]))
    assert [
        row[1:]
        for row in collect_sorted_rows(pages_df, "page_id", "status", "has_more")
    ] == [
        ("good", True),
        ("good", False),
        ("good", False),
    ]


def strict_reading(body: str) -> tuple[str, list[tuple[int, int]]]:
    """Parse a body with `json`; return its status and each record's index and attribute count."""
    try:
        document = json.loads(body, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return "malformed" if body.strip() else "empty", []
    members = dict(document) if isinstance(document, tuple) else {}
    if not isinstance(members.get("features"), list):
        return "no_features" if members.get("error") is None else "service_error", []
    elements = [
        dict(feature) if isinstance(feature, tuple) else {}
        for feature in members["features"]
    ]
    records = enumerate(element.get("attributes") for element in elements)
    return "good", [
        (index, len(record)) for index, record in records if isinstance(record, tuple)
    ]


def test_fuzzed_body_parsing_matches_strict_parser(frame):
    rng = Random(12)
    record = '{ "attributes" : { "d" : 1 , "a" : 2 } }'
    tokens = (
        f'{{ "error" : null , "features" : [ {record} , {record} ] , "n" : 3 }}'.split()
    )
    replacements = [
        *"{}[],:",
        "",
        "null",
        "true",
        "-",
        "1.5",
        '"x"',
        '""',
        "[]",
        "{}",
        "NaN",
        '"',
        "\n",
    ]
    bodies = set()
    while len(bodies) < 6000:
        mutated = list(tokens)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(mutated) + 1)
            length = rng.choice([0, 1, 1, 1, 9, 13, 29, 99])
            mutated[start : start + length] = rng.choices(
                replacements, k=rng.choice([1, 1, 2])
            )
        bodies.add("".join(mutated))
    expected = dict(enumerate(map(strict_reading, sorted(bodies))))
    pages_df = frame(
        *[
            make_page("f", body, page_id=page_id)
            for page_id, body in enumerate(sorted(bodies))
        ]
    )
    statuses = dict(collect_sorted_rows(with_status(pages_df), "page_id", "status"))
    assert statuses == {page_id: status for page_id, (status, _) in expected.items()}
    attribute_count_expr = "size(texts) + int(lead_name IS NOT NULL)"
    records = collect_sorted_rows(
        extract_page_records(pages_df).selectExpr(
            "page_id", "position", attribute_count_expr
        )
    )
    assert records == [
        (page_id, *record)
        for page_id, (_, page_records) in expected.items()
        for record in page_records
    ]


def test_extraction_preserves_attribute_order_and_drops_object_id(frame):
    records = [
        {"OBJECTID": 1, "Day": 1584266400000, "z": 1, "a": "2", "m": None},
        {"Day": "x", "objectId": 1, "z": 1.5},
        {"Day": None, "z": {"a": 1}, "Object'ID": 1, "Z": True},
        {"Day": "007", "z": 1},
        {"OBJECTID": 1},
        {},
    ]
    page = make_page("f", records)
    records_df = extract_numeric_records(frame(page, page))
    assert collect_sorted_rows(
        records_df, "position", "lead_name", "lead_text", "names", "numbers"
    ) == [
        (0, "day", "1584266400000", ["z", "a", "m"], [1.0, 2.0, None]),
        (1, "day", "x", ["z"], [1.5]),
        (2, "day", None, ["z", "z_2"], [None, None]),
        (3, "day", "007", ["z"], [1.0]),
        (4, None, None, [], []),
        (5, None, None, [], []),
    ]


def test_header_order_is_preserved_for_very_wide_records(frame):
    names = [f"c{(index * 7919) % 3001}" for index in range(3000)]
    record = {"lead": 0, **{name: index for index, name in enumerate(names)}}
    actual = extract_numeric_records(frame(make_page("f", [record]))).first()
    assert (actual.names, actual.numbers) == (names, list(range(3000)))


def test_duplicate_header_yields_two_cells(frame):
    body = '{"features":[{"attributes":{"d":1,"a":2,"a":3}}]}'
    records_df = extract_page_records(frame(make_page("f", body)))
    assert collect_sorted_rows(records_df, "names", "texts") == [
        (["a", "a_2"], ["2", "3"])
    ]


def test_name_collision_keeps_last_cell(frame):
    pages_df = frame(make_page(feeds.COUNTY_CASES.name, days(a=[1], A=[2], a_2=[3])))
    assert collect_sorted_rows(
        get_current_cells(pages_df, feeds.ALL_FEEDS), "name", "value"
    ) == [("a", 1), ("a_2", 3)]


def test_latest_fetch_replaces_entire_record_and_missing_page_does_not_shift_dates(
    frame,
):
    feed_name = feeds.COUNTY_CASES.name
    pages_df = frame(
        make_page(feed_name, days(north=[5]), hours=1),
        make_page(feed_name, days(north=[1, 2], south=[3, None])),
        make_page(feed_name, days(north=[9]), page_offset=10),
        make_page(feed_name, "<html>", hours=2),
    )
    assert collect_sorted_rows(
        get_current_cells(pages_df, feeds.ALL_FEEDS), "name", "date", "value"
    ) == [
        ("north", date(2020, 3, 15), 5.0),
        ("north", date(2020, 3, 16), 2.0),
        ("north", date(2020, 3, 25), 9.0),
        ("south", date(2020, 3, 16), None),
    ]


def test_location_records_derive_dates_from_column_order_or_header(frame):
    zip_records = [
        {"ZIP": "007", "b": 1},
        {"ZIP": None, "b": 1},
        {"ZIP": "007", "b": 4, "a": 5},
    ]
    county_records = [
        {"County": "St. Odo's", "d_06_15_2020": 1, "Note": 2, "1_2_21": 3, "6_15_20": 4}
    ]
    pages_df = frame(
        make_page(feeds.ZIP_CASES.name, zip_records),
        make_page(feeds.COUNTY_TESTS.name, county_records),
    )
    assert collect_sorted_rows(
        get_current_cells(pages_df, feeds.ALL_FEEDS), "name", "date", "value"
    ) == [
        ("007", date(2020, 4, 11), 4.0),
        ("007", date(2020, 4, 12), 5.0),
        ("st_odos", date(2020, 6, 15), 4.0),
        ("st_odos", date(2021, 1, 2), 3.0),
    ]
