"""Small synthetic input tables that combine every kind of data quality issue under test."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from epitally.sources.feeds import ALL_FEEDS, Feed, Layout
from tests.inputs import (
    BASE_FETCH_TIME,
    make_response_body,
    make_hospital_row,
    make_page,
    make_workbook,
)

_DAYS = 70
_FIRST_FRIDAY = date(2020, 3, 13)

# (display name, slug, FIPS code). Two counties share a name, and one code appears in two states.
_COUNTIES = {
    "A": [
        ("Quillmere City", "quillmere_city", "003"),
        ("Quillmere", "quillmere", "002"),
        ("St. Odo's", "st_odos", "001"),
        ("Quillmere", "twin", "004"),
        ("Empty", "empty", "005"),
        ("Uncounted", "uncounted", "006"),
    ],
    "B": [
        ("Quillmere", "quillmere", "011"),
        ("Twin", "twin", "004"),
        ("Far", "far", "012"),
    ],
    "C": [("Quillmere", "quillmere", "021"), (None, "nameless", "022")],
}
_ZIPS = [f"{i:04d}" for i in range(14)]
_FAILED_BODIES = [
    None,
    "",
    " \n",
    "<html>",
    '{"error":{"code":503}}',
    '{"features":null}',
    "[1]",
]
_OTHER_HEADERS = {
    "_by_age": ["Age_0_to_9", "AGE_10_TO_19", "Age_80plus", "Age_Unknown", "Age_Other"],
    "_by_race": ["African_American", "White", "Other", "Not_Available", "Two or more"],
    "hospital_census": ["Ward", "Intensive", "All"],
    "tests_statewide": [
        "Number_of_Tests",
        "Number_of_Positives",
        "Percent_Positive",
        "Rolling_Avg",
    ],
    "_statewide": ["Note", "Count_"],
}


def make_messy_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    county_rows = [
        (state, *county) for state, counties in _COUNTIES.items() for county in counties
    ]
    codes = [(state, slug, fips) for state, _, slug, fips in county_rows]
    codes += [(state, "unknown", None) for state in "ABE"]
    labels = [(state, name) for state, name, _, _ in county_rows if name]
    population = {
        fips: (slug, rng.choice([7000, 14000, 35000]))
        for _, _, slug, fips in county_rows
    }
    population.update(
        {"005": ("empty", 0), "006": ("uncounted", None), "022": ("misspelt", 9)}
    )
    county_keys = [(state, fips) for state, _, fips in codes] + [
        ("A", "2"),
        ("D", "002"),
        (None, "001"),
    ]
    zip_shares = _make_zip_shares(rng)
    return {
        "feed_pages": _add_duplicates(rng, _make_feed_pages(rng)),
        "county_codes": [
            (line * 40_000 - 90_000, *row) for line, row in enumerate(codes)
        ],
        "county_labels": [(line * 30_000, *row) for line, row in enumerate(labels)],
        "county_population": [(fips, *row) for fips, row in population.items()],
        "zip_population": [
            (z, rng.choice([None, 0, *[500, 1500] * 4])) for z in _ZIPS[1:]
        ],
        "group_population": [("A", "age", "0-9", 900), ("A", "race", "Black", 0)],
        "zip_overlap": _add_duplicates(rng, zip_shares),
        "zip_workbooks": _make_workbooks(rng, zip_shares),
        "hospital_weeks": _add_duplicates(
            rng, _make_hospital_rows(rng, county_keys, 420, weeks=12)
        ),
        "hospital_updates": _add_duplicates(
            rng, _make_hospital_updates(rng, county_keys)
        ),
        "facility_reports": _add_duplicates(
            rng, _make_facility_reports(rng, county_keys)
        ),
        "map_features": [
            (1, "001", "St. Odo's", [0, 5]),
            (2, "002", "Quillmere", [-1, 1, 1, None]),
            (3, "003", None, [-2, 2, 9]),
            (4, "003", "Island", [7]),
            (5, "999", "Lake", [-3, 3]),
            (6, "011", "Quillmere", [-4, 9]),
            (7, "004", "Twin", [9, -8]),
            (8, None, "Sea", [5, 6]),
            (9, "012", "Far", [6]),
            (10, "005", "Empty", None),
        ],
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _make_feed_pages(rng: Random) -> list[dict]:
    """Simulate three fetches per feed with varied page sizes, missing pages, errors and retries."""
    pages = [make_page("weather", [{"DATE": 1, "Rain": 2}])]
    for state in "ABCD":
        for feed in ALL_FEEDS:
            if state in "CD" and rng.random() < 0.3:
                continue
            history = _make_feed_history(rng, state, feed)
            for hours, num_days in (
                (-36.5, _DAYS - 12),
                (11.5, _DAYS - 5),
                (36, _DAYS),
            ):
                records = _make_feed_records(
                    rng, feed, history, num_days - rng.randrange(2)
                )
                page_size = (
                    rng.choice([25, 40]) if feed.layout is Layout.DAY_ROWS else 6
                )
                for offset in range(0, len(records), page_size):
                    body = make_response_body(
                        records[offset : offset + page_size],
                        offset + page_size < len(records),
                    )
                    page_kwargs = {"state": state, "page_offset": offset}
                    if rng.random() < 0.2:
                        failed_body = rng.choice(
                            [*_FAILED_BODIES, body[:-9], body + "x"]
                        )
                        pages.append(
                            make_page(feed.name, failed_body, hours, **page_kwargs)
                        )
                    if rng.random() < 0.85:
                        delay_hours = rng.choice([0, 0, 0.25, 1, 1.01])
                        pages.append(
                            make_page(
                                feed.name, body, hours + delay_hours, **page_kwargs
                            )
                        )
                    if rng.random() < 0.05:
                        pages.append(
                            make_page(feed.name, records[:3], hours, **page_kwargs)
                        )
    page_ids = rng.sample(range(len(pages)), len(pages))
    return [{**row, "page_id": page_id} for row, page_id in zip(pages, page_ids)]


def _make_feed_history(
    rng: Random, state: str, feed: Feed
) -> dict[str | None, list[float]]:
    slugs = [slug for _, slug, _ in _COUNTIES.get(state, [])] + ["Unknown", "Stray"]
    if feed.layout is Layout.DAY_COLUMNS:
        names = [*rng.sample(_ZIPS, 10), None]
    elif feed.layout is Layout.DATED_COLUMNS:
        names = [name for name, _, _ in _COUNTIES.get(state, [])] + [
            "UNKNOWN",
            "FAR",
            "Été-Sud ",
        ]
    elif feed.name.startswith("positivity"):
        names = [
            slug + suffix
            for slug in slugs
            for suffix in ("_Percent_Positive", " Rolling Avg", "")
        ]
    elif feed.name.endswith("_by_county"):
        names = [*slugs, "QUILLMERE"]
    else:
        names = next(
            names
            for suffix, names in _OTHER_HEADERS.items()
            if feed.name.endswith(suffix)
        )
    history = {}
    for name in names:
        total, phase, history[name] = 0, rng.random(), []
        for day in range(_DAYS):
            daily_count = round(rng.random() * 5 * (1.1 + math.sin(day / 7 + phase)))
            total += daily_count
            history[name].append(total if feed.cumulative else daily_count + 0.5)
    return history


def _make_feed_records(
    rng: Random, feed: Feed, history: dict, num_days: int
) -> list[dict | None]:
    def maybe_corrupt(value: float):
        corrupted = [
            None,
            "n/a",
            "",
            True,
            value - 9,
            f" {value} ",
            f"{value}e0",
            value + 0.25,
        ]
        return rng.choice(corrupted) if rng.random() < 0.04 else value

    if feed.layout is Layout.DAY_ROWS:
        start_date = date.fromisoformat(feed.first_day)
        rows = [
            [("DATE", _format_date_randomly(rng, start_date + timedelta(day)))]
            + [(name, maybe_corrupt(values[day])) for name, values in history.items()]
            for day in range(num_days)
        ]
    else:
        dates = [date(2020, 3, 10) + timedelta(day) for day in range(num_days - 3)]
        headers = [f"d_{day:%m_%d_%Y}" for day in dates] + [
            "3_12_20",
            "2_30_2020",
            "Footnote",
        ]
        widths = [40, *[num_days] * 5]
        rows = [
            [
                ("Place", name),
                *zip(headers[: rng.choice(widths)], map(maybe_corrupt, values)),
            ]
            for name, values in [*history.items(), *list(history.items())[:1]]
        ]
    records = []
    for row in rows:
        if rng.random() < 0.04:
            row = row[: rng.randrange(len(row))]
        row.insert(rng.choice([0, 0, 0, 1, 2, len(row)]), ("ObjectID", 1))
        records.append(dict(row) if rng.random() < 0.98 else None)
    return records


def _format_date_randomly(rng: Random, day: date):
    millis = int(datetime.combine(day, time(23, 59), UTC).timestamp() * 1000)
    variants = [
        millis,
        day.isoformat(),
        f"{day.month}/{day.day}/{day:%y}",
        f"{day:%m/%d/%Y}",
    ]
    return rng.choice(variants * 5 + [None, "2/30/20", "soon", millis + 60_000, -5])


def _make_zip_shares(rng: Random) -> list[tuple]:
    ratios = ["0.5", "0.5", " .5 ", "9.5E-3", "0.99", "1", "n/a", "NaN", None]
    fips_codes = ["001", "002", "002", "002", "004", "011", "011", "021", "999", None]
    return [
        (rng.choice([*_ZIPS, None]), rng.choice(fips_codes), *rng.choices(ratios, k=4))
        for _ in range(60)
    ]


def _make_workbooks(rng: Random, zip_shares: list[tuple]) -> list[tuple]:
    def make_content() -> bytes:
        return make_workbook([["ZIP"], *rng.sample(zip_shares, 15)])

    release_dates = [date(2020, month, 1) for month in (3, 6, 12)]
    files = [
        (f"{day}-{part}.xlsx", day, make_content())
        for day in release_dates
        for part in "ab"
    ]
    return [*files, ("cut.xlsx", date(2020, 9, 1), files[0][2][:200])]


def _make_hospital_rows(
    rng: Random, county_keys: list[tuple], num_rows: int, weeks: int
) -> list[dict]:
    def make_bed_counts(capacity: float) -> list[float | None]:
        edge_cases = [None, -999999.0, math.nan, 0.0, -2.0]
        counts = [capacity, round(capacity * rng.uniform(0.3, 1.1) * 4) / 4]
        return [
            rng.choice(edge_cases) if rng.random() < 0.12 else count for count in counts
        ]

    offsets = [7 * week for week in range(weeks) if week != 4] + [17]
    rows = []
    for _ in range(num_rows):
        key = rng.choice([1, *range(1, 30)])
        state, fips = (
            rng.choice(county_keys) if key == 1 else county_keys[key % len(county_keys)]
        )
        week = rng.choice(
            [None, *[_FIRST_FRIDAY + timedelta(offset) for offset in offsets]]
        )
        subtype = rng.choice(["Short Stay", "Long Term", "unknown", "all", None])
        bed_counts = make_bed_counts(rng.choice([80.0, 240.0])) + make_bed_counts(
            rng.choice([8.0, 100.0])
        )
        extra_fields = {
            "hospital_subtype": subtype,
            "confirmed_patients_7_day_avg": bed_counts[1],
        }
        rows.append(
            make_hospital_row(key, week, bed_counts, fips, state, **extra_fields)
        )
    return rows


def _make_hospital_updates(rng: Random, county_keys: list[tuple]) -> list[dict]:
    return [
        {
            **row,
            "update_id": update_id,
            "received_at": BASE_FETCH_TIME + timedelta(hours=rng.randrange(3)),
        }
        for update_id, row in enumerate(
            _make_hospital_rows(rng, county_keys, 200, weeks=13)
        )
    ]


def _make_facility_reports(rng: Random, county_keys: list[tuple]) -> list[dict]:
    reports = []
    for report_id in range(260):
        facility_id = rng.choice([1] * 8 + list(range(2, 18)))
        state, fips = (
            rng.choice(county_keys)
            if facility_id < 3
            else county_keys[facility_id % len(county_keys)]
        )
        day = _FIRST_FRIDAY + timedelta(rng.randrange(80))
        delay = timedelta(
            hours=rng.choice([-1, 5, 5, 191, 192, 500]), microseconds=report_id % 2
        )
        reports.append(
            {
                "report_id": report_id,
                "facility_id": facility_id,
                "facility": rng.choice([" Elm  House", "NA", "", None]),
                "facility_type": rng.choice(["Nursing Home", "Prison", None]),
                "state": state,
                "fips": fips,
                "report_date": day if rng.random() < 0.93 else None,
                "received_at": datetime.combine(day, time(), UTC) + delay,
                "cases": rng.choice([None, *range(9)]),
                "deaths": rng.choice([None, 0, 1, 2]),
            }
        )
    return reports
