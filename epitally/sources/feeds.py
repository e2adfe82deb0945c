"""Definitions and layouts of the 17 feeds that every state publishes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto


class Layout(Enum):
    """How a feed represents dates."""

    DAY_ROWS = auto()
    """One record per day, dated by position; attributes are locations or groups."""
    DAY_COLUMNS = auto()
    """One record per location; attributes are consecutive days."""
    DATED_COLUMNS = auto()
    """One record per location, identified by display name; each header contains its date."""


@dataclass(frozen=True)
class Feed:
    """A feed definition. ``first_day`` is the ISO date of its first row or column."""

    name: str
    first_day: str | None
    layout: Layout = Layout.DAY_ROWS
    cumulative: bool = True


# Each date is the start of that feed's history.
COUNTY_CASES = Feed("cases_by_county", "2020-03-15")
COUNTY_CONFIRMED_DEATHS = Feed("confirmed_deaths_by_county", "2020-04-03")
COUNTY_PROBABLE_DEATHS = Feed("probable_deaths_by_county", "2020-04-13")
COUNTY_TESTS = Feed("tests_by_county", None, Layout.DATED_COLUMNS, cumulative=False)
COUNTY_POSITIVITY = Feed("positivity_by_county", "2020-03-30", cumulative=False)
ZIP_CASES = Feed("cases_by_zip", "2020-04-11", Layout.DAY_COLUMNS)
AGE_CASES = Feed("cases_by_age", "2020-03-29")
AGE_CONFIRMED_DEATHS = Feed("confirmed_deaths_by_age", "2020-04-08")
AGE_PROBABLE_DEATHS = Feed("probable_deaths_by_age", "2020-04-13")
RACE_CASES = Feed("cases_by_race", "2020-04-06")
RACE_CONFIRMED_DEATHS = Feed("confirmed_deaths_by_race", "2020-04-06")
RACE_PROBABLE_DEATHS = Feed("probable_deaths_by_race", "2020-04-13")
HOSPITAL_CENSUS = Feed("hospital_census", "2020-03-26", cumulative=False)
STATE_TESTS = Feed("tests_statewide", "2020-03-24", cumulative=False)
STATE_CASES = Feed("cases_statewide", "2020-03-04")
STATE_CONFIRMED_DEATHS = Feed("confirmed_deaths_statewide", "2020-03-18")
STATE_PROBABLE_DEATHS = Feed("probable_deaths_statewide", "2020-03-29")

COUNTY_DEATH_FEEDS = (COUNTY_CONFIRMED_DEATHS, COUNTY_PROBABLE_DEATHS)
COUNTY_COUNT_FEEDS = (COUNTY_CASES, *COUNTY_DEATH_FEEDS, COUNTY_TESTS)
COUNTY_FEEDS = (*COUNTY_COUNT_FEEDS, COUNTY_POSITIVITY)
AGE_FEEDS = (AGE_CASES, AGE_CONFIRMED_DEATHS, AGE_PROBABLE_DEATHS)
RACE_FEEDS = (RACE_CASES, RACE_CONFIRMED_DEATHS, RACE_PROBABLE_DEATHS)
STATE_DEATH_FEEDS = (STATE_CONFIRMED_DEATHS, STATE_PROBABLE_DEATHS)
STATE_FEEDS = (HOSPITAL_CENSUS, STATE_TESTS, STATE_CASES, *STATE_DEATH_FEEDS)
ALL_FEEDS = (*COUNTY_FEEDS, ZIP_CASES, *AGE_FEEDS, *RACE_FEEDS, *STATE_FEEDS)


def filter_by_layout(feeds: Iterable[Feed], layout: Layout) -> list[Feed]:
    """Return the feeds with the given layout."""
    return [feed for feed in feeds if feed.layout is layout]


def build_feed_predicate(feeds: Iterable[Feed]) -> str:
    """Build a SQL predicate that matches rows from the given feeds."""
    names = ", ".join(repr(feed.name) for feed in feeds)
    return f"feed IN ({names})" if names else "false"
