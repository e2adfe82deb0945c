"""Tests for the bucketed series store and its shuffle-free joins."""

import pytest

from epitally.jobs import stored_series
from epitally.operators.joins import align
from epitally.plans.county_sql import COUNTY_DAILY_SQL
from epitally.storage.series_store import SeriesStore
from tests.compare import assert_matches_sql, assert_same_frame
from tests.inputs import write_tables
from tests.measure import measured, get_physical_plan

KEY_SCHEMA = "state string, fips string, date date"


def make_series(spark, name: str, step: int):
    """Build a synthetic series from every ``step``-th ID, with partially null and duplicate keys."""
    return spark.range(0, 2000, step).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 7)) AS state",
        "nullif(string(id % 5), '0') AS fips",
        "DATE '2020-03-01' + nullif(int(id div 60), 3) AS date",
        f"id AS {name}",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bucketed_join_matches_align_without_shuffle(spark, tmp_path, how):
    series = {
        name: make_series(spark, name, step) for step, name in enumerate("abc", start=1)
    }
    writer = SeriesStore.create(
        spark.newSession(), str(tmp_path), KEY_SCHEMA, buckets=5
    )
    for name, df in series.items():
        writer.write(name, df)
    joined_df = SeriesStore.open(spark, str(tmp_path)).align(list(series), how)
    plan = get_physical_plan(joined_df)
    assert (
        plan.count("SortMergeJoin") == 2
        and "Exchange" not in plan
        and "Sort [" not in plan
    )
    with measured(spark) as metrics:
        joined_df.toArrow()
    assert metrics["shuffleWriteBytes"] == 0
    assert_same_frame(
        joined_df, align(list(series.values()), ["state", "fips", "date"], how)
    )
    assert spark.sql("SHOW TABLES LIKE 'series_*'").isEmpty()


def test_store_rejects_layout_changes_and_incomplete_series(spark, tmp_path):
    store = SeriesStore.create(spark, str(tmp_path), KEY_SCHEMA, buckets=3)
    assert SeriesStore.create(spark, str(tmp_path), KEY_SCHEMA) == store
    reordered_schema = "fips string, state string, date date"
    for key_schema, num_buckets in (
        (KEY_SCHEMA, 4),
        ("state string", 3),
        (reordered_schema, 3),
    ):
        with pytest.raises(ValueError, match="3 buckets"):
            SeriesStore.create(spark, str(tmp_path), key_schema, num_buckets)
    (tmp_path / "a" / "version-0000000001").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        store.read("a")


def test_refreshing_one_series_updates_panel(spark, messy, messy_dir, tmp_path):
    no_hospitals_dir = write_tables(tmp_path / "in", **{**messy, "hospital_weeks": []})
    stored_series.refresh_county_series(spark, no_hospitals_dir, tmp_path / "out")
    panel_df = stored_series.refresh_county_series(
        spark, messy_dir, tmp_path / "out", ["occupancy"]
    )
    assert "Exchange" not in get_physical_plan(panel_df)
    assert_matches_sql(panel_df, messy_dir, COUNTY_DAILY_SQL)
    assert len(list(tmp_path.glob("out/*/*/_SUCCESS"))) == len(stored_series.SERIES) + 1
