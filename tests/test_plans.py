"""Tests for physical plan properties that keep the panels efficient on large tables."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from epitally.jobs import incremental, publish
from epitally.models import capacity, curves, forecast
from epitally.plans import (
    county,
    demographics,
    drilldown,
    hospitals,
    maps,
    occupancy,
    revisions,
    statewide,
    zips,
)
from tests.compare import collect_sorted_rows
from tests.inputs import (
    BASE_FETCH_TIME,
    make_arrow_table,
    days,
    make_hospital_row,
    make_page,
    write_tables,
)
from tests.measure import get_physical_plan


def get_shuffle_keys(df) -> list[str]:
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in exchanges]


@pytest.mark.parametrize(
    "panel",
    [
        county.county_daily,
        zips.zip_daily,
        statewide.state_daily,
        demographics.age_snapshot,
    ],
)
def test_panels_parse_pages_once_in_the_jvm(spark, sample_dir, panel):
    plan = get_physical_plan(panel(spark, sample_dir))
    assert plan.count("from_json(StructField(pages") == 1
    assert re.search(r"WindowGroupLimit .*record_key.* Partial", plan)
    assert not re.search("Python|Pandas|InArrow|SinglePartition|NestedLoop", plan)


def test_series_windows_share_one_shuffle(spark, sample_dir):
    record_keys = "state, feed, record_key"
    assert get_shuffle_keys(statewide.state_daily(spark, sample_dir)) == [
        "state",
        record_keys,
    ]
    assert get_shuffle_keys(county.county_daily(spark, sample_dir))[:2] == [
        "state, county",
        record_keys,
    ]


def test_zip_rolling_rates_do_not_shuffle_after_unpivot(spark, sample_dir):
    after_unpivot, _, _ = get_physical_plan(
        zips.zip_rolling_rates(spark, sample_dir)
    ).partition("Generate")
    assert "Window" in after_unpivot
    assert "Exchange" not in after_unpivot


def test_hospital_plans_prune_columns_and_avoid_full_row_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        occupancy.county_occupancy_weekly(spark, sample_dir, states=["S00001"])
    )
    assert "remarks" not in plan
    assert get_shuffle_keys(hospitals.facility_latest(spark, sample_dir)) == []


def test_drilldown_filters_states_before_parsing_when_many_match(spark, tmp_path):
    labels = [(i, f"S{i}", "Quillmere") for i in range(250)]
    plan = get_physical_plan(
        drilldown.zip_drilldown(spark, write_tables(tmp_path, county_labels=labels))
    )
    _, _, parser_input_plan = plan.partition("from_json(StructField(pages")
    assert re.match(
        r".*\n.*BroadcastHashJoin \[state#\d+\].*LeftSemi", parser_input_plan
    )


def test_reporting_gaps_distribute_skewed_state_across_partitions(spark, tmp_path):
    weeks = [date(2021, 1, 1), date(2021, 1, 8)]
    reports = [make_hospital_row(key, weeks[key == 0], []) for key in range(801)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = write_tables(tmp_path, hospital_weeks=reports)
    gaps_df = hospitals.hospital_reporting_gaps(session, data_dir)
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            gaps_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_recent_totals_return_eight_rows_per_fetch_date(spark):
    fetches = (days(north=range(day, 2 * day + 20)) for day in range(60))
    pages = [
        make_page("cases_by_county", records, 24 * day)
        for day, records in enumerate(fetches)
    ]
    spans_df = revisions.record_validity_spans(
        spark.createDataFrame(make_arrow_table("feed_pages", pages))
    )
    fetch_dates = lit([BASE_FETCH_TIME.date() + timedelta(day) for day in range(60)])
    assert revisions.recent_totals(spans_df, fetch_dates).count() == 60 * 8


@pytest.mark.parametrize(
    "job",
    [
        publish.export_sorted_hospitals,
        incremental.update_county_cases,
        maps.hotspot_clusters,
        maps.nearest_icu_capacity,
        maps.smoothed_county_rates,
        forecast.county_case_forecast,
        capacity.icu_strain_prediction,
        capacity.occupancy_imputation,
        curves.county_curve_clusters,
    ],
)
def test_data_dependent_jobs_accept_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
