"""Tests for joins and filters designed for skewed keys and large inputs."""

import pytest
from pyspark.sql.functions import spark_partition_id

from epitally.operators.id_sets import IdSet
from epitally.operators.joins import salted_join
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("slots", [1, 1000])
def test_id_set_is_exact_regardless_of_filter_saturation(spark, slots):
    df = spark.range(3000).selectExpr("int(nullif(id, 0)) AS key", "id", "0 AS mask")
    id_set = IdSet.of(
        spark.range(0, 3000, 3).selectExpr("nullif(id, 0) AS key"), "key", slots
    )
    assert collect_sorted_rows(id_set.inside(df)) == collect_sorted_rows(
        df.filter("id % 3 = 0")
    )
    assert collect_sorted_rows(id_set.outside(df)) == collect_sorted_rows(
        df.filter("id % 3 != 0")
    )
    candidate_count = id_set.probably_inside(df).count()
    assert candidate_count == 3000 if slots == 1 else candidate_count < 1020


def test_salted_join_distributes_hot_key_and_keeps_unmatched_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = session.range(1000).selectExpr("id", "nullif(least(id, 3), 0) AS key")
    lookup_df = session.range(2, 5).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(facts_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 500
    )
