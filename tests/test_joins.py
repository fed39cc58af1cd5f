"""Tests that the join operators match standard joins and allow AQE to split skewed partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from rosterlake.operators.joins import interval_join, skew_safe_left_join, lookup
from tests.support import collect_row_multiset, settings

# Lower the thresholds so that Spark treats a few thousand rows as a large, skewed join.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "id"
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_lookup_uses_skew_join_between_two_aggregations(spark, hot, capsys):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = lookup(hot, hot.groupBy("key").count(), ["key"])
        plan = get_final_plan(
            joined_df.groupBy("key").agg(expr("sum(id * count)")), capsys
        )
    assert "skew=true" in plan


def test_left_join_handles_right_side_skew(spark, hot, capsys):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(
            skew_safe_left_join(spark.range(2000).toDF("key"), hot, ["key"]), capsys
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("match_nulls", [False, True])
def test_left_join_preserves_duplicates_and_suffixes_overlapping_columns(
    spark, match_nulls
):
    schema = "key int, name string"
    left_df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], schema)
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], schema
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"], match_nulls)
    assert joined_df.columns == ["key", "name_x", "name_y"]
    assert collect_row_multiset(joined_df) == {
        (1, "a", "x"): 2,
        (1, "a", "y"): 2,
        (2, "b", None): 1,
        (None, "c", "n" if match_nulls else None): 1,
    }


def test_interval_join_matches_standard_range_join(spark):
    rng = random.Random(1)

    def random_timestamp():
        return datetime(2024, 1, 1) + timedelta(hours=rng.randrange(2000))

    intervals = []
    for index in range(1500):
        start = random_timestamp()
        end = start + timedelta(hours=rng.choice([-1, 0, 1, 2, 30]))
        intervals.append((rng.choice([0] * 30 + [1, None]), start, end, index))
    intervals += [
        (0, datetime(1, 1, 2), datetime(9999, 12, 30), -1),
        (0, random_timestamp(), None, -2),
    ]
    intervals += [(2, datetime(2024, 2, 1), datetime(2024, 2, 3), -3)] * 200
    intervals_df = spark.createDataFrame(
        intervals, "key int, a timestamp_ntz, b timestamp_ntz, span int"
    )
    times = [
        None,
        datetime(1950, 1, 1),
        datetime(2100, 1, 1),
        *[random_timestamp() for _ in range(300)],
    ]
    facts_df = spark.createDataFrame(
        [(key, time) for key in (0, 1, 2, 3, None) for time in times],
        "key int, t timestamp_ntz",
    )

    join_condition = (facts_df.key == intervals_df.key) & expr("a <= t AND t < b")
    expected = collect_row_multiset(
        facts_df.join(intervals_df, join_condition, "left"), facts_df.key, "t", "span"
    )
    joined_df = interval_join(facts_df, intervals_df, "key", "t", "a", "b")
    assert collect_row_multiset(joined_df, "key", "t", "span") == expected
