"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from datetime import date

import pytest

from rosterlake import jobs
from rosterlake.sources.lake import Lake
from tests.support import settings

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize(
    "job",
    [
        jobs.hitting_streaks,
        jobs.numeric_profile,
        jobs.rolling_points,
        jobs.salary_value,
        jobs.team_payroll_running,
        jobs.team_points_subtotals,
    ],
)
def test_reports_avoid_unscalable_operators_and_forced_broadcasts(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "Broadcast")
        if operator in plan
    ] == []
    assert "scorer_note" not in plan


def test_batch_key_filters_are_pushed_down_to_clustered_table_scan(
    spark, lake_dir, plan_of
):
    df = spark.range(1000).selectExpr("id AS game_pk", "0 AS points")
    table = Lake(spark, lake_dir).keyed("lines", ["game_pk"], df.schema, clustered=True)
    table.replace(df)
    table.upsert(df.filter("game_pk < 10").selectExpr("game_pk", "1 AS points"))
    matched_df = table.read_matching(df.filter("game_pk IN (7, 900)"))
    assert sorted(matched_df.collect()) == [(7, 1), (900, 0)]
    pushed_filters = re.findall("PushedFilters: .*", plan_of(matched_df))
    assert pushed_filters and all(
        "LessThanOrEqual(game_pk," in filters for filters in pushed_filters
    )
