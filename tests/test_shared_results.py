"""Tests that the refresh avoids unnecessary shuffles of box score lines."""

from datetime import date

from rosterlake.operators.merge import upsert
from rosterlake.plans.common import log
from tests.support import collect_sorted_rows, settings


def test_upsert_avoids_target_shuffle_for_large_source_with_few_keys(spark, capsys):
    target_df = spark.range(50_000).selectExpr("id AS key", "0L AS value")
    source_df = spark.range(50_000).selectExpr("id % 3 AS key", "1L AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        merged_df = upsert(target_df, source_df, ["key"])
        merged_df.explain()
        assert collect_sorted_rows(
            merged_df.groupBy("value").count(), "value", "count"
        ) == [
            (0, 49_997),
            (1, 50_000),
        ]
    assert "hashpartitioning" not in capsys.readouterr().out
