"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from rosterlake import jobs
from rosterlake.plans.quality.frequent_values import (
    MONITORED_COLUMNS,
    find_frequent_values,
)
from tests.support import run_sql, run_named_query


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT month, count(*), count(DISTINCT player_id), count(DISTINCT game_pk),
            count(DISTINCT game_pk || '/' || player_id)
        FROM (SELECT *, date_trunc('month', partition_key)::DATE AS month FROM box_score)
        GROUP BY ROLLUP (month)
        """,
    )
    expected = {month: counts for month, *counts in map(dict.values, exact.to_pylist())}
    actual = {
        month: counts
        for month, *counts in jobs.approx_load_counts(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for month, (row_count, *distinct_counts) in expected.items():
        assert actual[month][0] == row_count
        assert actual[month][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_named_query(data_dir, "role_lines"):
        groups[row["season"], row["player_role"]].append(row["points"])
    rows = jobs.approx_points_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(groups)
    for row in rows:
        points = sorted(groups[row.season, row.player_role])
        ranks = [
            rank for rank, value in enumerate(points, start=1) if value == row.points
        ]
        target_rank = len(points) * row.percent_level / 100
        assert row.games == len(points)
        assert min(abs(rank - target_rank) for rank in ranks) <= len(points) / 100 + 1


def test_frequent_values(spark, data_dir):
    rows = jobs.approx_frequent_values(spark, data_dir).collect()
    for table, columns in MONITORED_COLUMNS.items():
        for column in columns:
            values = run_sql(data_dir, f"SELECT {column}::VARCHAR FROM {table}")[
                0
            ].drop_null()
            counts, total = Counter(values.to_pylist()), len(values)
            column_rows = [row for row in rows if row[:2] == (table, column)]
            expected_values = {
                value for value, count in counts.items() if count >= total / 100
            }
            assert expected_values <= {row.frequent_value for row in column_rows}
            for row in column_rows:
                assert row.value_count == total
                assert counts[row.frequent_value] >= total / 200
                assert (
                    abs(row.estimated_count - counts[row.frequent_value]) <= total / 200
                )


def test_finds_frequent_value_when_cardinality_exceeds_sketch_capacity(spark):
    player_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS player"
    )
    (row,) = find_frequent_values(
        spark.range(0, 200_000, 1, 5).selectExpr(player_expr), ["player"]
    ).collect()
    assert row.frequent_value == "-1"
    assert row.estimated_count == pytest.approx(2000, abs=200)
