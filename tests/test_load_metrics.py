"""Tests that daily metrics are exact for arbitrary IDs without shuffling a row per box score line."""

import re
from datetime import date

from rosterlake.plans.quality.load_metrics import compute_daily_metrics
from rosterlake.sources.catalog import read_source
from tests.support import make_line, collect_sorted_rows, write_sources


def test_counts_and_samples_are_exact_for_extreme_and_sparse_ids(spark, tmp_path):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 10**12, 2**63 - 2]
    lines = [make_line(n, game_pk=n, player_id=n) for n in ids] * 2
    lines.append(make_line(2**63 - 1, player_id=None, day=date(2024, 4, 2)))
    metrics_df = compute_daily_metrics(
        read_source(spark, write_sources(tmp_path, box_score=lines), "box_score")
    )
    columns = (
        "row_count",
        "repeated_rows",
        "player_count",
        "game_count",
        "sample_line_ids",
    )
    assert collect_sorted_rows(metrics_df, *columns) == [
        (1, 0, 0, 1, [2**63 - 1]),
        (18, 9, 9, 9, ids[:5]),
    ]


def test_consecutive_ids_are_aggregated_before_shuffle(spark, capsys):
    lines_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS line_id",
        "id div 25 AS game_pk",
        "id % 1000 AS player_id",
        "DATE '2024-04-01' AS partition_key",
        "TIMESTAMP_NTZ '2024-04-01 23:00:00' AS load_time",
    )
    metrics_df = compute_daily_metrics(lines_df)
    assert metrics_df.collect()[0][1:5] == (20_000, 0, 1000, 800)
    metrics_df.explain("formatted")
    shuffle_row_counts = re.findall(r"rowCount=([0-9.E+]+)", capsys.readouterr().out)
    assert max(map(float, shuffle_row_counts)) < 1000
