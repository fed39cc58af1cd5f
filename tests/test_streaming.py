"""Tests that streaming output is independent of arrival order, failures and restarts."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from rosterlake import plain_sql
from rosterlake.jobs import AREAS, stream_player_totals, stream_schedule_latest
from rosterlake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_entry,
    make_line,
    collect_row_multiset,
    run_sql,
    write_table,
)


def fail_before_first_batch_commit(patch):
    """Fail a micro-batch after its rows are written but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return original_foreach_batch(writer, write_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", AREAS["streaming"])
def test_restart_with_late_files_matches_reference_sql(
    spark, tmp_path, lake_dir, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=11)
    static_sources = (
        {"league_transactions"} if job.__name__ == "stream_rostered_lines" else set()
    )
    streaming_sources = {
        "box_score",
        "box_replies",
        "game_schedule",
        "league_transactions",
    } - static_sources
    data_dir = str(tmp_path / "data")
    for name, rows in tables.items():
        early_rows = rows[::2] if name in streaming_sources else rows
        write_table(Path(data_dir, f"{name}.parquet/early.parquet"), name, early_rows)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_before_first_batch_commit(patch)
        job(spark, data_dir, lake_dir)
    for name in streaming_sources:
        write_table(
            Path(data_dir, f"{name}.parquet/late.parquet"), name, tables[name][1::2]
        )

    expected = run_sql(data_dir, plain_sql.build_query(job.__name__))
    assert_same_table(job(spark, data_dir, lake_dir).toArrow(), expected)


def test_single_file_is_replayed_in_multiple_batches(spark, tmp_path, lake_dir):
    write_table(
        tmp_path / "game_schedule.parquet",
        "game_schedule",
        [make_entry(n) for n in range(9)],
    )
    assert collect_row_multiset(
        stream_schedule_latest(spark, str(tmp_path), lake_dir), "entry_id"
    ) == {(8,): 1}
    (run,) = Lake(spark, lake_dir).run_log().collect()
    assert json.loads(run.facts) == {"rows_per_batch": [3, 3, 3]}


def test_correction_retracts_game_from_season_totals(spark, tmp_path, lake_dir):
    updates = [
        (make_line(1, batting_hits="1"), {(2024, 1): 1}),
        (make_line(3, game_date="2023-09-01T17:00:00Z"), {(2023, 1): 1}),
        (make_line(2), {(2023, 1): 1}),
        (make_line(4, game_date=None), {}),
    ]
    for file_index, (row, expected) in enumerate(updates):
        write_table(
            tmp_path / f"box_score.parquet/{file_index}.parquet", "box_score", [row]
        )
        totals_df = stream_player_totals(spark, str(tmp_path), lake_dir)
        assert collect_row_multiset(totals_df, "season", "games") == expected


def test_retracting_latest_game_falls_back_to_previous_game(spark, tmp_path, lake_dir):
    games = [
        make_line(day, day, day=date(2024, 4, day), batting_hits="1")
        for day in (1, 2, 3)
    ]
    for file_index, rows in enumerate(
        [games, [{**games[2], "line_id": 9, "game_date": None}]]
    ):
        write_table(
            tmp_path / f"box_score.parquet/{file_index}.parquet", "box_score", rows
        )
        totals_df = stream_player_totals(spark, str(tmp_path), lake_dir)
    assert collect_row_multiset(totals_df) == {
        (1, 2024, 2, Decimal("11.2"), datetime(2024, 4, 2, 17)): 1
    }


def test_overwritten_single_file_source_is_rejected(spark, tmp_path, lake_dir):
    write_table(tmp_path / "game_schedule.parquet", "game_schedule", [make_entry(1)])
    stream_schedule_latest(spark, str(tmp_path), lake_dir)
    write_table(
        tmp_path / "game_schedule.parquet",
        "game_schedule",
        [make_entry(1), make_entry(2)],
    )
    with pytest.raises(RuntimeError, match="has changed"):
        stream_schedule_latest(spark, str(tmp_path), lake_dir)
