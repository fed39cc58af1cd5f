"""Tests for the tables jobs write to the lake, including reruns, failures and restarts.

The failed responses and those with colliding keys are synthetic test data.
"""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake import jobs
from rosterlake.functions.dates import DayRange
from rosterlake.sources.catalog import read_source
from rosterlake.sources.lake import Lake
from tests.awkward_tables import TIMESTAMPS, generate_edge_case_tables
from tests.support import (
    get_data_file_mtimes,
    make_entry,
    fail,
    make_game,
    make_line,
    read_logged_steps,
    make_reply,
    collect_row_multiset,
    settings,
    write_sources,
)

APRIL_1 = date(2024, 4, 1)
APRIL_2 = date(2024, 4, 2)
MAY_1 = date(2024, 5, 1)


def test_schedule_load_writes_extra_columns_rejects_and_metrics(
    spark, tmp_path, lake_dir
):
    replies = [
        make_reply(
            1,
            make_game(1, APRIL_1, dayNight="day"),
            make_game(2, "TBD"),
            request_date=APRIL_1,
        ),
        make_reply(2, make_game(3, APRIL_1, GamePk=3), request_date=APRIL_1),
        make_reply(3, request_date=APRIL_2, body="[{"),
    ]
    jobs.schedule_daily_load(
        spark, write_sources(tmp_path, schedule_replies=replies), lake_dir
    )

    lake = Lake(spark, lake_dir)
    assert collect_row_multiset(
        lake.read("raw/fetched_schedule"), "game_pk", "day_night"
    ) == {(1, "day"): 1}
    rejects_df = lake.read("reports/schedule_rejects")
    assert collect_row_multiset(
        rejects_df, "reply_id", "problem", "clashing_names"
    ) == {
        (1, "unreadable_date", ()): 1,
        (2, "clashing_keys", ("game_pk",)): 1,
        (3, "failed", None): 1,
    }
    metrics = read_logged_steps(spark, lake_dir)["raw/fetched_schedule"]
    assert metrics["row_count"] == 1 and "day_night" in metrics["column_names"]
    assert metrics["profile"]["game_pk"]["max"] == "1"
    assert metrics["profile"]["game_pk"]["quartiles"] == [1, 1, 1]
    assert metrics["profile"]["day_night"].items() >= {("unique", 1), ("top", "day")}


def test_schedule_rerun_overwrites_only_target_partition(spark, tmp_path, lake_dir):
    days = (APRIL_1, APRIL_2)
    initial_replies = [
        make_reply(day.day, make_game(day.day, day), request_date=day) for day in days
    ]
    later_replies = [
        make_reply(10 + day.day, make_game(9, day), hour=7, request_date=day)
        for day in days
    ]
    jobs.schedule_daily_load(
        spark, write_sources(tmp_path / "a", schedule_replies=initial_replies), lake_dir
    )
    rerun_dir = write_sources(
        tmp_path / "b", schedule_replies=initial_replies + later_replies
    )
    jobs.schedule_daily_load(spark, rerun_dir, lake_dir, DayRange.single(APRIL_2))

    schedule_df = Lake(spark, lake_dir).read("raw/fetched_schedule")
    assert collect_row_multiset(schedule_df, "partition_key", "game_pk") == {
        (APRIL_1, 1): 1,
        (APRIL_2, 9): 1,
    }


def test_box_score_load_rejects_invalid_replies_and_continues(
    spark, tmp_path, lake_dir
):
    data_dir = write_sources(
        tmp_path,
        game_schedule=[
            *[make_entry(pk, pk, APRIL_1) for pk in (1, 2, 3, 4)],
            make_entry(5, 5, APRIL_2),
        ],
        box_replies=[
            make_reply(1, {"playerId": 7, "batting_atBats": 4}, game_pk=1),
            make_reply(2, {"2B": 1, "3B": 0}, game_pk=2),
            make_reply(3, game_pk=3, body=None),
        ],
    )
    lines_df = jobs.box_score_daily_load(
        spark, data_dir, lake_dir, DayRange.single(APRIL_2)
    )
    assert collect_row_multiset(
        lines_df, "partition_key", "player_id", "batting_at_bats"
    ) == {(APRIL_2, 7, "4"): 1}
    rejects_df = (
        Lake(spark, lake_dir)
        .read("reports/box_score_rejects")
        .select("game_pk", "problem")
    )
    assert dict(rejects_df.collect()) == {2: "clashing_keys", 3: "failed", 4: "missing"}


def test_backfill_does_not_rewrite_other_partitions(spark, tmp_path, lake_dir):
    entries = [make_entry(1, 1, APRIL_1), make_entry(2, 2, APRIL_2)]
    jobs.schedule_backfill(
        spark, write_sources(tmp_path / "a", game_schedule=entries), lake_dir
    )
    first_partition = Path(lake_dir) / "stage/schedule_by_day/partition_key=2024-04-01"
    mtimes_before = get_data_file_mtimes(first_partition)

    replies = [
        make_reply(1, request_date=APRIL_1),
        make_reply(2, make_game(9, APRIL_2), request_date=APRIL_2),
    ]
    backfill_dir = write_sources(
        tmp_path / "b", game_schedule=entries, schedule_replies=replies
    )
    for _ in range(2):
        schedule_df = jobs.schedule_backfill(spark, backfill_dir, lake_dir)
        assert collect_row_multiset(schedule_df, "game_pk", "backfilled") == {
            (1, False): 1,
            (9, True): 1,
        }
    assert get_data_file_mtimes(first_partition) == mtimes_before != {}


def test_monthly_rerun_overwrites_month_partition_in_load_order(
    spark, tmp_path, lake_dir
):
    entries = [make_entry(day, day=date(2024, 4, day)) for day in (9, 3, 7)] + [
        make_entry(50, day=MAY_1)
    ]
    data_dir = write_sources(tmp_path, game_schedule=entries)
    jobs.schedule_monthly_rollup(spark, data_dir, lake_dir)
    table_dir = Path(lake_dir) / "stage/game_schedule_monthly"
    may_mtimes = get_data_file_mtimes(table_dir / "month=2024-05-01")

    jobs.schedule_monthly_rollup(spark, data_dir, lake_dir, DayRange.single(APRIL_2))
    (april_file,) = get_data_file_mtimes(table_dir / "month=2024-04-01")
    assert pq.ParquetFile(april_file).read()["entry_id"].to_pylist() == [3, 7, 9]
    assert get_data_file_mtimes(table_dir / "month=2024-05-01") == may_mtimes


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.schedule_history_build, "stage/game_schedule"),
        (jobs.game_types_load, "raw/game_types"),
        (jobs.player_universe_load, "raw/player_universe"),
        (jobs.league_transactions_load, "raw/fetched_transactions"),
    ],
)
def test_empty_input_preserves_existing_table(
    spark, small_data, empty_data, lake_dir, job, table
):
    job(spark, small_data, lake_dir)
    mtimes_before = get_data_file_mtimes(Path(lake_dir) / table)
    job(spark, empty_data, lake_dir)
    assert get_data_file_mtimes(Path(lake_dir) / table) == mtimes_before != {}


def test_player_information_requires_both_sources(spark, tmp_path, lake_dir):
    data_dir = write_sources(tmp_path, player_search=[{"playerid": 1}])
    (tmp_path / "player_universe.parquet").unlink()
    assert jobs.player_information(spark, data_dir, lake_dir).isEmpty()
    assert get_data_file_mtimes(lake_dir) == {}


def test_models_reject_partially_written_staging_table(spark, small_data, lake_dir):
    jobs.schedule_history_build(spark, small_data, lake_dir)
    Path(lake_dir, "stage/game_schedule/_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="half written"):
        jobs.schedule_latest(spark, small_data, lake_dir)


def test_duplicate_lines_are_numbered_consecutively_across_slices(
    spark, tmp_path, lake_dir
):
    lines = [
        make_line(1, batting_hits="3*"),
        *[make_line(2, day=APRIL_2)] * 70_000,
        make_line(3, day=MAY_1),
    ]
    scored_df = jobs.player_box_scores(
        spark, write_sources(tmp_path, box_score=lines), lake_dir
    )
    assert collect_row_multiset(
        scored_df, "line_id", "player_game_number"
    ) == dict.fromkeys(
        [(3, 1), *[(2, number) for number in range(2, 70_002)], (1, 70_002)], 1
    )
    assert (
        read_logged_steps(spark, lake_dir)["stage/player_box_scores"][
            "unreadable_stats"
        ]
        == 1
    )


@pytest.mark.parametrize(
    "job, marker, unchanged",
    [
        (jobs.schedule_upsert, "merge_action", "kept"),
        (jobs.transactions_merge, "merge_action", "kept"),
        (jobs.roster_intervals_incremental, "changed", False),
    ],
)
def test_merge_is_idempotent(spark, awkward_data, lake_dir, job, marker, unchanged):
    first_df, second_df = (job(spark, awkward_data, lake_dir) for _ in range(2))
    assert collect_row_multiset(first_df.drop(marker)) == collect_row_multiset(
        second_df.drop(marker)
    )
    assert len(collect_row_multiset(first_df, marker)) > 1
    assert list(collect_row_multiset(second_df, marker)) == [(unchanged,)]


def test_incremental_and_replayed_exports_match_full_load(
    spark, tmp_path, awkward_data, lake_dir
):
    exports = generate_edge_case_tables(seed=7)["universe_exports"]
    for batch_id, fetch_times in enumerate(
        [TIMESTAMPS[:2], TIMESTAMPS[2:3], TIMESTAMPS[2:3], TIMESTAMPS[:5]]
    ):
        batch = [export for export in exports if export["fetched_at"] in fetch_times]
        data_dir = write_sources(tmp_path / str(batch_id), universe_exports=batch)
        history_df = jobs.player_universe_history(spark, data_dir, lake_dir)
    assert collect_row_multiset(history_df) == collect_row_multiset(
        jobs.player_universe_history(spark, awkward_data)
    )


def test_metrics_rerun_overwrites_only_target_partition(spark, tmp_path, lake_dir):
    lines = [make_line(1, day=APRIL_1), make_line(2, day=APRIL_2)]
    jobs.daily_load_metrics(
        spark, write_sources(tmp_path / "a", box_score=lines), lake_dir
    )
    duplicated_dir = write_sources(tmp_path / "b", box_score=lines * 2)
    metrics_df = jobs.daily_load_metrics(
        spark, duplicated_dir, lake_dir, DayRange.single(APRIL_2)
    )
    assert collect_row_multiset(metrics_df, "partition_key", "row_count") == {
        (APRIL_1, 1): 1,
        (APRIL_2, 2): 1,
    }


def test_each_line_is_either_accepted_or_quarantined(spark, small_data, lake_dir):
    jobs.box_score_quarantine(spark, small_data, lake_dir)
    lake = Lake(spark, lake_dir)
    lines_df = read_source(spark, small_data, "box_score")
    accepted, quarantined = (
        collect_row_multiset(
            lake.read(f"stage/validated_box_score/verdict={verdict}"), *lines_df.columns
        )
        for verdict in ("accepted", "quarantined")
    )
    assert accepted + quarantined == collect_row_multiset(lines_df.distinct())


def test_exported_log_is_ordered_across_files(spark, small_data, lake_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_count = jobs.ordered_log_export(spark, small_data, lake_dir).count()
    paths = sorted(get_data_file_mtimes(Path(lake_dir) / "export/ordered_log"))
    sequence_numbers = [
        n for path in paths for n in pq.read_table(path)["sequence_number"].to_pylist()
    ]
    assert len(paths) > 1
    assert sequence_numbers == list(range(1, row_count + 1))
