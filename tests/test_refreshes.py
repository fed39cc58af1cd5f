"""Integration tests for lake loads, merges, refreshes and downstream reports."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from rosterlake import jobs
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.lake import Lake
from rosterlake.sources.schemas import SCHEMAS
from rosterlake.sources.tolerant import scan_days
from tests.support import (
    make_entry,
    fail,
    make_game,
    make_line,
    read_logged_steps,
    make_reply,
    collect_row_multiset,
    write_partially_corrupt_file,
    write_sources,
    write_table,
)

APRIL_1 = date(2024, 4, 1)
APRIL_2 = date(2024, 4, 2)
MAY_1 = date(2024, 5, 1)


def make_export(export_id, day, *records):
    csv_text = "\n".join(["Fantasy ID,Full Name,Pro ID", *records])
    return {
        "export_id": export_id,
        "fetched_at": datetime(2024, 6, day),
        "csv_text": csv_text,
    }


def test_last_fetched_row_replaces_stored_row_when_load_times_tie(
    spark, tmp_path, lake_dir
):
    tied_load_time = {"load_time": datetime(2024, 6, 1, 6)}
    games_by_reply = {
        n: [make_game(1, APRIL_1, gameType=f"{n}.{k}") for k in range(5)]
        for n in (9, 1)
    }
    lines = [{"playerId": 7, "batting_atBats": n} for n in range(6)]
    data_dir = write_sources(
        tmp_path,
        game_schedule=[
            make_entry(10**15, 1, APRIL_2, game_type="stored", **tied_load_time)
        ],
        box_score=[
            make_line(10**15, 1, 7, MAY_1, batting_at_bats="99", **tied_load_time)
        ],
        schedule_replies=[
            make_reply(n, *games_by_reply[n], request_date=APRIL_1)
            for n in games_by_reply
        ],
        box_replies=[make_reply(1, *lines, game_pk=1)],
    )
    jobs.daily_refresh_chain(spark, data_dir, lake_dir)
    game_log_df = jobs.rostered_game_log(spark, data_dir, lake_dir)
    assert collect_row_multiset(game_log_df, "game_type", "total_points") == {
        ("9.4", -5): 1
    }


def test_chained_daily_loads_populate_monthly_rollup(spark, tmp_path, lake_dir):
    data_dir = write_sources(
        tmp_path,
        schedule_replies=[make_reply(1, make_game(3, MAY_1), request_date=MAY_1)],
        box_replies=[make_reply(1, {"playerId": 7}, {"playerId": 8}, game_pk=3)],
    )
    jobs.schedule_daily_load(spark, data_dir, lake_dir)
    jobs.box_score_daily_load(spark, data_dir, lake_dir)
    rollup_df = jobs.box_score_monthly_rollup(spark, data_dir, lake_dir)
    assert collect_row_multiset(rollup_df, "month", "row_count") == {(MAY_1, 2): 1}


def test_partially_corrupt_file_is_skipped_without_failing_rollup(
    spark, tmp_path, lake_dir
):
    table_dir = tmp_path / "my data" / "box_score.parquet"
    write_table(
        table_dir / "partition_key=2024-04-01/a.parquet", "box_score", [make_line(1)]
    )
    write_table(table_dir / "partition_key=2024-04-01/empty.parquet", "box_score", [])
    lines = [make_line(n, day=APRIL_2, batting_hits="1") for n in range(2, 200)]
    write_partially_corrupt_file(
        table_dir / "partition_key=2024-04-02/b.parquet", "box_score", lines
    )

    scan = scan_days(spark, str(table_dir), SCHEMAS["box_score"], APRIL_1, APRIL_2)
    assert (scan.rows.count(), scan.absent_days, scan.unreadable_days) == (
        1,
        [],
        [APRIL_2],
    )
    catalog = Catalog(spark, str(table_dir.parent))
    assert collect_row_multiset(
        catalog.check("box_score"), "is_readable", "row_count"
    ) == {(False, 0): 1}
    assert catalog.read_or_empty("box_score").collect() == []

    rollup_df = jobs.box_score_monthly_rollup(spark, str(table_dir.parent), lake_dir)
    assert collect_row_multiset(rollup_df, "row_count") == {(1,): 1}
    (report_row,) = Lake(spark, lake_dir).read("reports/unreadable_files").collect()
    assert report_row.file.endswith("/b.parquet")


def test_late_arriving_export_files_are_merged_into_history(spark, tmp_path, lake_dir):
    exports = [
        make_export(1, 1, "1,A,"),
        make_export(3, 2, "1,B,", "2,C,"),
        make_export(2, 1, "2,C,"),
    ]
    for count in (2, 3):
        data_dir = write_sources(
            tmp_path / str(count), universe_exports=exports[:count]
        )
        history_df = jobs.player_universe_history(spark, data_dir, lake_dir)
    june_1 = datetime(2024, 6, 1)
    june_2 = datetime(2024, 6, 2)
    assert collect_row_multiset(history_df, "full_name", "valid_from", "valid_to") == {
        ("A", june_1, june_2): 1,
        ("B", june_2, None): 1,
        ("C", june_1, None): 1,
    }


def test_feed_health_includes_days_without_replies_and_matches_loads(spark, tmp_path):
    colliding_fields = {"Date": "x", "date": "y"}
    data_dir = write_sources(
        tmp_path,
        schedule_replies=[make_reply(1, colliding_fields, request_date=MAY_1)],
        box_replies=[make_reply(1, game_pk=1)],
        transaction_replies=[make_reply(1, colliding_fields)],
        game_type_replies=[make_reply(1, body="[{")],
        universe_exports=[
            make_export(1, 2, "1,A,", "2,B,"),
            make_export(2, 2),
            make_export(3, 2, "1,2,3,4"),
        ],
    )
    june_1 = date(2024, 6, 1)
    june_2 = date(2024, 6, 2)
    actual = {row[:2]: row[2:] for row in jobs.reply_health(spark, data_dir).collect()}
    feeds = (
        "schedule_replies",
        "box_replies",
        "transaction_replies",
        "game_type_replies",
    )
    assert actual == {
        ("schedule_replies", june_1): (0, 0, 0, 1, 0),
        ("box_replies", june_1): (0, 1, 0, 0, 0),
        ("transaction_replies", june_1): (1, 0, 0, 0, 1),
        ("game_type_replies", june_1): (0, 0, 1, 0, 0),
        ("universe_exports", june_2): (1, 1, 1, 0, 2),
        **{(feed, june_2): (0, 0, 0, 0, 0) for feed in feeds},
    }


def test_values_that_fail_to_cast_are_preserved_and_counted(spark, tmp_path, lake_dir):
    entries = [make_entry(n, season="2024" if n else "next year") for n in range(200)]
    typed_df = jobs.schedule_typed(
        spark, write_sources(tmp_path, game_schedule=entries), lake_dir
    )
    failed_cast_row = None, '{"season":"next year"}'
    assert collect_row_multiset(typed_df, "season", "misfits") == {
        (2024, None): 199,
        failed_cast_row: 1,
    }
    assert (
        read_logged_steps(spark, lake_dir)["stage/schedule_typed"]["season_misfits"]
        == 1
    )
