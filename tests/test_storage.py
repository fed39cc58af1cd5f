"""Tests for the catalog, partition reads, keyed tables, scratch storage and file ingestion."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterlake.session import tuned
from rosterlake.sources import keyed_table, scratch
from rosterlake.sources.catalog import Catalog, read_source
from rosterlake.sources.lake import Lake
from rosterlake.sources.landing import land_payloads
from rosterlake.sources.schemas import SCHEMAS
from rosterlake.sources.tolerant import scan_days
from tests.support import make_line, collect_row_multiset, write_table

# Synthetic content used to simulate a corrupt Parquet file.
CORRUPT_CONTENT = "not Parquet"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def test_missing_and_corrupt_sources_read_as_empty(spark, tmp_path, caplog):
    write_table(
        tmp_path / "box_score.parquet", "box_score", [make_line(1), make_line(1)]
    )
    (tmp_path / "player_universe.parquet").write_text(CORRUPT_CONTENT)
    catalog = Catalog(spark, str(tmp_path))

    assert collect_row_multiset(
        catalog.check("box_score", "game_schedule", "player_universe")
    ) == {
        ("box_score", True, True, 2, 23): 1,
        ("game_schedule", False, False, 0, 10): 1,
        ("player_universe", True, False, 0, 8): 1,
    }
    assert (
        "game_schedule is missing" in caplog.text
        and "player_universe is damaged" in caplog.text
    )
    catalog.create_views()
    assert spark.table("player_universe").schema == SCHEMAS["player_universe"]
    assert spark.table("player_universe").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        catalog.read("game_schedule")


def test_scan_days_reports_missing_and_partially_corrupt_partitions(spark, tmp_path):
    for day in (1, 3, 5):
        df = spark.createDataFrame(
            [(day, "note")], "line_id bigint, scorer_note string"
        )
        partition_df = df.drop("scorer_note") if day == 3 else df
        partition_df.coalesce(1).write.parquet(
            f"{tmp_path}/partition_key=2024-04-0{day}"
        )
    for day in (3, 4, 6):
        partition_dir = tmp_path / f"partition_key=2024-04-0{day}"
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / "bad.parquet").write_text(CORRUPT_CONTENT)

    scan = scan_days(
        spark, str(tmp_path), SCHEMAS["box_score"], date(2024, 4, 1), date(2024, 4, 4)
    )
    assert collect_row_multiset(scan.rows, "line_id", "scorer_note") == {
        (1, "note"): 1,
        (3, None): 1,
    }
    assert scan.absent_days == [date(2024, 4, 2)]
    assert scan.unreadable_days == [date(2024, 4, 3), date(2024, 4, 4)]


def test_keyed_table_applies_changes_in_order(spark, lake_dir, pairs, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGE_SETS_PER_SNAPSHOT", 3)
    table = Lake(spark, lake_dir).seeded(
        "t", ["key"], pairs((1, "a"), (2, "b"), (None, "n"))
    )
    initial_df = table.read()
    table.upsert(pairs((1, "a2"), (3, "c"), (None, "n2")))
    table.upsert(pairs((1, "a3"), (2, "gone"), (3, "gone")), removed="value = 'gone'")
    assert collect_row_multiset(table.read()) == {(1, "a3"): 1, (None, "n2"): 1}
    assert table.superseded_folders() == []

    table.upsert(pairs((2, "back")))
    assert collect_row_multiset(table.read()) == {
        (1, "a3"): 1,
        (2, "back"): 1,
        (None, "n2"): 1,
    }
    assert len(table.superseded_folders()) == 4
    assert collect_row_multiset(initial_df) == {
        (1, "a"): 1,
        (2, "b"): 1,
        (None, "n"): 1,
    }


def test_reads_ignore_uncommitted_upsert(spark, lake_dir, pairs):
    table = Lake(spark, lake_dir).seeded("t", ["key"], pairs((1, "a")))
    table.upsert(pairs((1, "half"), (2, "half")))
    next(Path(lake_dir).glob("t/*-changes/_SUCCESS")).unlink()
    assert collect_row_multiset(table.read()) == {(1, "a"): 1}
    table.upsert(pairs((3, "c")))
    assert collect_row_multiset(table.read()) == {(1, "a"): 1, (3, "c"): 1}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuned_restores_config_and_preserves_user_settings(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_set_key = "spark.sql.shuffle.partitions"
    with tuned(spark, {unset_key: "7", user_set_key: "99"}):
        with tuned(spark, {unset_key: "7"}):
            pass
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("7", "4")
    assert spark.conf.get(unset_key, None) is None


def test_each_fetched_file_is_ingested_exactly_once(spark, tmp_path):
    fetch_dir = (
        tmp_path / "inbox/request_date=2024-03-09/fetched_at=2024-03-10T02%3A30%3A00"
    )
    fetch_dir.mkdir(parents=True)
    bodies = ['[\n{"gamePk": 1}]', "[]"]
    for page, body in enumerate(bodies):
        (fetch_dir / f"page-{page}.json").write_text(body)
        land_payloads(spark, str(tmp_path / "inbox"), str(tmp_path), "schedule_replies")

    replies_df = read_source(spark, str(tmp_path), "schedule_replies")
    assert len(collect_row_multiset(replies_df, "reply_id")) == 2
    assert collect_row_multiset(replies_df.drop("reply_id")) == {
        (date(2024, 3, 9), datetime(2024, 3, 10, 2, 30), body): 1 for body in bodies
    }
