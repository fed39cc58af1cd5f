"""Tests for the command-line interface."""

from datetime import date

import pytest

from rosterlake.cli import main
from rosterlake.jobs import JOBS
from tests.support import make_entry, make_line, collect_row_multiset, write_sources


def test_list_prints_all_job_names(capsys):
    main(["list"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_run_forwards_date_range_and_writes_output(spark, tmp_path, lake_dir):
    lines = [make_line(day, day=date(2024, 4, day)) for day in (1, 2)]
    options = [
        f"--data-dir={write_sources(tmp_path, box_score=lines)}",
        f"--lake-dir={lake_dir}",
    ]
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "daily_load_metrics",
            *options,
            "--first-day=2024-04-02",
            f"--output={output}",
        ]
    )
    assert collect_row_multiset(spark.read.parquet(output), "partition_key") == {
        (date(2024, 4, 2),): 1
    }


def test_run_forwards_job_parameter(spark, tmp_path, capsys):
    entries = [make_entry(1, day=date(2024, 4, 1)), make_entry(2, day=date(2024, 9, 1))]
    data_dir = write_sources(tmp_path, game_schedule=entries)
    main(
        [
            "run",
            "recent_schedule_window",
            f"--data-dir={data_dir}",
            "--run-date=2024-05-01",
        ]
    )
    stdout = capsys.readouterr().out
    assert "20240401" in stdout and "20240901" not in stdout


def test_job_that_writes_tables_requires_lake_dir():
    with pytest.raises(SystemExit):
        main(["run", "team_map", "--data-dir=anywhere"])
