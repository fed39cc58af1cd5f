"""Test audit jobs on small, deliberately dirty synthetic tables against hand-computed results."""

from datetime import date, datetime

import pytest

from rosterlake import jobs
from tests.support import (
    make_entry,
    make_line,
    collect_sorted_rows,
    make_reply,
    make_transaction,
    write_sources,
)

DAY = {number: date(2020, 1, number) for number in range(1, 8)}

# Exactly 48 hours after the first schedule entry was loaded, and one microsecond later.
TWO_DAYS_LATER = datetime(2020, 1, 4, 6)
JUST_AFTER_DEADLINE = datetime(2020, 1, 4, 6, 0, 0, 1)

CASES = {
    jobs.partition_gap_report: (
        "dataset gap_start day_count",
        [
            ("box_score", DAY[1], 2),
            ("box_score", DAY[4], 3),
            ("game_schedule", DAY[1], 1),
            ("game_schedule", DAY[3], 2),
        ],
    ),
    jobs.box_score_coverage: (
        "game_pk coverage line_count load_count days_late",
        [
            (1, "loaded", 2, 2, -2),
            (2, "missing", 0, 0, None),
            (3, "unscheduled", 1, 1, None),
        ],
    ),
    jobs.schedule_revisions: (
        "field_name old_value new_value",
        [("status", None, "Final")],
    ),
    jobs.stat_corrections: (
        "stat_name old_value new_value points_change",
        [("batting_hits", 2, None, -11.2)],
    ),
    jobs.stream_box_schedule_match: (
        "game_pk load_time entry_id",
        [
            (1, TWO_DAYS_LATER, 1),
            (1, JUST_AFTER_DEADLINE, None),
            (3, datetime(2020, 1, 3, 23), None),
        ],
    ),
    jobs.schedule_text_export: (
        "file_key load_time",
        [(f"2020010{day}", f"2020-01-0{day}T06:00:00") for day in (2, 2, 5, 6)],
    ),
    jobs.column_name_audit: (
        "raw_name api_name csv_name object_count clashes",
        [("2B", "_b", "_2b", 2, True), ("3B", "_b", "_3b", 1, True)],
    ),
    jobs.team_name_conflicts: (
        "team_id team_name names_of_team teams_of_name giving_rows",
        [(1, "Owls", 1, 2, 1), (2, "Bats", 2, 1, 0), (2, "Owls", 2, 2, 1)],
    ),
    jobs.franchise_groups: (
        "team_id group_id name_count",
        [(1, 1, 2), (2, 1, 2), (3, 3, 0)],
    ),
    jobs.transaction_sequence_audit: (
        "transaction_id problem",
        [
            (2, "add_while_held"),
            (3, "move_to_self"),
            (4, "wrong_team"),
            (7, "not_held"),
        ],
    ),
    jobs.trade_chain_depth: (
        "trade_id chain_depth root_trade_id",
        [("a", 1, "a"), ("b", 2, "a")],
    ),
    jobs.stream_hourly_transactions: (
        "kind transactions total_salary",
        [
            ("add", 2, 2),
            ("cut", 2, 2),
            ("increase", 1, 1),
            ("move", 1, 1),
            ("move", 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    first_line = make_line(
        1, day=DAY[3], load_time=TWO_DAYS_LATER, batting_at_bats="3", batting_hits="2"
    )
    return write_sources(
        tmp_path_factory.mktemp("untidy"),
        game_schedule=[
            *[make_entry(1, 1, DAY[2])] * 2,
            make_entry(
                2, 1, DAY[5], game_date="2020-01-02 17:00:00+00:00", status="Final"
            ),
            make_entry(3, 2, DAY[6]),
        ],
        box_score=[
            *[first_line] * 2,
            make_line(
                2,
                day=DAY[3],
                load_time=JUST_AFTER_DEADLINE,
                batting_at_bats="3.0",
                batting_hits="nan",
            ),
            make_line(3, 3, day=DAY[3]),
        ],
        box_replies=[make_reply(1, {"2B": 1, "3B": 0}, {"2B": None}, game_pk=1)],
        league_transactions=[
            *[make_transaction(1, DAY[1], team_id=1, team_name="Owls")] * 2,
            make_transaction(2, DAY[1], "add (C)", team_id=2, team_name="Owls"),
            make_transaction(
                3, DAY[2], "move", team_id=2, team_name="Bats", trade_id="a"
            ),
            make_transaction(4, DAY[3], "increase", team_id=3),
            make_transaction(
                5, DAY[4], "move", team_id=1, from_team="Owls", trade_id="b"
            ),
            make_transaction(6, DAY[5], "cut", team_id=1),
            make_transaction(7, DAY[5], "cut", team_id=1),
        ],
    )


@pytest.mark.parametrize("job", CASES)
def test_audit_returns_expected_rows(spark, untidy, job):
    columns, expected = CASES[job]
    assert collect_sorted_rows(job(spark, untidy), *columns.split()) == expected
