"""Test optimal lineups and rotations against brute force, and roster recommendations on a small league."""

import random
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations

import pytest

from rosterlake.jobs import (
    best_weekly_lineup,
    best_weekly_rotation,
    roster_move_recommendations,
)
from tests.support import (
    make_line,
    collect_row_multiset,
    run_named_query,
    make_transaction,
    write_sources,
)

SLOTS = ("C", "1B", "2B", "3B", "SS", "OF", "OF", "OF", "any")


def brute_force_best_lineup(players):
    @cache
    def get_max_points(index, open_slots):
        if index == len(players):
            return 0
        points, positions = players[index]
        candidates = [
            points
            + get_max_points(
                index + 1, open_slots[:slot_index] + open_slots[slot_index + 1 :]
            )
            for slot_index, slot in enumerate(open_slots)
            if slot == "any" or slot in positions
        ]
        return max([get_max_points(index + 1, open_slots), *candidates])

    return get_max_points(0, SLOTS)


@pytest.fixture
def crowded_data(tmp_path):
    """Rosters with more batters than slots, most of whom can play several positions."""
    rng = random.Random(5)
    player_ids = range(75)
    return write_sources(
        tmp_path,
        player_universe=[
            {
                "fantasy_id": n,
                "pro_id": n,
                "positions": "/".join(rng.sample(SLOTS[:-1], n % 3)),
            }
            for n in player_ids
        ],
        league_transactions=[
            make_transaction(n, "2024-01-01", player_id=n, team_id=min(n // 11, 3))
            for n in player_ids
        ],
        box_score=[
            make_line(
                100 * week + n,
                week,
                n,
                date(2024, 4, 7) + timedelta(weeks=week),
                batting_at_bats=str(rng.randrange(9)),
                batting_hits=str(rng.randrange(5)),
            )
            for week in range(6)
            for n in player_ids
        ],
    )


@pytest.mark.parametrize("data", ["crowded_data", "awkward_data"])
def test_best_lineup_matches_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    positions = defaultdict(set)
    weekly_points = defaultdict(lambda: defaultdict(int))
    for row in run_named_query(data_dir, "position_codes"):
        positions[row["pro_id"]].add(row["position_code"])
    for row in run_named_query(data_dir, "lines_with_holder"):
        if row["team_id"] is not None and row["batting_at_bats"] is not None:
            week_start = row["game_time"].date() - timedelta(
                days=row["game_time"].weekday()
            )
            weekly_points[row["team_id"], week_start][row["player_id"]] += row[
                "batting_points"
            ]

    expected = {}
    for team_week, player_points in weekly_points.items():
        best = brute_force_best_lineup(
            [(points, positions[player]) for player, points in player_points.items()]
        )
        expected[
            (*team_week, len(player_points), sum(player_points.values()), best)
        ] = 1
    assert collect_row_multiset(best_weekly_lineup(spark, data_dir)) == expected != {}


def test_best_rotation_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    positions = {n: rng.choice(["SP", "RP", "sp / RP", "C"]) for n in range(40)}
    weekly_stats = {
        (week, n): (rng.choice([0, 3, 10, 19, 19, 27, 55]), rng.randrange(-12, 9))
        for week in range(4)
        for n in positions
    }
    data_dir = write_sources(
        tmp_path,
        player_universe=[
            {"fantasy_id": n, "pro_id": n, "positions": positions[n]} for n in positions
        ],
        league_transactions=[
            make_transaction(n, "2024-01-01", player_id=n, team_id=n // 13)
            for n in positions
        ],
        box_score=[
            make_line(
                100 * week + n,
                week,
                n,
                date(2024, 4, 7) + timedelta(weeks=week),
                pitching_innings_pitched="%d.%d" % divmod(outs, 3),
                pitching_strike_outs=str(strike_outs),
            )
            for (week, n), (outs, strike_outs) in weekly_stats.items()
        ],
    )

    def score_rotation(week, player_ids):
        stats = [weekly_stats[week, n] for n in player_ids]
        points = sum(
            5 * (outs // 3) + outs % 3 / 2 + 2 * strike_outs
            for outs, strike_outs in stats
        )
        return points, -sum(outs for outs, _ in stats)

    def list_combinations(team_id, position):
        eligible_ids = [
            n
            for n in positions
            if n // 13 == team_id and position in positions[n].upper()
        ]
        return [
            list(subset)
            for size in range(3)
            for subset in combinations(eligible_ids, size)
        ]

    rows = best_weekly_rotation(spark, data_dir).collect()
    assert len(rows) == 16
    for row in rows:
        week = (row.week_start - date(2024, 4, 1)).days // 7
        starters, relievers = list_combinations(row.team_id, "SP"), list_combinations(
            row.team_id, "RP"
        )
        scores = [
            score_rotation(week, a + b)
            for a in starters
            for b in relievers
            if not {*a} & {*b}
        ]
        best = max(score for score in scores if score[1] >= -54)
        assert (row.best_points, -row.best_outs) == best
        assert score_rotation(week, {*row.starter_ids, *row.reliever_ids}) == best
        assert row.starter_ids in starters and row.reliever_ids in relievers


@pytest.mark.parametrize(
    "strays", [[], [make_line(99, 9, 0, date(2042, 4, 1), batting_hits="1")]]
)
def test_recommendations_reflect_points_salary_and_positional_need(
    spark, tmp_path, strays
):
    # Position, hits, salary, salary in other leagues, and expected recommendation.
    players = [
        ("C", 20, 20, None, ("keep", "regular_worth_salary")),
        ("1B", 20, 20, None, ("keep", "regular_worth_salary")),
        ("2B", 20, 10, None, ("keep", "regular_worth_salary")),
        ("SS", 10, 15, None, ("keep", "fills_need")),
        ("C", 15, 5, None, ("trade", "good_value_but_surplus")),
        ("C", 5, 20, 25.0, ("trade", "others_pay_more")),
        ("3B", 5, 30, 6.0, ("cut", "overpaid")),
        ("SP", None, 1, 3.0, ("keep", "prospect_below_market")),
    ]
    indexed_players = list(enumerate(players))
    data_dir = write_sources(
        tmp_path,
        player_universe=[
            {"fantasy_id": n, "pro_id": n, "positions": p[0]}
            for n, p in indexed_players
        ],
        box_score=[
            *[
                make_line(n, 1, n, batting_hits=str(p[1]))
                for n, p in indexed_players
                if p[1]
            ],
            *[make_line(n, 1, n) for n in range(60, 90)],
            *strays,
        ],
        league_transactions=[
            *[
                make_transaction(n, "2024-01-01", player_id=n, salary=p[2])
                for n, p in indexed_players
            ],
            make_transaction(50, "2024-01-01", "cut", player_id=50),
        ],
        player_search=[
            {"playerid": n, "averagesalary": p[3]} for n, p in indexed_players
        ],
    )
    result_df = roster_move_recommendations(spark, data_dir)
    assert collect_row_multiset(result_df, "fantasy_id", "action", "reason") == {
        (n, *p[4]): 1 for n, p in indexed_players
    }


def test_each_rostered_player_gets_one_recommendation(spark, awkward_data):
    roster_states = run_named_query(awkward_data, "stream_current_roster")
    rostered_players = [row for row in roster_states if row["team_id"] >= 0]
    result_df = roster_move_recommendations(spark, awkward_data).dropna(subset="action")
    assert collect_row_multiset(result_df, "team_id", "fantasy_id") == {
        (row["team_id"], row["fantasy_id"]): 1 for row in rostered_players
    }
