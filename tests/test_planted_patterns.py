"""Tests that models recover known patterns from a small synthetic league with dirty records."""

import random
from datetime import date, timedelta

import pytest

from rosterlake import jobs
from rosterlake.plans.learning.batters import STYLE_STATS
from tests.support import make_line, make_transaction, write_sources

PLAYERS = range(48)


def style(player_id):
    return player_id % 4


def price(player_id):
    return 2 if player_id % 2 else 30


def games(rng):
    """Generate box score lines where each player has the same dominant style stat every season."""
    rows = []
    for player_id in PLAYERS:
        for season in (2022, 2023, 2024):
            for game_index in range(20):
                day = date(season, 5, 1 + game_index)
                stats = {
                    "batting_at_bats": "4",
                    STYLE_STATS[style(player_id)]: rng.choice("234"),
                }
                rows.append(
                    make_line(len(rows), day.toordinal(), player_id, day, **stats)
                )
    dirty_rows = [
        *rows[:30],
        {**rows[0], "line_id": -1, "batting_home_runs": "999"},
        make_line(-2, player_id=None, batting_at_bats="4"),
        make_line(-3, game_date="TBD", batting_at_bats="4", batting_hits="999"),
    ]
    outlier_rows = [
        make_line(-9 - n, n, 99, date(2022 + n % 2, 5, 1), pitching_saves="9999")
        for n in range(20)
    ]
    return rows + dirty_rows + outlier_rows


def make_adds_and_cuts():
    """Generate transactions with fixed salaries, cutting low-salary players after ten days."""
    rows = []
    for player_id in PLAYERS:
        for quarter in range(10):
            day = date(2022, 1, 15) + timedelta(days=91 * quarter)
            rows.append(
                make_transaction(
                    len(rows), day, "add", player_id, player_id % 3, price(player_id)
                )
            )
            tenure = timedelta(days=10 if price(player_id) == 2 else 80)
            rows.append(
                make_transaction(
                    len(rows), day + tenure, "cut", player_id, player_id % 3
                )
            )
    dirty_rows = [
        *rows[-30:],
        make_transaction(-1, "2024-02-30"),
        make_transaction(-2, "2024-02-01", player_id=None),
        make_transaction(-3, "2024-02-01", player_id=500, team_id=None, salary=None),
        make_transaction(-4, "2024-02-01", player_id=501, salary=-5),
    ]
    return rows + dirty_rows


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("planted"),
        box_score=games(random.Random(1)),
        league_transactions=make_adds_and_cuts(),
        player_universe=[{"fantasy_id": n, "pro_id": n} for n in (*PLAYERS, 0, None)],
    )


def test_forecast_is_robust_to_outlier_seasons(spark, league):
    forecasts = {
        row.player_id: row for row in jobs.points_forecast(spark, league).collect()
    }
    assert forecasts.pop(99).actual_ppg is None
    assert sorted(forecasts) == list(PLAYERS)
    assert sum(
        abs(row.predicted_ppg - row.actual_ppg) for row in forecasts.values()
    ) < 1.5 * len(forecasts)


def test_predicted_salaries_match_player_salary_history(spark, league):
    rows = jobs.auction_price_model(spark, league).collect()
    assert sorted(row.fantasy_id for row in rows) == sorted([*PLAYERS, *PLAYERS, 501])
    for row in rows:
        assert row.predicted_salary >= 0
        if row.fantasy_id in PLAYERS:
            assert row.predicted_salary == pytest.approx(
                price(row.fantasy_id), rel=0.25
            )


def test_low_salary_players_have_high_cut_probability(spark, league):
    rows = jobs.cut_risk_model(spark, league).collect()
    assert sorted(row.fantasy_id for row in rows) == sorted(
        [*PLAYERS, *PLAYERS, 500, 501]
    )
    for row in rows:
        assert 0 <= row.cut_probability <= 1
        if row.fantasy_id in PLAYERS:
            assert (
                row.was_cut
                == (row.cut_probability > 0.5)
                == (price(row.fantasy_id) == 2)
            )


def test_archetypes_match_synthetic_batting_styles(spark, league):
    rows = jobs.batter_archetypes(spark, league).collect()
    assert [row.games for row in rows] == [20] * 3 * len(PLAYERS)
    assert len({(style(row.player_id), row.archetype) for row in rows}) == 4
    assert {row.archetype for row in rows} == {0, 1, 2, 3}


def test_similar_batters_have_same_style(spark, league):
    rows = jobs.similar_batters(spark, league).collect()
    assert len(rows) == 5 * 3 * len(PLAYERS)
    assert all(style(row.player_id) == style(row.neighbor_id) for row in rows)
