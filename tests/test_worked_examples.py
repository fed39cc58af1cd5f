"""Test report jobs on one small league against hand-computed results.

Team 1 buys a batter and team 2 a pitcher. They trade them on 1 May at 17:00, exactly when
a game starts. The batter later gets a salary increase and is cut.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from rosterlake import jobs
from rosterlake.plans.learning.fitting import (
    fit_linear,
    fit_logistic,
    fit_robust_linear,
)
from tests.support import (
    make_entry,
    make_line,
    collect_sorted_rows,
    collect_row_multiset,
    make_transaction,
    write_sources,
)

BATTER, PITCHER = 10, 20
TRADE_TIME = datetime(2024, 5, 1, 17)


def make_batting_line(game_pk, day, at_bats, hits, **overrides):
    stats = {"batting_at_bats": str(at_bats), "batting_hits": str(hits), **overrides}
    return make_line(game_pk, game_pk, BATTER, day, **stats)


def noon(month, day):
    return datetime(2024, month, day, 12)


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    trade = {"transaction_date": "2024-05-01T17:00:00.0Z", "trade_id": "t"}
    pitching_stats = {"pitching_innings_pitched": "6.1", "pitching_strike_outs": "19"}
    return write_sources(
        tmp_path_factory.mktemp("league"),
        player_universe=[
            {
                "fantasy_id": 1,
                "pro_id": BATTER,
                "positions": "SS",
                "birthday": "2000-05-01",
            },
            {"fantasy_id": 2, "pro_id": PITCHER, "positions": "SP"},
            {"fantasy_id": 9, "pro_id": BATTER, "positions": "ss/ sp/"},
        ],
        league_transactions=[
            *[make_transaction(1, "2024-03-01", player_id=1, team_id=1, salary=10)] * 2,
            make_transaction(2, "2024-03-01", player_id=2, team_id=2, salary=20),
            make_transaction(
                3, None, "move", player_id=1, team_id=2, salary=10, **trade
            ),
            make_transaction(
                4, None, "move", player_id=2, team_id=1, salary=20, **trade
            ),
            make_transaction(
                5, "2024-06-01", "increase", player_id=1, team_id=2, salary=14
            ),
            make_transaction(6, "2024-07-01", "cut", player_id=1, team_id=2, salary=14),
            make_transaction(7, "not a day", player_id=1, team_id=3),
        ],
        scoring_schemes=[
            {"scheme": "hits", "stat": "batting_hits", "weight": Decimal("1.5")}
        ],
        game_schedule=[make_entry(1, 3, game_type="R")],
        box_score=[
            make_batting_line(1, date(2024, 2, 1), 1, 1),
            make_batting_line(2, date(2024, 4, 1), 4, 2),
            make_batting_line(3, date(2024, 5, 1), 3, 1, batting_home_runs="1"),
            make_batting_line(4, date(2024, 7, 29), 2, 1, batting_base_on_balls="2"),
            make_batting_line(5, date(2024, 7, 30), 5, 1, batting_doubles="junk"),
            make_line(6, 3, PITCHER, date(2024, 5, 1), pitching_innings_pitched="9.0"),
            make_line(7, 3, PITCHER, date(2024, 5, 1), **pitching_stats),
        ],
    )


def test_game_at_trade_time_is_attributed_to_new_team(spark, league):
    columns = "player_id", "game_pk", "game_type", "team_id", "salary", "total_points"
    assert collect_sorted_rows(jobs.rostered_game_log(spark, league), *columns) == [
        (BATTER, 1, None, -999, None, 4.6),
        (BATTER, 2, None, 1, 10, 7.2),
        (BATTER, 3, "R", 2, 10, 12.0),
        (BATTER, 4, None, -999, 0, 9.6),
        (BATTER, 5, None, -999, 0, 0.6),
        (PITCHER, 3, "R", 1, 20, 68.5),
    ]


def test_roster_intervals_are_contiguous(spark, league):
    intervals_df = jobs.roster_intervals(spark, league).filter("fantasy_id = 1")
    assert collect_sorted_rows(
        intervals_df, "effective_date", "expiration_date", "team_id", "salary"
    ) == [
        (datetime(1901, 1, 1), noon(3, 1), None, None),
        (noon(3, 1), TRADE_TIME, 1, 10),
        (TRADE_TIME, noon(6, 1), 2, 10),
        (noon(6, 1), noon(7, 1), 2, 14),
        (noon(7, 1), None, None, 0),
    ]


def test_standings_count_only_rostered_games(spark, league):
    columns = (
        "standing",
        "team_id",
        "games",
        "batting_points",
        "pitching_points",
        "points_behind",
    )
    assert collect_sorted_rows(jobs.team_standings(spark, league), *columns) == [
        (1, 1, 2, 7.2, 68.5, 0),
        (2, 2, 1, 12.0, 0, 63.7),
    ]


def test_trade_outcome_window_excludes_game_exactly_ninety_days_later(spark, league):
    columns = "team_id", "salary_received", "games", "points_after", "net_points"
    assert collect_sorted_rows(jobs.trade_outcomes(spark, league), *columns) == [
        (1, 20, 1, 68.5, 46.9),
        (2, 10, 2, 21.6, -46.9),
    ]


def test_salary_increase_does_not_end_ownership_stint(spark, league):
    columns = (
        "fantasy_id",
        "stint_start",
        "team_id",
        "ended_by",
        "last_salary",
        "transactions",
    )
    assert collect_sorted_rows(jobs.ownership_stints(spark, league), *columns) == [
        (1, noon(3, 1), 1, "move", 10, 1),
        (1, TRADE_TIME, 2, "cut", 14, 2),
        (2, noon(3, 1), 2, "move", 20, 1),
        (2, TRADE_TIME, 1, None, 20, 1),
    ]


def test_rolling_window_excludes_game_exactly_thirty_days_earlier(spark, league):
    rolling_df = jobs.rolling_points(spark, league).filter(f"player_id = {BATTER}")
    assert collect_sorted_rows(
        rolling_df, "game_pk", "games_30d", "points_30d", "season_points"
    ) == [
        (1, 1, 4.6, 4.6),
        (2, 1, 7.2, 11.8),
        (3, 1, 12.0, 23.8),
        (4, 1, 9.6, 33.4),
        (5, 2, 10.2, 34.0),
    ]


def test_season_stats(spark, league):
    columns = (
        "games",
        "at_bats",
        "batting_average",
        "on_base",
        "slugging",
        "batting_points",
    )
    (batter,) = collect_sorted_rows(jobs.batter_season_stats(spark, league), *columns)
    assert batter == pytest.approx((5, 15, 6 / 15, 8 / 17, 9 / 15, 34))
    columns = (
        "games",
        "outs",
        "strike_outs_per_nine",
        "pitching_points",
        "points_in_thirds",
    )
    (pitcher,) = collect_sorted_rows(jobs.pitcher_season_stats(spark, league), *columns)
    assert pitcher == (1, 19, 27, 68.5, 69.6667)


def test_detects_five_game_hitting_streak(spark, league):
    streaks_df = jobs.hitting_streaks(spark, league)
    assert collect_row_multiset(
        streaks_df, "first_game_pk", "games", "hits", "is_active"
    ) == {(1, 5, 6, True): 1}


def test_points_per_dollar(spark, league):
    rows = collect_sorted_rows(
        jobs.salary_value(spark, league), "team_id", "player_id", "points_per_dollar"
    )
    assert [row[2] for row in rows] == pytest.approx([7.2 / 10, 68.5 / 20, 12 / 10])


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (
            jobs.player_list,
            "fantasy_id positions",
            [(1, ["SS"]), (2, ["SP"]), (9, ["ss", " sp", ""])],
        ),
        (
            jobs.recent_form,
            "games recent_points trend",
            [(1, 68.5, "even"), (5, 34, "even")],
        ),
        (
            jobs.position_leaders,
            "position_code position_rank player_id",
            [("SP", 1, PITCHER), ("SP", 2, BATTER), ("SS", 1, BATTER)],
        ),
        (jobs.rescore_schemes, "scheme_rank scheme_points", [(1, 9), (2, 0)]),
        (jobs.age_curve, "age games total_points", [(23, 2, 11.8), (24, 3, 22.2)]),
        (
            jobs.free_agent_leaders,
            "month games total_points",
            [(date(2024, 2, 1), 1, 4.6), (date(2024, 7, 1), 2, 10.2)],
        ),
        (
            jobs.auction_prices,
            "position_code adds median_salary",
            [("SP", 1, 20), ("SS", 1, 10)],
        ),
        (jobs.player_identity_groups, "fantasy_id person_id", [(1, 1), (2, 2), (9, 1)]),
    ],
)
def test_report_returns_expected_rows(spark, league, job, columns, expected):
    assert collect_sorted_rows(job(spark, league), *columns.split()) == expected


def test_months_with_transactions_get_start_of_month_snapshot(spark, league):
    snapshots_df = jobs.monthly_roster_snapshots(spark, league).filter("fantasy_id = 1")
    states = collect_sorted_rows(snapshots_df, "snapshot_day", "team_id", "salary")
    assert [(day.month, *state) for day, *state in states] == [
        (5, 1, 10),
        (6, 2, 10),
        (7, 2, 14),
    ]


@pytest.mark.parametrize("count", [1, 29, 30])
def test_auction_price_model_fits_any_nonempty_training_set(spark, tmp_path, count):
    prior_adds = [
        make_transaction(n, "2023-05-01", player_id=n, salary=20 + n % 3)
        for n in range(count)
    ]
    transactions = [*prior_adds, make_transaction(99, "2024-05-01", player_id=99)]
    data_dir = write_sources(tmp_path, league_transactions=transactions)
    (row,) = jobs.auction_price_model(spark, data_dir).collect()
    assert row.predicted_salary == pytest.approx(21, abs=1.01)


def test_fallback_is_used_only_for_empty_training_set(spark):
    examples_df = spark.createDataFrame(
        [(0.0, False), (1.0, True)], "x double, y boolean"
    )

    def fit_and_predict(fit, train_df):
        return [
            row[0]
            for row in examples_df.select(
                fit(train_df, {"x": "x"}, "y", lit(-1))
            ).collect()
        ]

    low, high = fit_and_predict(fit_logistic, examples_df)
    assert 0 < low < 0.5 < high < 1
    assert fit_and_predict(fit_logistic, examples_df.filter("y")) == [1, 1]
    assert fit_and_predict(fit_logistic, examples_df.limit(0)) == [-1, -1]
    assert fit_and_predict(fit_linear, examples_df.limit(0)) == [-1, -1]


def test_robust_linear_fit_is_insensitive_to_outliers(spark):
    rows = [(n % 10, 1 + n % 10 / 2 + n % 3 / 10) for n in range(300)] + [
        (10**8, 3.0),
        (4, -1e9),
    ]
    train_df = spark.createDataFrame(rows, "x long, y double")
    prediction = fit_robust_linear(train_df, {"x": "x"}, "y", col("x"))
    assert train_df.filter("x = 8").select(prediction).first()[0] == pytest.approx(
        5.1, abs=0.3
    )
