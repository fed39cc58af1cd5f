"""Keep, trade or cut recommendations for each team's players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import latest_per_key, top_n_per_key
from rosterlake.plans.common.directory import position_codes
from rosterlake.plans.common.lines import scored_lines, season_lines, with_season
from rosterlake.plans.common.log import final_states
from rosterlake.plans.learning.forecast import (
    EARLIER_SEASON_WEIGHT,
    predict_next_season_ppg,
)
from rosterlake.plans.teams.lineups import POSITION_SLOTS
from rosterlake.sources.catalog import read_sources
from rosterlake.sources.scratch import materialize_with_metrics

# Number of regulars a team needs at each position.
REGULAR_SLOTS = {**POSITION_SLOTS, "UTIL": 1, "SP": 5, "RP": 3}

# A season counts as started once its line count reaches this fraction of the largest season's.
SEASON_START_THRESHOLD = 0.05

# Keep a regular whose fair salary is at least this fraction of their cost, since dropping them
# leaves a slot unfilled.
MIN_FAIR_SALARY_RATIO = 0.5

# (condition, action, reason) rules in priority order; the first match applies.
_RULES = (
    ("fair_salary >= cost AND regular_at IS NOT NULL", "keep", "regular_worth_salary"),
    (
        f"fair_salary >= {MIN_FAIR_SALARY_RATIO} * cost AND regular_at IS NOT NULL",
        "keep",
        "fills_need",
    ),
    ("fair_salary >= cost AND projected_points > 0", "trade", "good_value_but_surplus"),
    (
        "market_salary >= cost AND projected_points IS NULL",
        "keep",
        "prospect_below_market",
    ),
    ("market_salary >= cost", "trade", "others_pay_more"),
    ("true", "cut", "overpaid"),
)


def get_current_season(lines: DataFrame) -> int:
    """Return the latest started season, ignoring seasons with only a few misdated lines."""
    line_counts = dict(lines.groupBy("season").count().collect())
    started_seasons = (
        year
        for year, count in line_counts.items()
        if count >= SEASON_START_THRESHOLD * max(line_counts.values())
    )
    return max(started_seasons, default=0)


def project_next_season_points(lines: DataFrame, season: int) -> DataFrame:
    """Project each player's ``season + 1`` points: predicted points per game times expected games.

    A player who missed ``season`` is treated as having played zero games in it.
    """
    weight = f"{EARLIER_SEASON_WEIGHT}d"
    expected_games = f"""CASE {season} - season
        WHEN 0 THEN coalesce((games + {weight} * earlier_games) / (1 + {weight}), games)
        WHEN 1 THEN {weight} * games / (1 + {weight})
        ELSE 0
    END"""
    predictions = predict_next_season_ppg(
        lines.filter(f"season <= {season}"), season + 1
    )
    return latest_per_key(predictions, ["player_id"], ["season"]).selectExpr(
        "player_id", f"predicted_ppg * {expected_games} AS projected_points"
    )


def recommend_roster_moves(
    projections: DataFrame,
    log: DataFrame,
    player_universe: DataFrame,
    player_search: DataFrame,
) -> DataFrame:
    """Return one row per rostered player with an ``action``, a ``reason`` and supporting metrics.

    ``fair_salary`` values the projected points at the league's median salary per point,
    ``market_salary`` is the site's average salary in other leagues, and ``regular_at`` is a
    position at which the player ranks among the team's regulars.
    """
    player_id_mapping = player_universe.groupBy("fantasy_id").agg(
        expr("min(pro_id) AS player_id")
    )
    market_salaries = player_search.groupBy(expr("playerid AS fantasy_id")).agg(
        expr("max(nanvl(averagesalary, NULL)) AS market_salary")
    )
    rosters = (
        final_states(log)
        .filter("team_id IS NOT NULL")
        .select("team_id", "fantasy_id", "player_name", "salary")
        .join(player_id_mapping, "fantasy_id", "left")
        .join(market_salaries, "fantasy_id", "left")
    )
    dollars_per_point = (
        "if(projected_points > 0 AND salary > 0, salary / projected_points, NULL)"
    )
    roster_projections, league_metrics = materialize_with_metrics(
        lookup(rosters, projections, ["player_id"]),
        rate=expr(f"coalesce(percentile_approx({dollars_per_point}, 0.5), 0)"),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{action}' AS action, '{reason}' AS reason)"
        for condition, action, reason in _RULES
    )
    return (
        roster_projections.join(
            _select_regulars(roster_projections, player_universe), "fantasy_id", "left"
        )
        .withColumn(
            "fair_salary",
            expr("greatest(projected_points, 0)") * league_metrics["rate"],
        )
        .withColumn("cost", expr("coalesce(salary, market_salary, 1)"))
        .withColumn("advice", expr(f"CASE {when_clauses} END"))
        .selectExpr(
            "team_id",
            "fantasy_id",
            "player_name",
            "advice.*",
            "salary",
            "projected_points",
            "fair_salary",
            "market_salary",
            "regular_at",
        )
    )


def roster_move_recommendations(
    spark: SparkSession,
    data_dir: str,
    season: int | None = None,
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Recommend players to keep, trade or cut based on projections, salaries and roster needs.

    Projections use games through ``season``, which defaults to the latest started season.
    """
    table_names = "box_score", "league_transactions", "player_universe", "player_search"
    box_score, *league_tables = read_sources(
        spark, data_dir, *table_names, lake_dir=lake_dir
    )
    season = season or get_current_season(with_season(scored_lines(box_score)))
    return recommend_roster_moves(
        project_next_season_points(season_lines(box_score), season), *league_tables
    )


def _select_regulars(
    roster_projections: DataFrame, player_universe: DataFrame
) -> DataFrame:
    """Return each regular with the position where they rank highest on the team's depth chart."""
    candidates = roster_projections.filter("projected_points > 0")
    eligible = candidates.join(
        position_codes(player_universe, "fantasy_id"), "fantasy_id"
    )
    order_by = [desc("projected_points"), "fantasy_id"]
    depth_chart = top_n_per_key(
        eligible, ["team_id", "position_code"], order_by, max(REGULAR_SLOTS.values())
    )
    slot_map_args = ", ".join(
        f"'{code}', {count}" for code, count in REGULAR_SLOTS.items()
    )
    return (
        depth_chart.filter(f"place <= map({slot_map_args})[position_code]")
        .groupBy("fantasy_id")
        .agg(expr("min_by(position_code, struct(place, position_code)) AS regular_at"))
    )
