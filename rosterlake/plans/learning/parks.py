"""Batter ratings adjusted for ballpark effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from rosterlake.operators.joins import lookup
from rosterlake.operators.linear import solve_fixed_point
from rosterlake.plans.common.lines import HAS_BATTED, latest_lines
from rosterlake.plans.common.schedule import with_schedule_facts
from rosterlake.sources.catalog import read_sources
from rosterlake.sources.scratch import materialize_with_metrics

# Shrink each effect toward zero with a prior equivalent to this many average games.
PRIOR_GAMES = 20

# Maximum relative error of each rating.
CONVERGENCE_TOLERANCE = 0.005


def fit_player_and_venue_effects(
    lines: DataFrame, game_schedule: DataFrame
) -> DataFrame:
    """Fit a ridge regression of batting points with one effect per player and one per venue.

    At the optimum, each effect is the sum of its lines' residuals (points minus the global mean and
    the corresponding venue or player effect), divided by its game count plus the prior. Lines are
    pre-aggregated by player and venue, and the effects are never collected to the driver.
    """
    player_venue_totals, metrics = materialize_with_metrics(
        with_schedule_facts(lines.filter(HAS_BATTED), game_schedule, "venue_id")
        .filter("venue_id IS NOT NULL")
        .groupBy("player_id", "venue_id")
        .agg(expr("count(*) AS games"), expr("double(sum(batting_points)) AS points")),
        mean=expr("coalesce(try_divide(sum(points), sum(games)), 0)"),
    )
    mean = lit(metrics["mean"])
    player_node = "'player:' || string(player_id)"
    venue_node = "'venue:' || string(venue_id)"
    edges = player_venue_totals.selectExpr(
        f"stack(2, {player_node}, {venue_node}, {venue_node}, {player_node}) AS (node, other)",
        "games",
        "points",
    )
    nodes = edges.groupBy("node").agg(
        expr("sum(games) AS all_games"), expr("sum(points) AS all_points")
    )
    divisor = col("all_games") + PRIOR_GAMES
    residual_sum = col("all_points") - mean * col("all_games")
    effects = solve_fixed_point(
        nodes.withColumns(
            {"base": residual_sum / divisor, "gain": divisor / PRIOR_GAMES}
        ),
        lookup(edges, nodes, ["node"]).select(
            expr("other AS source"),
            expr("node AS target"),
            (-col("games") / divisor).alias("weight"),
        ),
        tolerance=greatest(
            CONVERGENCE_TOLERANCE * F.min(F.abs(mean + col("value"))), lit(1e-8)
        ),
    )
    return nodes.join(effects, "node").select(
        expr("split_part(node, ':', 1) AS entity_kind"),
        expr("bigint(split_part(node, ':', 2)) AS entity_id"),
        expr("all_games AS games"),
        (mean + col("value")).alias("rating"),
    )


def park_adjusted_ratings(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate batter and venue ratings, separating batter performance from ballpark effects."""
    box_score, game_schedule = read_sources(
        spark, data_dir, "box_score", "game_schedule", lake_dir=lake_dir
    )
    return fit_player_and_venue_effects(latest_lines(box_score), game_schedule)
