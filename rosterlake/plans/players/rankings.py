"""Player points rankings by position, by scoring scheme and among free agents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, rank

from rosterlake.functions.dates import month_start
from rosterlake.functions.scoring import STAT_COLUMNS
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.operators.ordered import with_rank
from rosterlake.plans.common.directory import player_positions
from rosterlake.plans.common.lines import point_totals, season_lines
from rosterlake.plans.common.log import lines_with_holder
from rosterlake.sources.catalog import Catalog, read_sources
from rosterlake.sources.scratch import materialize

TOP_N_PER_POSITION = 10
TOP_N_FREE_AGENTS = 20


def rank_position_leaders(lines: DataFrame, player_universe: DataFrame) -> DataFrame:
    """Return the top players per season at each eligible position; ties share a rank.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    totals = point_totals(lines, "player_id", "season")
    rank_window = Window.partitionBy("season", "position_code").orderBy(
        desc("total_points")
    )
    return (
        totals.join(player_positions(player_universe), "player_id")
        .select("season", "position_code", "player_id", "games", "total_points")
        .withColumn("position_rank", rank().over(rank_window))
        .filter(f"position_rank <= {TOP_N_PER_POSITION}")
    )


def rank_players_by_scheme(lines: DataFrame, schemes: DataFrame) -> DataFrame:
    """Rank players per season and scoring scheme. Stats are summed per season before weighting."""
    keys = ["season", "player_id", "league_points"]
    totals = lines.groupBy("season", "player_id").agg(
        expr("sum(total_points) AS league_points"),
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in STAT_COLUMNS],
    )
    # Map unknown stats to a known stat with zero weight so the inner join retains their scheme.
    weights = schemes.selectExpr(
        "scheme",
        f"if(stat IN {STAT_COLUMNS}, stat, '{STAT_COLUMNS[0]}') AS stat",
        f"if(stat IN {STAT_COLUMNS}, weight, 0.0) AS weight",
    )
    unpivoted_df = totals.unpivot(keys, list(STAT_COLUMNS), "stat", "amount")
    scored_df = (
        lookup(unpivoted_df, weights, ["stat"], "inner")
        .groupBy("scheme", *keys)
        .agg(expr("cast(sum(amount * weight) AS decimal(28, 4)) AS scheme_points"))
    )
    ranked_df = with_rank(
        materialize(scored_df), ["scheme", "season"], "scheme_points", "scheme_rank"
    )
    return ranked_df.select(
        "scheme", "season", "player_id", "scheme_points", "scheme_rank", "league_points"
    )


def rank_free_agents(lines: DataFrame) -> DataFrame:
    """Return each month's top listed players, counting only games played as a free agent."""
    free_agent_lines = lines.filter("fantasy_id IS NOT NULL AND team_id IS NULL")
    monthly_lines = free_agent_lines.withColumn("month", month_start("game_time"))
    totals = point_totals(monthly_lines, "month", "player_id", "fantasy_id")
    leaders = top_n_per_key(
        totals, ["month"], [desc("total_points"), "player_id"], TOP_N_FREE_AGENTS
    )
    return leaders.select(
        "month", "place", "player_id", "fantasy_id", "games", "total_points"
    )


def position_leaders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rank the top ten players by fantasy points for every season and position."""
    box_score, player_universe = read_sources(
        spark, data_dir, "box_score", "player_universe", lake_dir=lake_dir
    )
    return rank_position_leaders(season_lines(box_score), player_universe)


def rescore_schemes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Score and rank every player's season under each scheme in ``scoring_schemes``."""
    box_score, schemes = read_sources(
        spark, data_dir, "box_score", "scoring_schemes", lake_dir=lake_dir
    )
    return rank_players_by_scheme(season_lines(box_score), schemes)


def free_agent_leaders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rank the top twenty free agents by fantasy points for each month."""
    return rank_free_agents(lines_with_holder(Catalog(spark, data_dir, lake_dir)))
