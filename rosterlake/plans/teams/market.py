"""Auction price and trade outcome reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake.functions.dates import month_start
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import earliest_per_key
from rosterlake.operators.ordered import with_prior_sums
from rosterlake.operators.quantiles import summarise_distribution
from rosterlake.plans.common.directory import position_codes, with_fantasy_id
from rosterlake.plans.common.lines import LINE_KEY, season_lines
from rosterlake.plans.common.log import (
    IS_ADD,
    IS_MOVE,
    LOG_ORDER,
    filter_valid_rows,
    valid_transactions,
)
from rosterlake.sources.catalog import read_sources
from rosterlake.sources.scratch import materialize

OUTCOME_DAYS = 90


def filter_purchases(log: DataFrame) -> DataFrame:
    """Return valid add transactions with a non-null salary."""
    return valid_transactions(log.filter(f"{IS_ADD} AND salary IS NOT NULL"))


def aggregate_prices_by_position(
    log: DataFrame, player_universe: DataFrame
) -> DataFrame:
    """Aggregate purchase salaries by month and position (null for players with no position)."""
    keys = ["month", "position_code"]
    frequencies = (
        lookup(
            filter_purchases(log),
            position_codes(player_universe, "fantasy_id"),
            ["fantasy_id"],
        )
        .withColumn("month", month_start("transaction_time"))
        .groupBy(*keys, expr("salary AS value"))
        .agg(expr("count(*) AS frequency"))
    )
    return summarise_distribution(
        frequencies, keys, {"median_salary": 0.5, "p90_salary": 0.9}
    ).selectExpr(
        *keys,
        "value_count AS adds",
        "bigint(total) AS total_salary",
        "median_salary",
        "p90_salary",
        "greatest AS max_salary",
    )


def evaluate_trade_sides(
    lines: DataFrame, log: DataFrame, player_universe: DataFrame
) -> DataFrame:
    """Summarise the players each team received per trade and their results in the next 90 days.

    Points in that window are the difference between a player's cumulative totals just before its
    end and just before its start, which avoids a range join between trades and games.
    """
    moves = (
        filter_valid_rows(log).filter(IS_MOVE).dropna(subset=["trade_id", "team_id"])
    )
    received = earliest_per_key(moves, ["trade_id", "team_id", "fantasy_id"], LOG_ORDER)
    bounds_expr = f"stack(2, transaction_time, -1, transaction_time + INTERVAL {OUTCOME_DAYS} DAYS, 1)"
    window_bounds = received.selectExpr(
        "transaction_id",
        "trade_id",
        "team_id",
        "fantasy_id",
        "salary",
        f"{bounds_expr} AS (moment, sign)",
    )
    games = with_fantasy_id(lines, player_universe, "inner").selectExpr(
        *LINE_KEY,
        "fantasy_id",
        "game_time AS moment",
        "1 AS games",
        "total_points AS points",
    )
    trade_sides = materialize(
        with_prior_sums(
            window_bounds, games, "fantasy_id", "moment", ["transaction_id", *LINE_KEY]
        )
        .groupBy("trade_id", "team_id")
        .agg(
            expr("min(moment) AS trade_time"),
            expr("count_if(sign > 0) AS players"),
            expr("coalesce(sum(salary) FILTER (WHERE sign > 0), 0) AS salary_received"),
            expr("sum(sign * games) AS games"),
            expr(
                "cast(sum(if(sign > 0, points, -points)) AS decimal(28, 4)) AS points_after"
            ),
        )
    )
    trade_totals = trade_sides.groupBy("trade_id").agg(
        expr("sum(points_after)::decimal(28, 4) AS all_sides")
    )
    return lookup(trade_sides, trade_totals, ["trade_id"]).selectExpr(
        *trade_sides.columns,
        "cast(2 * points_after - all_sides AS decimal(28, 4)) AS net_points",
    )


def auction_prices(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Summarise what teams paid for added players, by month and position."""
    log, player_universe = read_sources(
        spark, data_dir, "league_transactions", "player_universe", lake_dir=lake_dir
    )
    return aggregate_prices_by_position(log, player_universe)


def trade_outcomes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate each side of each trade by its acquired players' points over the next 90 days."""
    box_score, log, player_universe = read_sources(
        spark,
        data_dir,
        "box_score",
        "league_transactions",
        "player_universe",
        lake_dir=lake_dir,
    )
    return evaluate_trade_sides(season_lines(box_score), log, player_universe)
