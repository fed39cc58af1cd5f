"""Trade graph analysis: team PageRank and trade dependency chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake.operators.graph import longest_paths, page_rank
from rosterlake.operators.joins import lookup
from rosterlake.plans.common.log import (
    IS_MOVE,
    IS_RAISE,
    in_log_order,
    filter_valid_rows,
    valid_transactions,
    with_previous_owner,
)
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize


def compute_team_page_rank(transactions: DataFrame) -> DataFrame:
    """Compute each trading team's inbound and outbound transfers and transfer graph PageRank."""
    transfers = materialize(
        with_previous_owner(transactions)
        .filter(f"{IS_MOVE} AND team_id != previous_team_id")
        .groupBy(expr("previous_team_id AS source"), expr("team_id AS target"))
        .agg(expr("count(*) AS weight"))
    )
    endpoints_expr = (
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, got, gave)"
    )
    transfer_counts = (
        transfers.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(expr("sum(got) AS players_in"), expr("sum(gave) AS players_out"))
    )
    return transfer_counts.join(page_rank(transfers), "node").withColumnRenamed(
        "node", "team_id"
    )


def find_trade_chains(transactions: DataFrame) -> DataFrame:
    """Find the longest chain of earlier trades leading to each trade through shared players."""
    trades = materialize(
        filter_valid_rows(transactions)
        .filter(f"{IS_MOVE} AND trade_id IS NOT NULL")
        .groupBy(expr("trade_id AS node"))
        .agg(expr("min(transaction_time) AS trade_time"))
    )
    roster_events = valid_transactions(
        transactions.filter(f"NOT {IS_RAISE}")
    ).withColumn("node", expr(f"if({IS_MOVE}, trade_id, NULL)"))
    lagged_df = in_log_order(roster_events).with_neighbours("node")
    candidate_edges = (
        lagged_df.selectExpr("node", "previous.node AS parent").dropna().distinct()
    )
    timestamped_edges = lookup(candidate_edges, trades, ["node"], "inner")
    edges = materialize(
        lookup(
            timestamped_edges, trades.toDF("parent", "parent_time"), ["parent"], "inner"
        )
        .filter("parent_time < trade_time")
        .select("node", "parent")
    )
    parent_counts = edges.groupBy("node").agg(expr("count(*) AS parents"))
    return (
        trades.join(longest_paths(trades, edges), "node")
        .join(parent_counts, "node", "left")
        .selectExpr(
            "node AS trade_id",
            "trade_time",
            "coalesce(parents, 0) AS parent_count",
            "depth AS chain_depth",
            "root AS root_trade_id",
        )
    )


def trade_network_rank(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rank teams by PageRank on the graph of player transfers."""
    return compute_team_page_rank(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )


def trade_chain_depth(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report the depth and root trade of the longest chain leading to each trade."""
    return find_trade_chains(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )
