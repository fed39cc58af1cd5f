"""Streaming tables derived from the league transaction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from rosterlake.functions.dates import CALENDAR_START, hour_start, day_start
from rosterlake.plans.common.log import (
    FREE_AGENT,
    IS_ADD,
    IS_CUT,
    IS_MOVE,
    IS_RAISE,
    LOG_ORDER,
    with_transaction_time,
    filter_valid_rows,
    with_cuts_applied,
)
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.lake import Lake
from rosterlake.streaming.runner import upsert_stream, read_source_stream

ROSTER_TABLE = "live/current_roster"
HOURLY_TABLE = "live/hourly_transactions"


def build_current_roster(transactions_df: DataFrame) -> DataFrame:
    """Return each player's team and salary from their latest valid transaction.

    The latest transaction is determined by log order, not arrival order.
    """
    state_columns = ("team_id", "team_name", "salary")
    latest_record = F.max(struct(*LOG_ORDER, "transaction_type", *state_columns)).alias(
        "last"
    )
    latest_df = (
        filter_valid_rows(transactions_df)
        .groupBy("fantasy_id")
        .agg(latest_record)
        .select("fantasy_id", "last.*")
    )
    return (
        with_cuts_applied(latest_df)
        .fillna(FREE_AGENT)
        .withColumnRenamed("transaction_time", "as_of_time")
        .select(
            "fantasy_id",
            "transaction_id",
            "transaction_type",
            "as_of_time",
            *state_columns,
        )
    )


def aggregate_hourly_activity(transactions_df: DataFrame) -> DataFrame:
    """Aggregate counts and salaries of deduplicated transactions by event-time hour and kind."""
    kind_expr = f"""CASE
        WHEN {IS_ADD} THEN 'add'
        WHEN {IS_CUT} THEN 'cut'
        WHEN {IS_MOVE} OR {IS_RAISE} THEN transaction_type
        ELSE 'other'
    END"""
    return (
        with_transaction_time(transactions_df)
        .filter(col("transaction_time") >= day_start(CALENDAR_START))
        .selectExpr(
            "transaction_id", "transaction_time", "salary", f"{kind_expr} AS kind"
        )
        .dropDuplicates(["transaction_id"])
        .groupBy(hour_start("transaction_time").alias("hour_start"), "kind")
        .agg(
            expr("count(*) AS transactions"),
            expr("coalesce(sum(salary), 0) AS total_salary"),
            expr("max(salary) AS max_salary"),
        )
    )


def stream_current_roster(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each player's current team and salary as transactions arrive."""
    lake = Lake(spark, lake_dir)
    transactions_df = read_source_stream(
        lake, Catalog(spark, data_dir), "league_transactions"
    )
    return upsert_stream(
        lake, ROSTER_TABLE, build_current_roster(transactions_df), ["fantasy_id"]
    )


def stream_hourly_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert hourly transaction counts and salaries; late rows update their event-time hour."""
    lake = Lake(spark, lake_dir)
    transactions_df = read_source_stream(
        lake, Catalog(spark, data_dir), "league_transactions"
    )
    return upsert_stream(
        lake,
        HOURLY_TABLE,
        aggregate_hourly_activity(transactions_df),
        ["hour_start", "kind"],
    )
