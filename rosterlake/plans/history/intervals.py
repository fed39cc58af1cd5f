"""Contiguous, non-overlapping validity intervals for each player's team and salary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from rosterlake.functions.dates import day_start
from rosterlake.operators.joins import lookup
from rosterlake.operators.merge import (
    UPDATE_IF_CHANGED,
    merge_changes,
    with_merge_action,
)
from rosterlake.plans.common.log import (
    BEFORE_FIRST_TRANSACTION,
    IS_VALID,
    states_in_order,
    with_transaction_time,
)
from rosterlake.plans.history.merges import log_with_pages
from rosterlake.plans.history.reflected_log import ReflectedLog
from rosterlake.session import run_concurrently
from rosterlake.sources.catalog import Catalog, open_lake
from rosterlake.sources.lake import Lake
from rosterlake.sources.scratch import materialize

TABLE = "refined/roster_intervals"
KEY = ("fantasy_id", "effective_date")

_STATE_COLUMNS = (
    "transaction_id",
    "transaction_type",
    "team_id",
    "team_name",
    "salary",
)


def build_validity_intervals(log: DataFrame) -> DataFrame:
    """Build one interval per player state, preceded by an initial interval with a null state.

    ``effective_date`` is inclusive. ``expiration_date`` is exclusive, and null for the current
    state.
    """
    neighbours = states_in_order(log).with_neighbours("transaction_time")
    is_initial = col("opening")
    effective_date = when(is_initial, day_start(BEFORE_FIRST_TRANSACTION)).otherwise(
        col("transaction_time")
    )
    return (
        neighbours.selectExpr(
            "*",
            "explode(if(previous IS NULL, array(true, false), array(false))) AS opening",
        )
        .withColumn("effective_date", effective_date)
        .selectExpr(
            *KEY,
            "if(opening, transaction_time, following.transaction_time) AS expiration_date",
            *[f"if(opening, NULL, {name}) AS {name}" for name in _STATE_COLUMNS],
        )
        .filter("expiration_date IS NULL OR effective_date < expiration_date")
    )


def publish_intervals(lake: Lake, catalog: Catalog) -> DataFrame:
    log = catalog.read("league_transactions")
    flagged_log = with_transaction_time(log).selectExpr(
        "*", "fantasy_id AS player_id", f"NOT ({IS_VALID}) AS invalid"
    )
    with lake.step(TABLE) as metrics:
        with ReflectedLog(lake, TABLE).rebuilding(
            flagged_log, "invalid"
        ) as observation:
            intervals = build_validity_intervals(log)
            table = lake.keyed(TABLE, KEY, intervals.schema)
            metrics["row_count"] = table.replace(intervals)
        metrics["invalid_rows"] = observation.get["invalid"]
    return table.read()


def roster_intervals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fully refresh the stored intervals from the log and record its invalid row count."""
    return publish_intervals(*open_lake(spark, data_dir, lake_dir))


def roster_intervals_incremental(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored intervals with pages fetched since the log was stored.

    Only players whose log rows changed since the last run are rebuilt, and only changed intervals
    are written. Returns all intervals, with ``changed`` set to true for those written by this run.
    """
    lake, catalog = open_lake(spark, data_dir, lake_dir)
    applied_log = ReflectedLog(lake, TABLE)
    _, log = run_concurrently(
        spark,
        lambda: applied_log.is_known() or publish_intervals(lake, catalog),
        lambda: log_with_pages(catalog),
    )
    with applied_log.updating(log) as update:
        rebuilt = build_validity_intervals(update.log)
        table = lake.keyed(TABLE, KEY, rebuilt.schema)
        stale = lookup(table.read(), update.players, ["fantasy_id"], "left_semi")
        changes = merge_changes(
            stale, rebuilt, KEY, UPDATE_IF_CHANGED, delete_absent=True
        )
        changes = materialize(changes)
        table.upsert(changes, removed="merge_action = 'deleted'")
    merged = with_merge_action(table.read(), changes, KEY)
    return merged.withColumn("changed", expr("merge_action != 'kept'")).drop(
        "merge_action"
    )
