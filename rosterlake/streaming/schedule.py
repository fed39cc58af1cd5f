"""Streaming tables derived from game schedule loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, struct

from rosterlake.functions.dates import epoch_seconds
from rosterlake.functions.text import parse_timestamp
from rosterlake.operators.merge import upsert
from rosterlake.operators.shaping import union_by_name
from rosterlake.plans.common.schedule import ENTRY_VERSION
from rosterlake.session import run_concurrently
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.lake import Lake
from rosterlake.sources.scratch import Scratch
from rosterlake.streaming.runner import (
    run_available_batches,
    upsert_stream,
    read_source_stream,
)

SCHEDULE_TABLE = "live/schedule"
ARRIVALS_TABLE = "live/loads_and_entries"
MATCH_TABLE = "live/box_schedule_match"
MATCH_HOURS = 48

_LOAD_KEY = ("game_pk", "load_time")
_ROW_KEY = (*_LOAD_KEY, "entry_id")
_IS_LOAD = "entry_id IS NULL"
_IS_ENTRY = "entry_id IS NOT NULL"


def get_latest_entries(schedule_df: DataFrame) -> DataFrame:
    """Return each game's latest entry and earliest load time, regardless of arrival order."""
    detail_columns = ("status", "game_type", "season")
    return (
        schedule_df.filter("game_pk IS NOT NULL")
        .groupBy("game_pk")
        .agg(
            F.max(struct(*ENTRY_VERSION, "game_date", *detail_columns)).alias("latest"),
            expr("min(load_time) AS first_load_time"),
        )
        .select("game_pk", "latest.*", "first_load_time")
        .withColumn("game_time", parse_timestamp("game_date"))
        .select(
            "game_pk",
            "entry_id",
            "game_time",
            *detail_columns,
            "load_time",
            "first_load_time",
        )
    )


def join_loads_to_entries(loads_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each box score load to its game's schedule entries from the preceding 48 hours.

    The join key includes a 48-hour time bucket, which spreads skewed games across tasks and
    compares each load only with entries in the same or the previous bucket.
    """
    entries_df = (
        entries_df.selectExpr(
            "game_pk", "entry_id", "status", "load_time AS schedule_load_time"
        )
        .withColumn("period", _time_bucket("schedule_load_time"))
        .withColumn("period", expr("explode(array(period, period + 1))"))
    )
    return (
        loads_df.withColumn("period", _time_bucket("load_time"))
        .join(entries_df, ["game_pk", "period"])
        .filter(
            f"schedule_load_time BETWEEN load_time - INTERVAL {MATCH_HOURS} HOURS AND load_time"
        )
        .drop("period")
    )


def stream_schedule_latest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest schedule entry for each game, handling out-of-order loads."""
    lake = Lake(spark, lake_dir)
    schedule_df = read_source_stream(lake, Catalog(spark, data_dir), "game_schedule")
    return upsert_stream(
        lake, SCHEDULE_TABLE, get_latest_entries(schedule_df), ["game_pk"]
    )


def stream_box_schedule_match(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join box score loads to schedule entries loaded shortly before, keeping unmatched loads.

    A stream-stream outer join would need a watermark, which drops late rows and delays the latest
    ones. Instead, one aggregation deduplicates both streams into loads and entries ahead of its
    shuffle, and each batch is joined to the stored rows for its games. The table stores every
    match plus a null-entry row for each load, which is returned only while the load is unmatched.
    """
    lake = Lake(spark, lake_dir)
    catalog = Catalog(spark, data_dir)
    box_score_df, schedule_df = run_concurrently(
        spark,
        lambda: read_source_stream(lake, catalog, "box_score"),
        lambda: read_source_stream(lake, catalog, "game_schedule"),
    )
    combined_df = union_by_name(
        [box_score_df.select(*_LOAD_KEY), schedule_df.select(*_ROW_KEY, "status")]
    )
    arrivals_table = lake.keyed(
        ARRIVALS_TABLE, _ROW_KEY, combined_df.schema, clustered=True
    )
    match_table = lake.keyed(
        MATCH_TABLE,
        _ROW_KEY,
        _build_incremental_rows(arrivals_table.read(), arrivals_table.read()).schema,
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with Scratch(spark) as scratch:
            incoming_df = scratch.materialize(batch_df.drop("count"))
            arrivals_table.upsert(incoming_df)
            match_table.upsert(
                _build_incremental_rows(
                    incoming_df, arrivals_table.read_matching(incoming_df)
                )
            )

    run_available_batches(
        lake,
        MATCH_TABLE,
        combined_df.groupBy(*combined_df.columns).count(),
        write_batch,
        output_mode="update",
    )
    stored_df = match_table.read()
    return upsert(stored_df.filter(_IS_LOAD), stored_df.filter(_IS_ENTRY), _LOAD_KEY)


def _build_incremental_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming loads and all load-entry matches with at least one incoming side."""
    new_loads_df, all_loads_df = (
        df.filter(_IS_LOAD).select(*_LOAD_KEY) for df in (incoming_df, stored_df)
    )
    matched_dfs = [
        join_loads_to_entries(new_loads_df, stored_df.filter(_IS_ENTRY)),
        join_loads_to_entries(all_loads_df, incoming_df.filter(_IS_ENTRY)),
    ]
    return union_by_name([*matched_dfs, new_loads_df]).distinct()


def _time_bucket(time_column: str) -> Column:
    return floor(epoch_seconds(time_column) / (MATCH_HOURS * 3600))
