"""Daily schedule maintenance: backfills, the default lookback window and the text export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlake.functions.dates import ALL_DAYS, CALENDAR_START, DayRange
from rosterlake.functions.text import parse_timestamp
from rosterlake.operators.shaping import cast_to_strings
from rosterlake.plans.loads.schedule import GAME_FIELDS, fetched_entries
from rosterlake.sources.catalog import read_source, read_sources
from rosterlake.sources.lake import Lake

BACKFILL_TABLE = "stage/schedule_by_day"
EXPORT_TABLE = "export/schedule_text"

WINDOW_DAYS = 30


def schedule_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Overwrite only the refetched partitions of the typed daily schedule.

    The first run seeds the table from ``game_schedule``. Files in all other partitions, including
    days whose fetch failed or was empty, are left untouched.
    """
    lake = Lake(spark, lake_dir)
    game_schedule, responses = read_sources(
        spark, data_dir, "game_schedule", "schedule_replies", lake_dir=lake_dir
    )
    columns = ("partition_key", *GAME_FIELDS, "load_time")
    if not lake.is_complete(BACKFILL_TABLE):
        typed = game_schedule.withColumn("game_date", parse_timestamp("game_date"))
        initial_load = typed.selectExpr(*columns, "false AS backfilled")
        lake.replace(BACKFILL_TABLE, initial_load, partition_by="partition_key")
    fetched = fetched_entries(responses, days).selectExpr(
        *columns, "true AS backfilled"
    )
    return lake.replace_partitions(BACKFILL_TABLE, fetched, "partition_key")


def recent_schedule_window(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Select entries for games on the run date or in the 30 days before it.

    The run date defaults to the schedule's latest partition date.
    """
    game_schedule = read_source(spark, data_dir, "game_schedule", lake_dir)
    end_date = (
        run_date
        or game_schedule.agg(F.max("partition_key")).first()[0]
        or CALENDAR_START
    )
    date_range = DayRange(end_date - timedelta(days=WINDOW_DAYS), end_date)
    return (
        game_schedule.withColumn("game_time", parse_timestamp("game_date"))
        .selectExpr(
            "entry_id", "game_pk", "status", "game_time", "date(game_time) AS game_day"
        )
        .filter(date_range.covers("game_day"))
        .distinct()
        .selectExpr(
            "*",
            f"datediff(DATE '{end_date}', game_day) AS days_back",
            "replace(string(game_day), '-', '') AS day_key",
            "date_add(game_day, 1) AS box_score_day",
        )
    )


def schedule_text_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the schedule with all columns cast to strings, partitioned by a ``YYYYMMDD`` key."""
    string_df = cast_to_strings(read_source(spark, data_dir, "game_schedule", lake_dir))
    export_df = string_df.withColumn(
        "file_key", expr("replace(partition_key, '-', '')")
    )
    return Lake(spark, lake_dir).replace(
        EXPORT_TABLE, export_df, partition_by="file_key"
    )
