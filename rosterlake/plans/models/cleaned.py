"""Models that each clean a single source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from rosterlake.functions.text import parse_log_timestamp, parse_timestamp
from rosterlake.plans.common.schedule import current_entries
from rosterlake.plans.models.model import Model
from rosterlake.sources.parallelism import ensure_parallelism


def clean_box_scores(box_score: DataFrame) -> DataFrame:
    """Drop ``load_time``, parse ``game_date`` as a timestamp and make it the last column."""
    parsed_df = box_score.withColumn("_time", parse_timestamp("game_date")).drop(
        "game_date", "load_time"
    )
    return parsed_df.withColumnRenamed("_time", "game_date")


def clean_transactions(log: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` as a timestamp and make it the last column."""
    parsed_df = log.withColumn("_time", parse_log_timestamp("transaction_date")).drop(
        "transaction_date"
    )
    return parsed_df.withColumnRenamed("_time", "transaction_date")


def listed_players(player_universe: DataFrame) -> DataFrame:
    """Drop ``load_time`` and split ``positions`` on slashes, without normalising the elements."""
    return player_universe.drop("load_time").withColumn(
        "positions", split("positions", "/")
    )


def team_names(log: DataFrame) -> DataFrame:
    """Return the distinct team id and name pairs in the transaction log, including nulls."""
    return log.select("team_id", "team_name").distinct()


SCHEDULE_LATEST = Model(
    "schedule_latest", "tables", ("game_schedule",), current_entries
)
BOX_SCORE_CLEAN = Model(
    "box_score_clean",
    "tables",
    ("box_score",),
    lambda box_score: clean_box_scores(ensure_parallelism(box_score, "game_pk")),
    {"unreadable_dates": "count_if(game_date IS NULL)"},
)
TRANSACTIONS_CLEAN = Model(
    "transactions_clean",
    "tables",
    ("league_transactions",),
    clean_transactions,
    {"unreadable_dates": "count_if(transaction_date IS NULL)"},
)
PLAYER_LIST = Model("player_list", "stage", ("player_universe",), listed_players)
TEAM_MAP = Model("team_map", "stage", ("league_transactions",), team_names)


def schedule_latest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the latest load of every scheduled game."""
    return SCHEDULE_LATEST.publish_from_sources(spark, data_dir, lake_dir)


def box_score_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the box scores with parsed timestamps and count unparseable dates."""
    return BOX_SCORE_CLEAN.publish_from_sources(spark, data_dir, lake_dir)


def transactions_clean(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the transaction log with parsed timestamps and count unparseable dates."""
    return TRANSACTIONS_CLEAN.publish_from_sources(spark, data_dir, lake_dir)


def player_list(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the player directory with positions as an array."""
    return PLAYER_LIST.publish_from_sources(spark, data_dir, lake_dir)


def team_map(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the distinct team id and name pairs in the transaction log."""
    return TEAM_MAP.publish_from_sources(spark, data_dir, lake_dir)
