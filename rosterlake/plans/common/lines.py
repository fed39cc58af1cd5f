"""Parse, score and deduplicate box score lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, year

from rosterlake.functions.scoring import STAT_COLUMNS, with_points
from rosterlake.functions.text import parse_timestamp
from rosterlake.operators.latest import latest_per_key
from rosterlake.sources.parallelism import ensure_parallelism

LINE_KEY = ("game_pk", "player_id")
LINE_VERSION = ("load_time", "line_id")

HAS_BATTED = "batting_at_bats IS NOT NULL"
HAS_PITCHED = "pitching_innings_pitched IS NOT NULL"


def scored_lines(box_score: DataFrame) -> DataFrame:
    """Return every line with its parsed ``game_time``, decimal stats and points."""
    parsed = box_score.withColumn("game_time", parse_timestamp("game_date"))
    return with_points(
        parsed.selectExpr(*LINE_KEY, "line_id", "load_time", "game_time", *STAT_COLUMNS)
    )


def latest_lines(box_score: DataFrame) -> DataFrame:
    """Return the latest scored line per game and player, excluding null player ids.

    Large tables are scored before the shuffle, so a job that only needs points shuffles one
    numeric column instead of sixteen string columns.
    """
    valid_lines = ensure_parallelism(
        box_score.filter("player_id IS NOT NULL"), *LINE_KEY
    )
    return latest_per_key(scored_lines(valid_lines), LINE_KEY, LINE_VERSION)


def with_season(lines: DataFrame) -> DataFrame:
    """Drop lines without a game time and add the game's year as ``season``."""
    return lines.filter("game_time IS NOT NULL").withColumn("season", year("game_time"))


def season_lines(box_score: DataFrame) -> DataFrame:
    """Return the latest lines with their ``season``, excluding those without a game time."""
    return with_season(latest_lines(box_score))


def explode_by_role(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``player_role`` played, with that role's ``points``."""
    roles_sql = f"""stack(
        2,
        if({HAS_BATTED}, 'batter', NULL), batting_points,
        if({HAS_PITCHED}, 'pitcher', NULL), pitching_points
    ) AS (player_role, points)"""
    return lines.selectExpr("*", roles_sql).filter("player_role IS NOT NULL")


def point_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Count ``games`` and sum ``total_points`` per key."""
    return lines.groupBy(*keys).agg(
        expr("count(*) AS games"), expr("sum(total_points) AS total_points")
    )
