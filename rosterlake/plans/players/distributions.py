"""Distributions of single-game points by age and by percentile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from rosterlake.functions.text import parse_date
from rosterlake.operators.joins import lookup
from rosterlake.plans.common.lines import explode_by_role, season_lines
from rosterlake.sources.catalog import read_source, read_sources

PERCENTILES = (5, 25, 50, 75, 95, 99)

# The relative rank error of each percentile is at most 1 / _ACCURACY.
_ACCURACY = 1000


def aggregate_points_by_age(lines: DataFrame, player_universe: DataFrame) -> DataFrame:
    """Aggregate points by role and age on game day, for players with a valid birth date."""
    birthdays = (
        player_universe.groupBy(expr("pro_id AS player_id"))
        .agg(F.min(parse_date("birthday")).alias("born"))
        .filter("born IS NOT NULL")
    )
    before_birthday = "(month(game_time), day(game_time)) < (month(born), day(born))"
    return (
        lookup(explode_by_role(lines), birthdays, ["player_id"], "inner")
        .groupBy(
            "player_role", expr(f"season - year(born) - int({before_birthday}) AS age")
        )
        .agg(
            expr("count(DISTINCT player_id) AS players"),
            expr("count(*) AS games"),
            expr("sum(points) AS total_points"),
        )
        .withColumn("points_per_game", expr("double(total_points) / games"))
    )


def compute_points_percentiles(lines: DataFrame) -> DataFrame:
    """Approximate percentiles per season and role using mergeable, bounded-size sketches."""
    percentiles = percentile_approx(
        "points", [level / 100 for level in PERCENTILES], _ACCURACY
    )
    explode_expr = f"explode(map_from_arrays(array{PERCENTILES}, found)) AS (percent_level, points)"
    return (
        explode_by_role(lines)
        .groupBy("season", "player_role")
        .agg(expr("count(*) AS games"), percentiles.alias("found"))
        .selectExpr("*", explode_expr)
        .select("season", "player_role", "percent_level", "games", "points")
    )


def age_curve(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report points per game by age for batters and pitchers."""
    box_score, player_universe = read_sources(
        spark, data_dir, "box_score", "player_universe", lake_dir=lake_dir
    )
    return aggregate_points_by_age(season_lines(box_score), player_universe)


def approx_points_quantiles(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of single-game points for batters and pitchers in each season."""
    return compute_points_percentiles(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )
