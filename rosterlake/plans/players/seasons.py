"""Season totals for batters and pitchers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlake.functions.scoring import WEIGHTS, is_valid_innings, innings_to_outs
from rosterlake.plans.common.lines import HAS_BATTED, season_lines
from rosterlake.sources.catalog import read_source

_BATTING_TOTALS = {
    "at_bats": "batting_at_bats",
    "hits": "batting_hits",
    "doubles": "batting_doubles",
    "triples": "batting_triples",
    "home_runs": "batting_home_runs",
    "walks": "batting_base_on_balls",
    "hit_by_pitch": "batting_hit_by_pitch",
    "stolen_bases": "batting_stolen_bases",
}
_PITCHING_TOTALS = {
    "strike_outs": "pitching_strike_outs",
    "walks": "pitching_base_on_balls",
    "home_runs": "pitching_home_runs",
    "saves": "pitching_saves",
    "holds": "pitching_holds",
}
_INNINGS = "pitching_innings_pitched"


def aggregate_batting_totals(lines: DataFrame) -> DataFrame:
    """Aggregate counting stats, rate stats and points per batter and season."""
    totals = (
        lines.filter(HAS_BATTED)
        .groupBy("player_id", "season")
        .agg(
            expr("count(*) AS games"),
            *[
                expr(f"sum(coalesce({stat}, 0)) AS {alias}")
                for alias, stat in _BATTING_TOTALS.items()
            ],
            expr("sum(batting_points) AS batting_points"),
        )
    )
    walks_plus_hbp = "walks + hit_by_pitch"
    return totals.selectExpr(
        "* EXCEPT (batting_points)",
        "try_divide(double(hits), at_bats) AS batting_average",
        f"try_divide(double(hits + {walks_plus_hbp}), at_bats + {walks_plus_hbp}) AS on_base",
        "try_divide(double(hits + doubles + 2 * triples + 3 * home_runs), at_bats) AS slugging",
        "batting_points",
    )


def aggregate_pitching_totals(lines: DataFrame) -> DataFrame:
    """Sum outs, counting stats and points per pitcher and season over lines with valid innings."""
    totals = (
        lines.filter(expr(f"{_INNINGS} >= 0") & is_valid_innings(_INNINGS))
        .groupBy("player_id", "season")
        .agg(
            expr("count(*) AS games"),
            F.sum(innings_to_outs(_INNINGS)).alias("outs"),
            *[
                expr(f"sum(coalesce({stat}, 0)) AS {alias}")
                for alias, stat in _PITCHING_TOTALS.items()
            ],
            expr(f"sum({_INNINGS}) AS innings"),
            expr("sum(pitching_points) AS pitching_points"),
        )
    )
    weight = WEIGHTS[_INNINGS]
    adjusted_points_expr = f"pitching_points - innings * {weight} + outs * {weight} / 3"
    return totals.selectExpr(
        "* EXCEPT (innings, pitching_points)",
        "try_divide(double(27 * strike_outs), outs) AS strike_outs_per_nine",
        "pitching_points",
        f"cast({adjusted_points_expr} AS decimal(28, 4)) AS points_in_thirds",
    )


def batter_season_stats(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report each batter's season totals, rate statistics and fantasy points."""
    return aggregate_batting_totals(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )


def pitcher_season_stats(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report each pitcher's season totals, scoring innings both as decimals and as thirds."""
    return aggregate_pitching_totals(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )
