"""Forecast next season's points per game."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rosterlake.plans.common.lines import point_totals, season_lines
from rosterlake.plans.learning.fitting import fit_robust_linear
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize

MIN_GAMES = 10

# Relative weight of previous-season games in a player's form.
EARLIER_SEASON_WEIGHT = 0.6


def predict_next_season_ppg(lines: DataFrame, season: int) -> DataFrame:
    """Return each player season with ``predicted_ppg`` for the following season.

    A player's form is their weighted points per game over two seasons. The model estimates
    regression to the league mean from qualified players in the seasons before ``season``. It uses
    a robust loss because a single bad stat can turn a season average into an extreme outlier.
    """
    player_window = Window.partitionBy("player_id").orderBy("season")
    previous_window = player_window.rangeBetween(-1, -1)
    next_window = player_window.rangeBetween(1, 1)
    form_sql = f"""
        (points + {EARLIER_SEASON_WEIGHT}d * coalesce(earlier_points, 0))
        / (games + {EARLIER_SEASON_WEIGHT}d * coalesce(earlier_games, 0))
    """
    seasons = materialize(
        point_totals(lines, "player_id", "season")
        .withColumn("points", expr("double(total_points)"))
        .withColumn("ppg", expr(f"if(games >= {MIN_GAMES}, points / games, NULL)"))
        .withColumns(
            {
                "earlier_points": F.max("points").over(previous_window),
                "earlier_games": F.max("games").over(previous_window),
                "next_ppg": F.max("ppg").over(next_window),
            }
        )
        .withColumn("form", expr(form_sql))
    )
    training_data = seasons.filter(f"season + 1 < {season}").dropna(
        subset=["ppg", "next_ppg"]
    )
    prediction = fit_robust_linear(
        training_data, {"form": "form"}, "next_ppg", col("form")
    )
    return seasons.withColumn("predicted_ppg", prediction)


def forecast_points(lines: DataFrame, season: int) -> DataFrame:
    """Forecast ``season`` for the prior season's qualified players, using only earlier seasons."""
    qualified = predict_next_season_ppg(lines, season).filter(
        f"season + 1 = {season} AND ppg IS NOT NULL"
    )
    return qualified.selectExpr(
        "player_id", "ppg AS previous_ppg", "next_ppg AS actual_ppg", "predicted_ppg"
    )


def points_forecast(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Forecast each player's points per game for a season from earlier seasons."""
    box_score = read_source(spark, data_dir, "box_score", lake_dir)
    return forecast_points(season_lines(box_score), season)
