"""Player form: recent trends, rolling points and hitting streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from rosterlake.operators.latest import top_n_per_key
from rosterlake.operators.ordered import OrderedRows
from rosterlake.plans.common.lines import LINE_KEY, point_totals, season_lines
from rosterlake.sources.catalog import read_source

RECENT_GAMES = 10
TRAILING_DAYS = 30
MIN_STREAK_GAMES = 5


def compute_season_trends(lines: DataFrame) -> DataFrame:
    """Compare each player's recent points per game with their season average."""
    keys = ["player_id", "season"]
    recent_totals = (
        top_n_per_key(lines, keys, [desc("game_time"), desc("game_pk")], RECENT_GAMES)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS recent_games"),
            expr("sum(total_points) AS recent_points"),
            expr("max(game_time) AS last_game_time"),
        )
    )
    trend_expr = """CASE
        WHEN recent_points * games > season_points * recent_games THEN 'hot'
        WHEN recent_points * games < season_points * recent_games THEN 'cold'
        ELSE 'even'
    END"""
    season_totals = point_totals(lines, *keys).withColumnRenamed(
        "total_points", "season_points"
    )
    return season_totals.join(recent_totals, keys).withColumn("trend", expr(trend_expr))


def with_trailing_points(lines: DataFrame) -> DataFrame:
    """Compute the player's trailing 30-day and season-to-date points for each box score line.

    A sliding window frame would re-aggregate its rows for every line. Instead, each line emits an
    add event at game time and a subtract event 30 days later, so the trailing totals become
    running sums partitioned by player and year. A line that expires in the next year is also added
    to that year's partition. A read event, sorted after all updates with the same timestamp,
    captures the totals for the line.
    """
    events_expr = """stack(
        4,
        game_time, season, 1, total_points, 0,
        leaves_at, year(leaves_at), -1, NULL, 0,
        game_time, nullif(year(leaves_at), season), 1, NULL, 0,
        game_time, season, 0, NULL, 1
    ) AS (moment, year, step, earned, reads)"""
    events = (
        lines.withColumn(
            "leaves_at", expr(f"game_time + INTERVAL {TRAILING_DAYS} DAYS")
        )
        .selectExpr(*LINE_KEY, "total_points", events_expr)
        .filter("year IS NOT NULL")
    )
    order_cols = ["moment", "reads", "game_pk"]
    running_totals = OrderedRows(
        events, ["player_id", "year"], order_cols, identity=LINE_KEY
    ).with_running_sums(
        games_30d=col("step"),
        points_30d=expr(
            "CASE step WHEN 1 THEN total_points WHEN -1 THEN -total_points END"
        ),
        season_points=col("earned"),
    )
    return running_totals.filter("reads = 1").selectExpr(
        "game_pk",
        "player_id",
        "moment AS game_time",
        "total_points",
        "games_30d",
        "cast(points_30d AS decimal(28, 4))",
        "cast(season_points AS decimal(28, 4))",
    )


def find_hitting_streaks(lines: DataFrame) -> DataFrame:
    """Find hitting streaks by grouping on the running count of hitless games (gaps and islands)."""
    batting_lines = lines.filter(
        "batting_hits IS NOT NULL AND batting_at_bats > 0"
    ).select("player_id", "game_time", "game_pk", "batting_hits")
    return (
        OrderedRows(
            batting_lines, ["player_id"], ["game_time", "game_pk"], identity=LINE_KEY
        )
        .with_running_sums(hitless=expr("int(batting_hits <= 0)"))
        .filter("batting_hits > 0")
        .groupBy("player_id", "hitless")
        .agg(
            expr("min_by(game_pk, struct(game_time, game_pk)) AS first_game_pk"),
            expr("min(game_time) AS start_time"),
            expr("max(game_time) AS end_time"),
            expr("count(*) AS games"),
            expr("sum(batting_hits) AS hits"),
            expr("bool_or(hitless = hitless_overall) AS is_active"),
        )
        .filter(f"games >= {MIN_STREAK_GAMES}")
        .drop("hitless")
    )


def recent_form(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Label players hot, cold or even by comparing their last ten games with the full season."""
    return compute_season_trends(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )


def rolling_points(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report trailing 30-day and season-to-date points for each player and game."""
    return with_trailing_points(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )


def hitting_streaks(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find every streak of five or more consecutive games in which a batter had a hit."""
    return find_hitting_streaks(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )
