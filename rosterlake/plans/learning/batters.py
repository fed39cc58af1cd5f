"""Batter similarity: nearest-neighbour comparables and k-means archetypes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from rosterlake.functions.scoring import BATTING
from rosterlake.operators.nearest import find_nearest_neighbours
from rosterlake.plans.common.lines import HAS_BATTED, season_lines
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize_with_metrics

MIN_GAMES = 20
NUM_COMPARABLES = 5
NUM_ARCHETYPES = 4
STYLE_STATS = (
    "batting_hits",
    "batting_home_runs",
    "batting_base_on_balls",
    "batting_stolen_bases",
)

# Retry k-means with another seed if the fraction of unexplained variance exceeds this threshold.
_ACCEPTABLE_FIT_THRESHOLD = 0.5
_SEEDS = range(5)


def aggregate_batter_seasons(lines: DataFrame) -> DataFrame:
    """Sum batting stats per player and season, keeping those with at least ``MIN_GAMES`` games."""
    sums = [
        expr(f"coalesce(sum({stat.column}), 0) AS {stat.column}") for stat in BATTING
    ]
    return (
        lines.filter(HAS_BATTED)
        .groupBy("player_id", "season")
        .agg(expr("count(*) AS games"), *sums)
        .filter(f"games >= {MIN_GAMES}")
    )


def find_comparable_batters(lines: DataFrame) -> DataFrame:
    """Find each batter's nearest neighbours in a season by points per game from each stat."""
    features_sql = ", ".join(
        f"double({stat.column} * {stat.weight}) / games" for stat in BATTING
    )
    vectors = aggregate_batter_seasons(lines).selectExpr(
        "bigint(season) AS group", "player_id AS id", f"array({features_sql}) AS vector"
    )
    return find_nearest_neighbours(vectors, NUM_COMPARABLES).selectExpr(
        "int(group) AS season",
        "id AS player_id",
        "place AS neighbor_rank",
        "neighbour AS neighbor_id",
        "distance",
    )


def with_archetype(lines: DataFrame) -> DataFrame:
    """Assign each batter season to a k-means cluster using standardised per-game rates."""
    keys = ("player_id", "season", "games")
    rates = [f"double({stat}) / games AS {stat}" for stat in STYLE_STATS]
    seasons, moments = materialize_with_metrics(
        aggregate_batter_seasons(lines).selectExpr(*keys, *rates),
        **{
            stat: expr(f"array(avg({stat}), stddev_pop({stat}))")
            for stat in STYLE_STATS
        },
    )
    z_scores = [
        (col(stat) - mean) / stddev
        for stat, (mean, stddev) in moments.items()
        if stddev
    ]
    if not z_scores:
        return seasons.selectExpr(*keys, "0 AS archetype")

    standardised = seasons.withColumn("features", array_to_vector(array(*z_scores)))
    total_sum_of_squares = seasons.count() * len(z_scores)
    models = []
    for seed in _SEEDS:
        k_means = KMeans(
            k=NUM_ARCHETYPES,
            seed=seed,
            maxIter=100,
            tol=0.01,
            predictionCol="archetype",
        )
        models.append(k_means.fit(standardised))
        if (
            models[-1].summary.trainingCost
            <= _ACCEPTABLE_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(standardised).select(*keys, "archetype")


def similar_batters(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find each batter's five closest comparables in the same season by scoring profile."""
    return find_comparable_batters(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )


def batter_archetypes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Cluster batter seasons into four archetypes by hits, home runs, walks and stolen bases."""
    return with_archetype(
        season_lines(read_source(spark, data_dir, "box_score", lake_dir))
    )
