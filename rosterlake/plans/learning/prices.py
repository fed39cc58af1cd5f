"""Auction price model: predict the salary a team will pay for a player."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, expr, greatest, least, lit

from rosterlake.functions.dates import day_start
from rosterlake.operators.ordered import with_prior_sums
from rosterlake.operators.shaping import union_by_name
from rosterlake.plans.common.directory import with_fantasy_id
from rosterlake.plans.common.lines import LINE_KEY, season_lines
from rosterlake.plans.learning.fitting import fit_linear
from rosterlake.plans.teams.market import filter_purchases
from rosterlake.sources.catalog import read_sources
from rosterlake.sources.scratch import materialize

# Model prices on a log scale so that the least-squares fit targets the typical price.
_LOG_PRICE = "log1p(greatest(salary, 0))"
_PERFORMANCE = "log1p(greatest(points / (games + 5), 0))"

# As a player's purchase count grows, weight shifts from game performance to price history.
FEATURES = {
    "bought_before": "int(sales > 0)",
    "mean_log_price": "log_prices / greatest(sales, 1)",
    "price_confidence": "sales / (sales + 1)",
    "discounted_log_price": "log_prices / (sales + 1)",
    "performance": _PERFORMANCE,
    "unpriced_performance": f"{_PERFORMANCE} / (sales + 1)",
    "unpriced_experience": "games / (games + 5) / (sales + 1)",
}


def predict_prices(
    transactions: DataFrame, lines: DataFrame, player_universe: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the price of each purchase on or after ``cutoff`` from strictly earlier data."""
    time_col = "transaction_time"
    purchases = filter_purchases(transactions).select(
        "transaction_id", "fantasy_id", time_col, "salary"
    )
    sales = purchases.selectExpr(
        "* EXCEPT (salary)", "1 AS sales", f"{_LOG_PRICE} AS log_prices"
    )
    games = with_fantasy_id(lines, player_universe, "inner").selectExpr(
        *LINE_KEY,
        "fantasy_id",
        f"game_time AS {time_col}",
        "1 AS games",
        "1d * total_points AS points",
    )
    history = union_by_name([sales, games])
    id_cols = ["transaction_id", *LINE_KEY]
    features_df = materialize(
        with_prior_sums(purchases, history, "fantasy_id", time_col, id_cols)
    )

    is_train = col(time_col) < day_start(cutoff)
    fallback = expr(FEATURES["mean_log_price"])
    log_price = fit_linear(features_df.filter(is_train), FEATURES, _LOG_PRICE, fallback)
    # Salaries are 32-bit integers, so clamp predictions to that range.
    prediction = least(greatest(expm1(log_price), lit(0.0)), lit(2.0**31))
    return features_df.filter(~is_train).select(
        *purchases.columns, prediction.alias("predicted_salary")
    )


def auction_price_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Predict what a team will pay for an added player, from earlier prices and performance."""
    transactions, box_score, player_universe = read_sources(
        spark,
        data_dir,
        "league_transactions",
        "box_score",
        "player_universe",
        lake_dir=lake_dir,
    )
    return predict_prices(
        transactions, season_lines(box_score), player_universe, cutoff
    )
