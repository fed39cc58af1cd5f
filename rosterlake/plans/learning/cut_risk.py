"""Predict the probability that a player is cut soon after being added."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rosterlake.functions.dates import day_start
from rosterlake.operators.ordered import with_prior_sums
from rosterlake.plans.common.log import IS_ADD, IS_CUT, in_log_order, valid_transactions
from rosterlake.plans.learning.fitting import fit_logistic
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize

HORIZON_DAYS = 60

# Both cut rates are smoothed toward 0.5 and approach the observed rate as adds accumulate.
FEATURES = {
    "log_salary": "log1p(greatest(salary, 0))",
    "salary_unknown": "int(salary IS NULL)",
    "player_cut_rate": "(player_cuts + 1) / (player_adds + 2)",
    "team_cut_rate": "(team_cuts + 5) / (team_adds + 10)",
}


def label_adds_with_cuts(log: DataFrame) -> DataFrame:
    """Label valid adds with ``cut_time`` if the player's next row is a cut within the horizon."""
    transactions = valid_transactions(log).withColumn("is_cut", expr(IS_CUT))
    within_horizon = (
        f"following.transaction_time <= transaction_time + INTERVAL {HORIZON_DAYS} DAYS"
    )
    return (
        in_log_order(transactions)
        .with_neighbours("is_cut", "transaction_time")
        .filter(IS_ADD)
        .selectExpr(
            "transaction_id",
            "fantasy_id",
            "team_id",
            "transaction_time",
            "salary",
            f"if(following.is_cut AND {within_horizon}, following.transaction_time, NULL) AS cut_time",
        )
    )


def predict_cuts(log: DataFrame, cutoff: date, until: date) -> DataFrame:
    """Predict cut probabilities for adds from ``cutoff`` (inclusive) to ``until`` (exclusive).

    The model is trained only on adds whose full horizon ends before the cutoff.
    """
    adds = materialize(label_adds_with_cuts(log))
    team_counts = _with_prior_counts(adds, "team_id", "team").select(
        "transaction_id", "team_adds", "team_cuts"
    )
    examples = materialize(
        _with_prior_counts(adds, "fantasy_id", "player").join(
            team_counts, "transaction_id"
        )
    )

    add_time = col("transaction_time")
    training_data = examples.filter(
        add_time < day_start(cutoff - timedelta(days=HORIZON_DAYS))
    )
    salary_fallback = expr("4 / (5 + greatest(double(salary), 0))")
    probability = fit_logistic(
        training_data, FEATURES, "cut_time IS NOT NULL", salary_fallback
    )
    return examples.filter(
        (add_time >= day_start(cutoff)) & (add_time < day_start(until))
    ).select(
        "transaction_id",
        "fantasy_id",
        expr("cut_time IS NOT NULL AS was_cut"),
        probability.alias("cut_probability"),
    )


def cut_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    until: date = date(2024, 5, 1),
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Estimate the probability that a newly added player is cut within 60 days."""
    log = read_source(spark, data_dir, "league_transactions", lake_dir)
    return predict_cuts(log, cutoff, until)


def _with_prior_counts(adds: DataFrame, key: str, prefix: str) -> DataFrame:
    """Add running counts of prior adds and within-horizon cuts per key.

    A cut is counted as of its own timestamp, not that of the corresponding add.
    """
    count_columns = f"{prefix}_adds, {prefix}_cuts"
    events = adds.selectExpr(
        key,
        f"stack(2, transaction_time, 1, 0, cut_time, 0, 1) AS (transaction_time, {count_columns})",
    )
    return with_prior_sums(
        adds, events.dropna(), key, "transaction_time", ["transaction_id"]
    )
