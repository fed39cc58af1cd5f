"""Team roster and payroll history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from rosterlake.functions.dates import month_start
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import latest_per_key
from rosterlake.plans.common.log import (
    LOG_ORDER,
    in_log_order,
    states_in_order,
    filter_valid_rows,
    with_cuts_applied,
)
from rosterlake.plans.models.cleaned import clean_transactions, team_names
from rosterlake.plans.models.ledger import signed_ledger
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize


def compute_daily_payrolls(ledger: DataFrame) -> DataFrame:
    """Compute each team's daily roster and payroll changes and their running totals.

    Entries are aggregated first, so the window processes one row per team and day.
    """
    daily_changes = (
        ledger.dropna(subset=["team_id", "transaction_date"])
        .groupBy("team_id", expr("date(transaction_date) AS ledger_day"))
        .agg(
            expr("count(*) AS entries"),
            expr("sum(transaction_value) AS roster_change"),
            expr("coalesce(sum(salary_change), 0) AS payroll_change"),
        )
    )
    running_window = Window.partitionBy("team_id").orderBy("ledger_day")
    return daily_changes.withColumns(
        {
            "roster_size": F.sum("roster_change").over(running_window),
            "payroll": F.sum("payroll_change").over(running_window),
        }
    )


def build_monthly_roster_snapshots(log: DataFrame) -> DataFrame:
    """Snapshot the rostered players at the start of every month that has a valid transaction.

    A transaction takes effect in the first snapshot at or after its timestamp. Only the latest
    transaction per player and snapshot is kept, so the window processes one row per player and
    month. The list of months is collected to the driver.
    """
    first_snapshot = "last_day(date(transaction_time - INTERVAL 1 MICROSECOND)) + 1"
    transactions = filter_valid_rows(log).withColumn("since", expr(first_snapshot))
    months = transactions.select(month_start("transaction_time")).distinct().collect()
    snapshot_dates = "array({})::array<date>".format(
        ", ".join(f"'{month}'" for (month,) in months)
    )
    effective_dates = f"filter({snapshot_dates}, day -> day >= since AND (day < until OR until IS NULL))"
    valid_until = lead("since").over(Window.partitionBy("fantasy_id").orderBy("since"))
    snapshots = (
        with_cuts_applied(
            latest_per_key(transactions, ["fantasy_id", "since"], LOG_ORDER)
        )
        .withColumn("until", valid_until)
        .filter("team_id IS NOT NULL")
        .selectExpr(
            f"explode({effective_dates}) AS snapshot_day",
            "fantasy_id",
            "team_id",
            "team_name",
            "salary",
            "transaction_time AS as_of_time",
        )
    )
    payrolls = snapshots.groupBy("snapshot_day", "team_id").agg(
        expr("coalesce(sum(salary), 0) AS team_payroll")
    )
    return lookup(snapshots, payrolls, ["snapshot_day", "team_id"])


def build_stints(log: DataFrame) -> DataFrame:
    """Group each player's consecutive roster states with the same team into stints.

    Uses the gaps-and-islands pattern: a running count of arrivals identifies each stint.
    """
    states = states_in_order(log).with_neighbours(
        "team_id", "transaction_time", "transaction_type"
    )
    rostered_states = states.filter("team_id IS NOT NULL").selectExpr(
        "fantasy_id",
        *LOG_ORDER,
        "transaction_type",
        "team_id",
        "salary",
        "following",
        "NOT (team_id <=> previous.team_id) AS arrives",
        "NOT (team_id <=> following.team_id) AS leaves",
    )
    return (
        in_log_order(materialize(rostered_states))
        .with_running_sums(stint=expr("int(arrives)"))
        .groupBy("fantasy_id", "stint")
        .agg(
            expr("min(transaction_time) AS stint_start"),
            expr("max(following.transaction_time) FILTER (WHERE leaves) AS stint_end"),
            expr("max(team_id) AS team_id"),
            expr("max(transaction_type) FILTER (WHERE arrives) AS started_by"),
            expr("max(following.transaction_type) FILTER (WHERE leaves) AS ended_by"),
            expr("max(salary) FILTER (WHERE arrives) AS first_salary"),
            expr("max(salary) FILTER (WHERE leaves) AS last_salary"),
            expr("count(*) AS transactions"),
        )
        .drop("stint")
    )


def team_payroll_running(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute each team's running roster size and payroll by day from the signed ledger."""
    log = read_source(spark, data_dir, "league_transactions", lake_dir)
    return compute_daily_payrolls(
        signed_ledger(clean_transactions(log), team_names(log))
    )


def monthly_roster_snapshots(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return every team's full roster and salaries as of the start of each month."""
    return build_monthly_roster_snapshots(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )


def ownership_stints(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge roster states into continuous stints with one team, noting how each began and ended."""
    return build_stints(read_source(spark, data_dir, "league_transactions", lake_dir))
