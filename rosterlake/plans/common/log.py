"""Derive player ownership from the league's transaction log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rosterlake.functions.text import parse_log_timestamp
from rosterlake.operators.latest import latest_per_key
from rosterlake.operators.ordered import OrderedRows, as_of_join
from rosterlake.plans.common.directory import with_fantasy_id
from rosterlake.plans.common.lines import HAS_BATTED, LINE_KEY, season_lines
from rosterlake.sources.catalog import Catalog

# SQL predicates on the transaction type.
IS_ADD = "transaction_type IN ('add', 'add (C)')"
IS_CUT = "transaction_type IN ('cut', 'cut (C)')"
IS_MOVE = "transaction_type = 'move'"
IS_RAISE = "transaction_type = 'increase'"

# Placeholder team for unowned players.
FREE_AGENT = {"team_id": -999, "team_name": "FA"}

# Sentinel start date for the interval before a player's first transaction.
BEFORE_FIRST_TRANSACTION = date(1901, 1, 1)

LOG_ORDER = ("transaction_time", "transaction_id")
IS_VALID = (
    "NOT (fantasy_id IS NULL OR transaction_type IS NULL OR transaction_time IS NULL)"
)


def with_transaction_time(log: DataFrame) -> DataFrame:
    """Add the parsed ``transaction_time`` and rename ``player_id`` to ``fantasy_id``."""
    parsed = log.withColumn("transaction_time", parse_log_timestamp("transaction_date"))
    return parsed.withColumnRenamed("player_id", "fantasy_id")


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Keep rows with a player id, a type and a parseable timestamp, without deduplicating."""
    return with_transaction_time(log).filter(IS_VALID)


def valid_transactions(log: DataFrame) -> DataFrame:
    """Return deduplicated valid transactions without the name columns."""
    columns = (
        "fantasy_id",
        *LOG_ORDER,
        "transaction_type",
        "team_id",
        "salary",
        "trade_id",
    )
    return filter_valid_rows(log).selectExpr(*columns).distinct()


def with_cuts_applied(transactions: DataFrame) -> DataFrame:
    """Set team to null and salary to 0 on cuts, so each row holds the post-transaction state."""
    return transactions.withColumns(
        {
            "team_id": expr(f"if({IS_CUT}, NULL, team_id)"),
            "team_name": expr(f"if({IS_CUT}, NULL, team_name)"),
            "salary": expr(f"if({IS_CUT}, 0, salary)"),
        }
    )


def roster_states(log: DataFrame) -> DataFrame:
    """Return each player's state as of each transaction time. A null team means free agent."""
    latest = latest_per_key(
        filter_valid_rows(log), ["fantasy_id", "transaction_time"], ["transaction_id"]
    )
    return with_cuts_applied(latest)


def final_states(log: DataFrame) -> DataFrame:
    """Return each player's latest state. A null team means free agent."""
    return with_cuts_applied(
        latest_per_key(filter_valid_rows(log), ["fantasy_id"], LOG_ORDER)
    )


def in_log_order(transactions: DataFrame) -> OrderedRows:
    """Order transactions per player. The input must be valid and deduplicated."""
    return OrderedRows(transactions, ["fantasy_id"], LOG_ORDER)


def states_in_order(log: DataFrame) -> OrderedRows:
    """Return roster states ordered by transaction time per player."""
    state_key = ["fantasy_id", "transaction_time"]
    return OrderedRows(
        roster_states(log), state_key[:1], state_key[1:], identity=state_key
    )


def with_previous_owner(log: DataFrame) -> DataFrame:
    """Return deduplicated valid transactions with ``previous_team_id``, null if unowned before."""
    neighbours = in_log_order(
        valid_transactions(log).withColumn(
            "holder", expr(f"if({IS_CUT}, NULL, team_id)")
        )
    ).with_neighbours("holder")
    return neighbours.withColumn("previous_team_id", col("previous.holder"))


def get_ownership_history(log: DataFrame) -> DataFrame:
    """Return roster states with only the columns needed to enrich box score lines."""
    return roster_states(log).selectExpr(
        "fantasy_id", "transaction_time", "team_id", "team_name", "salary"
    )


def with_roster_state(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add the team and salary for each line's ``fantasy_id`` as of its ``game_time``."""
    states = history.withColumnRenamed("transaction_time", "game_time")
    id_columns = [name for name in (*LINE_KEY, "line_id") if name in lines.columns]
    return as_of_join(lines, states, "fantasy_id", "game_time", id_columns)


def with_owner(
    lines: DataFrame, history: DataFrame, player_universe: DataFrame
) -> DataFrame:
    """Add the primary fantasy id and roster state at game time. A null team means free agent."""
    return with_roster_state(with_fantasy_id(lines, player_universe), history)


def lines_with_holder(catalog: Catalog) -> DataFrame:
    """Load the latest scored lines that have a game time, with the roster state as of that time."""
    lines = season_lines(catalog.read("box_score")).selectExpr(
        *LINE_KEY,
        "game_time",
        "season",
        f"{HAS_BATTED} AS has_batted",
        "pitching_innings_pitched",
        "batting_points",
        "pitching_points",
        "total_points",
    )
    history = get_ownership_history(catalog.read("league_transactions"))
    return with_owner(lines, history, catalog.read("player_universe"))
