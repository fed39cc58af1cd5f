"""Transaction log quality checks: name conflicts, invalid sequences and league site mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, expr

from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.plans.common.log import (
    IS_ADD,
    IS_CUT,
    IS_MOVE,
    IS_RAISE,
    final_states,
    with_transaction_time,
    with_previous_owner,
)
from rosterlake.sources.catalog import read_source, read_sources


def find_name_conflicts(log: DataFrame) -> DataFrame:
    """Return team ID and name pairs where the team has multiple names or the name is shared."""
    team_name_pairs = (
        with_transaction_time(log.dropna(subset=["team_id", "team_name"]))
        .groupBy("team_id", "team_name")
        .agg(
            expr("min(transaction_time) AS first_seen"),
            expr("max(transaction_time) AS last_seen"),
        )
    )
    names_per_team = team_name_pairs.groupBy("team_id").agg(
        expr("count(*) AS names_of_team")
    )
    teams_per_name = team_name_pairs.groupBy("team_name").agg(
        expr("count(*) AS teams_of_name")
    )
    outgoing_counts = log.groupBy(expr("from_team AS team_name")).agg(
        expr("count(DISTINCT transaction_id) AS giving_rows")
    )
    with_counts = lookup(
        lookup(team_name_pairs, names_per_team, ["team_id"]),
        teams_per_name,
        ["team_name"],
    )
    conflicts = with_counts.filter("names_of_team > 1 OR teams_of_name > 1")
    return lookup(conflicts, outgoing_counts, ["team_name"]).selectExpr(
        "team_id",
        "team_name",
        "names_of_team",
        "teams_of_name",
        "first_seen",
        "last_seen",
        "coalesce(giving_rows, 0) AS giving_rows",
    )


def find_inconsistent_transactions(log: DataFrame) -> DataFrame:
    """Return valid rows that conflict with the player's prior ownership, with a ``problem`` code."""
    problem_expr = f"""CASE
        WHEN previous_team_id IS NULL THEN if({IS_CUT} OR {IS_MOVE} OR {IS_RAISE}, 'not_held', NULL)
        WHEN {IS_ADD} THEN 'add_while_held'
        WHEN ({IS_CUT} OR {IS_RAISE}) AND team_id != previous_team_id THEN 'wrong_team'
        WHEN {IS_MOVE} AND team_id = previous_team_id THEN 'move_to_self'
    END"""
    classified = with_previous_owner(log).selectExpr(
        "transaction_id",
        "fantasy_id",
        "transaction_time",
        "transaction_type",
        "team_id",
        "previous_team_id",
        f"{problem_expr} AS problem",
    )
    return classified.filter("problem IS NOT NULL")


def find_roster_mismatches(log: DataFrame, player_search: DataFrame) -> DataFrame:
    """Return players whose final team or salary in the log differs from the league site."""
    log_rosters = (
        final_states(log)
        .filter("team_id IS NOT NULL")
        .selectExpr("fantasy_id", "team_id AS log_team_id", "salary AS log_salary")
    )
    site_players = player_search.dropna(subset=["playerid", "teamid"])
    site_rosters = top_n_per_key(
        site_players, ["playerid"], ["teamid", desc_nulls_last("cost")], 1
    ).selectExpr(
        "playerid AS fantasy_id", "teamid AS site_team_id", "cost AS site_cost"
    )
    difference_expr = """CASE
        WHEN site_team_id IS NULL THEN 'only_in_log'
        WHEN log_team_id IS NULL THEN 'only_on_site'
        WHEN log_team_id != site_team_id THEN 'other_team'
        WHEN NOT (log_salary <=> site_cost) THEN 'other_salary'
    END"""
    compared = log_rosters.join(site_rosters, "fantasy_id", "full").selectExpr(
        "fantasy_id",
        f"{difference_expr} AS difference",
        "log_team_id",
        "log_salary",
        "site_team_id",
        "site_cost",
    )
    return compared.filter("difference IS NOT NULL")


def team_name_conflicts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find renamed teams and shared names, which make the ledger's lookup by name ambiguous."""
    return find_name_conflicts(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )


def transaction_sequence_audit(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Flag transactions that are inconsistent with the player's prior ownership."""
    return find_inconsistent_transactions(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )


def roster_reconciliation(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile rosters derived from the log with the league site and return the mismatches."""
    log, player_search = read_sources(
        spark, data_dir, "league_transactions", "player_search", lake_dir=lake_dir
    )
    return find_roster_mismatches(log, player_search)
