"""Not-null, uniqueness, accepted-value and relationship tests on the sources.

Each source is read once and pre-aggregated by the values under test. The tests run on these
aggregated rows, each of which represents ``row_count`` source rows.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rosterlake.functions.text import parse_log_timestamp, parse_timestamp
from rosterlake.operators.shaping import union_by_name
from rosterlake.plans.common.log import IS_ADD, IS_CUT, IS_MOVE, IS_RAISE
from rosterlake.session import run_concurrently
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.scratch import materialize


class Expectation(NamedTuple):
    """A named data quality test. ``verdicts`` has ``row_count`` and ``failed`` per group."""

    name: str
    table_name: str
    verdicts: DataFrame


def combinations(rows: DataFrame, *values: Column | str) -> DataFrame:
    """Materialize each distinct combination of ``values`` with its ``row_count``."""
    return materialize(rows.groupBy(*values).agg(expr("count(*) AS row_count")))


def expect_condition(rows: DataFrame, condition: Column) -> DataFrame:
    """Fail the rows for which the condition is false or null."""
    return rows.select("row_count", (~condition.eqNullSafe(True)).alias("failed"))


def expect_not_null(rows: DataFrame, column: Column) -> DataFrame:
    return expect_condition(rows, column.isNotNull())


def unique(rows: DataFrame, *keys: str) -> DataFrame:
    """Fail every row with a duplicate key. Keys containing a null pass."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in keys)
    return _sum_row_counts(rows, *keys).selectExpr(
        "row_count", f"row_count > 1 AND {keys_not_null} AS failed"
    )


def expect_foreign_key(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Fail the rows whose value does not occur in the parent's column. Nulls pass."""
    values = parent.selectExpr(
        f"{parent_column} AS {column}", "true AS found"
    ).distinct()
    joined_df = _sum_row_counts(rows, column).join(values, column, "left")
    return joined_df.selectExpr(
        "row_count", f"found IS NULL AND {column} IS NOT NULL AS failed"
    )


def build_source_expectations(
    read_table: Callable[[str], DataFrame],
) -> list[Expectation]:
    transaction_cols = "player_id", "transaction_type", "team_name", "from_team"
    source_specs = [
        (
            read_table("box_score"),
            "game_pk",
            "player_id",
            _has_timestamp(parse_timestamp("game_date")),
        ),
        (read_table("game_schedule"), "game_pk"),
        (
            read_table("league_transactions"),
            *transaction_cols,
            _has_timestamp(parse_log_timestamp("transaction_date")),
        ),
        (read_table("player_universe"), "fantasy_id", "pro_id"),
    ]
    box_score, schedule, transactions, players = run_concurrently(
        source_specs[0][0].sparkSession,
        *[partial(combinations, *spec) for spec in source_specs],
    )
    is_accepted_type = expr(f"{IS_ADD} OR {IS_CUT} OR {IS_MOVE} OR {IS_RAISE}")
    tests_by_table = {
        "box_score": {
            "box_player_not_null": expect_not_null(box_score, col("player_id")),
            "box_date_readable": expect_condition(box_score, col("is_dated")),
            "box_key_unique": unique(box_score, "game_pk", "player_id"),
            "box_game_known": expect_foreign_key(
                box_score, "game_pk", schedule, "game_pk"
            ),
            "box_player_known": expect_foreign_key(
                box_score, "player_id", players, "pro_id"
            ),
        },
        "game_schedule": {
            "schedule_game_not_null": expect_not_null(schedule, col("game_pk"))
        },
        "league_transactions": {
            "log_date_readable": expect_condition(transactions, col("is_dated")),
            "log_type_accepted": expect_condition(transactions, is_accepted_type),
            "log_player_known": expect_foreign_key(
                transactions, "player_id", players, "fantasy_id"
            ),
            "log_from_team_known": expect_foreign_key(
                transactions, "from_team", transactions, "team_name"
            ),
        },
        "player_universe": {
            "universe_id_unique": unique(players, "fantasy_id"),
            "universe_pro_id_unique": unique(players, "pro_id"),
        },
    }
    return [
        Expectation(name, table, results)
        for table, tests in tests_by_table.items()
        for name, results in tests.items()
    ]


def evaluate_expectations(expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation. Failures are reported, not raised, so every test runs."""
    counts = union_by_name(
        expectation.verdicts.select(
            lit(expectation.name).alias("test_name"),
            lit(expectation.table_name).alias("table_name"),
            expr("coalesce(sum(row_count), 0) AS checked_rows"),
            expr("coalesce(sum(if(failed, row_count, 0)), 0) AS failed_rows"),
        )
        for expectation in expectations
    )
    return counts.withColumn("passed", expr("failed_rows = 0"))


def data_quality_tests(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run the data quality tests on the four main sources and report failed row counts per test."""
    return evaluate_expectations(
        build_source_expectations(Catalog(spark, data_dir, lake_dir).read)
    )


def _sum_row_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(expr("sum(row_count) AS row_count"))


def _has_timestamp(timestamp: Column) -> Column:
    return timestamp.isNotNull().alias("is_dated")
