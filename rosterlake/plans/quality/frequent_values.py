"""Detect frequent column values (heavy hitters), such as placeholder ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, spark_partition_id

from rosterlake.operators.shaping import union_by_name
from rosterlake.sources.catalog import read_source

MONITORED_COLUMNS = {
    "box_score": ("player_id",),
    "league_transactions": ("player_id", "team_id", "from_team", "transaction_type"),
}

# At this sketch size the count error is under 0.1% of the rows, so a threshold of 0.75% keeps
# every value above 1% and none below 0.5%. Fewer than 200 values can meet the threshold.
_MAX_TRACKED_VALUES = 3000
_FREQUENCY_THRESHOLD = 0.0075
_MAX_REPORTED_VALUES = 200

# Merge per-task sketches into this many groups first, so that no single task reads them all.
_MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values with about 1% frequency or more per column, in one pass with fixed-size state."""
    string_df = df.selectExpr(*[f"string({name}) AS {name}" for name in columns])
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    merge_expr = f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})"
    return (
        unpivoted_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
            expr("count(*) AS value_count"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_estimate({merge_expr}, {_MAX_REPORTED_VALUES}) AS top"),
            expr("sum(value_count) AS value_count"),
        )
        .selectExpr(
            "* EXCEPT (top)", "inline(top) AS (frequent_value, estimated_count)"
        )
        .filter(f"estimated_count >= {_FREQUENCY_THRESHOLD} * value_count")
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find frequent players, teams and transaction types in large tables to detect skew cheaply."""
    frequent_values = union_by_name(
        find_frequent_values(
            read_source(spark, data_dir, table, lake_dir), columns
        ).withColumn("table_name", lit(table))
        for table, columns in MONITORED_COLUMNS.items()
    )
    return frequent_values.select(
        "table_name", "column_name", "frequent_value", "value_count", "estimated_count"
    )
