"""Column profiling and type inference for the source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    get_json_object,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from rosterlake.functions.dates import month_start
from rosterlake.functions.names import quoted
from rosterlake.functions.scoring import STAT_COLUMNS
from rosterlake.functions.text import (
    is_null_marker,
    parse_decimal,
    parse_timestamp,
    null_if_marker,
)
from rosterlake.operators.quantiles import summarise_distribution
from rosterlake.operators.shaping import (
    union_by_name,
    literal_table,
    string_columns,
    value_counts,
)
from rosterlake.sources.catalog import open_lake, read_source

TYPED_SCHEDULE_TABLE = "stage/schedule_typed"

_KINDS = ("null", "null_word", "whole", "fraction", "time", "other")


def count_text_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count value frequencies for every string column, including columns of empty tables."""
    frequency_dfs = [
        value_counts(df, string_columns(df)).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    placeholder_rows = [
        (table, name, 0) for table, df in tables.items() for name in string_columns(df)
    ]
    schema = "table_name string, column_name string, frequency bigint"
    return union_by_name(
        [
            *frequency_dfs,
            literal_table(frequency_dfs[0].sparkSession, placeholder_rows, schema),
        ]
    )


def infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer string column types from counts by value kind, classifying each distinct value once."""
    decimal_value = parse_decimal("value")
    value_kind = (
        when(expr("value IS NULL"), "null")
        .when(is_null_marker("value"), "null_word")
        .when(decimal_value % 1 == 0, "whole")
        .when(decimal_value.isNotNull(), "fraction")
        .when(parse_timestamp("value").isNotNull(), "time")
        .otherwise("other")
    )
    kind_counts = [
        expr(f"sum(if(kind = '{kind}', frequency, 0)) AS {kind}_count")
        for kind in _KINDS
    ]
    non_null_count = "(whole_count + fraction_count + time_count + other_count)"
    inferred_type_expr = f"""CASE
        WHEN {non_null_count} = 0 THEN 'string'
        WHEN whole_count >= 0.99 * {non_null_count} THEN 'bigint'
        WHEN whole_count + fraction_count >= 0.99 * {non_null_count} THEN 'decimal'
        WHEN time_count >= 0.95 * {non_null_count} THEN 'timestamp'
        ELSE 'string'
    END"""
    return (
        count_text_frequencies(tables)
        .withColumn("kind", value_kind)
        .groupBy("table_name", "column_name")
        .agg(*kind_counts)
        .withColumn("best_type", expr(inferred_type_expr))
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type.

    Values that fail to cast become null and are preserved in the JSON column ``misfits``.
    """
    typed_columns = {}
    for name, inferred_type in (
        infer_column_types({"": df}).select("column_name", "best_type").collect()
    ):
        raw_column = quoted(name)
        decimal_value = parse_decimal(raw_column)
        typed_columns[name] = {
            "bigint": when(decimal_value % 1 == 0, decimal_value.cast("bigint")),
            "decimal": decimal_value,
            "timestamp": parse_timestamp(raw_column),
            "string": null_if_marker(raw_column),
        }[inferred_type]
    cast_failures = [
        when(isnull(typed_columns[name]), null_if_marker(quoted(name))).alias(name)
        for name in string_columns(df)
    ]
    cast_failures_json = nullif(to_json(struct(*cast_failures)), lit("{}"))
    return df.withColumns({**typed_columns, "misfits": cast_failures_json})


def schedule_typed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the schedule with every string column cast to its inferred type.

    Values that fail to cast are preserved in ``misfits`` and counted per column in the run log.
    """
    lake, catalog = open_lake(spark, data_dir, lake_dir)
    schedule = catalog.read("game_schedule")
    cast_failure_counts = {
        f"{name}_misfits": count(get_json_object("misfits", f"$.{name}"))
        for name in string_columns(schedule)
    }
    return lake.publish(
        TYPED_SCHEDULE_TABLE, cast_to_inferred_types(schedule), **cast_failure_counts
    )


def column_type_audit(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report counts by value kind and the inferred type for each string column in the game data."""
    table_names = ("box_score", "game_schedule")
    return infer_column_types(
        {name: read_source(spark, data_dir, name, lake_dir) for name in table_names}
    )


def text_profile(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Profile the league tables' string columns: non-null count, distinct count and mode."""
    table_names = ("league_transactions", "player_universe")
    tables = {
        name: read_source(spark, data_dir, name, lake_dir) for name in table_names
    }
    frequencies = count_text_frequencies(tables)
    non_null_frequency = "if(value IS NULL, NULL, frequency)"
    return frequencies.groupBy("table_name", "column_name").agg(
        expr(f"coalesce(sum({non_null_frequency}), 0) AS value_count"),
        expr("count(value) AS unique_count"),
        expr("min_by(value, struct(value IS NULL, -frequency, value)) AS top_value"),
        expr(f"max({non_null_frequency}) AS top_count"),
    )


def numeric_profile(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Profile each box score stat by load month, with exact quartiles."""
    keys = ["month", "column_name"]
    box_score = read_source(spark, data_dir, "box_score", lake_dir)
    lines = box_score.withColumn("month", month_start("partition_key"))
    raw_frequencies = value_counts(lines, STAT_COLUMNS, by=["month"])
    frequencies = raw_frequencies.groupBy(
        *keys, parse_decimal("value").alias("value")
    ).agg(expr("sum(frequency) AS frequency"))
    return summarise_distribution(
        frequencies, keys, {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    ).selectExpr(
        *keys,
        "value_count",
        "mean AS mean_value",
        "std AS std_value",
        "double(least) AS min_value",
        "q25",
        "q50",
        "q75",
        "double(greatest) AS max_value",
    )
