"""Operators that reshape DataFrames or convert column types without filtering rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, inline, lit, struct
from pyspark.sql.types import StructType

from rosterlake.functions.names import quoted
from rosterlake.functions.text import format_iso_timestamp, null_if_marker


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter("false")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the query plan to avoid starting a Python worker."""
    literals = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(literals.cast(f"array<struct<{schema}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    The optimizer inlines a regular column's expression into every filter and lambda that references
    it, which can re-parse a payload for each element. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def nullify_markers(rows: DataFrame) -> DataFrame:
    """Replace null markers with null in every string column."""
    return rows.withColumns(
        {name: null_if_marker(quoted(name)) for name in string_columns(rows)}
    )


def cast_to_strings(rows: DataFrame) -> DataFrame:
    """Cast every column to string, formatting timestamps as ISO 8601 and preserving nulls."""
    timestamps = {
        name: format_iso_timestamp(quoted(name))
        for name, dtype in rows.dtypes
        if dtype == "timestamp_ntz"
    }
    casts = [f"cast({name} AS string) AS {name}" for name in map(quoted, rows.columns)]
    return rows.withColumns(timestamps).selectExpr(*casts)


def value_counts(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each ``value`` per ``column_name`` in one scan, including nulls."""
    unpivoted = rows.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        count("*").alias("frequency")
    )
