"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rosterlake.operators.joins import lookup


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even when ids are null or duplicated."""
    return struct(col("doc_id"), xxhash64(encode_utf8()).alias("text_hash"))


def group_key(*columns: str) -> Column:
    """Serialize the given columns into a null-safe composite string key."""
    return to_json(F.array(*[col(name).cast("string") for name in columns]))


def left_join_by_key(
    df: DataFrame, join_key: Column, results_df: DataFrame
) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``key``. Unmatched rows get nulls.

    The key is computed before the join, so text used only for its hash is not shuffled.
    """
    result_cols = [name for name in results_df.columns if name != "key"]
    key_col = unique_column_name(df, "key")
    values_col = unique_column_name(df, "values")
    lookup_df = results_df.select(
        col("key").alias(key_col), struct(*result_cols).alias(values_col)
    )
    joined_df = lookup(df.withColumn(key_col, join_key), lookup_df, [key_col])
    return joined_df.withColumns(
        {name: col(values_col)[name] for name in result_cols}
    ).drop(key_col, values_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if several lambdas reference it."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(log n) passes with an associative function."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan_array(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind_once(values, scan_array)
