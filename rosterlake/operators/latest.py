"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the single row with the highest ``version_cols`` per key, including null keys."""
    return top_n_per_key(df, keys, [desc(name) for name in version_cols], 1).drop(
        "place"
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the single row with the lowest ``version_cols`` per key, including null keys."""
    return top_n_per_key(
        df, keys, [asc_nulls_last(name) for name in version_cols], 1
    ).drop("place")


def latest_batch(df: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Return all rows with the maximum ``batch_col`` per key, or overall if ``keys`` is empty."""
    latest = df.groupBy(*keys).agg(F.max(batch_col).alias(batch_col))
    return df.join(latest, [*keys, batch_col], "left_semi")
