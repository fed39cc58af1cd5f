"""Exact summary statistics from value frequencies, without collecting each group's values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rosterlake.operators.ordered import OrderedRows
from rosterlake.sources.scratch import materialize


def summarise_distribution(
    frequencies: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics per key, given one row per ``value`` with its ``frequency``.

    The result has ``value_count``, ``total``, ``mean``, the sample standard deviation ``std``,
    ``least``, ``greatest`` and the named quantiles, linearly interpolated between sorted values.
    Null values are not counted; a key with only null values gets null statistics.
    """
    value_counts = frequencies.withColumn(
        "frequency", expr("if(value IS NULL, 0, frequency)")
    )
    cumulative = OrderedRows(
        materialize(value_counts), keys, ["value"]
    ).with_running_sums(
        reached=col("frequency"),
        amount=expr("value * cast(frequency AS decimal(16, 0))"),
    )
    mean = "try_divide(double(amount_overall), reached_overall)"
    sum_squares = (
        f"if(count(value) > 1, sum(frequency * pow(double(value) - {mean}, 2)), 0)"
    )
    return cumulative.groupBy(*keys).agg(
        expr("sum(frequency) AS value_count"),
        expr("max(amount_overall) AS total"),
        expr(f"max({mean}) AS mean"),
        expr(
            f"if(sum(frequency) > 1, sqrt({sum_squares} / (sum(frequency) - 1)), NULL) AS std"
        ),
        expr("min(value) AS least"),
        expr("max(value) AS greatest"),
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
    )


def _quantile(probability: float) -> Column:
    position = f"{probability} * (reached_overall - 1)"
    lower = f"min(if(reached > floor({position}), double(value), NULL))"
    upper = f"min(if(reached > ceil({position}), double(value), NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * double(max({position} % 1))")
