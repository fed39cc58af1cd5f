"""Joins that handle skewed join keys.

The only forced broadcast is of a table with a fixed row limit. Elsewhere, Spark broadcasts a side
that is below its auto-broadcast threshold and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
)

from rosterlake.functions.dates import epoch_seconds

_INTERVALS_PER_BIN = 16
_MAX_BINS = 1 << 16
_MAX_GRIDS = 100_000


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on non-null keys in a way that lets adaptive query execution (AQE) split hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. A plain join to a table just grouped by the same key violates the
    first condition. A null-safe join partitions on derived keys, which satisfies both.
    """
    return _join_null_safe(rows, table.dropna(subset=list(on)), on, how)


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Left join to a table that may be skewed on the join key.

    Spark can split only the left side of a left join but either side of an inner join, so matched
    and unmatched rows are computed separately. Non-key columns present on both sides get the
    suffixes ``_x`` and ``_y``.
    """
    common_cols = [
        name for name in rows.columns if name in table.columns and name not in on
    ]
    rows = rows.withColumnsRenamed({name: f"{name}_x" for name in common_cols})
    table = table.withColumnsRenamed({name: f"{name}_y" for name in common_cols})
    join = _join_null_safe if match_nulls else lookup
    unmatched = join(rows, table.select(*on).distinct(), on, "left_anti")
    return join(rows, table, on, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def interval_join(
    facts: DataFrame, intervals: DataFrame, key: str, time: str, start: str, end: str
) -> DataFrame:
    """Left join each fact to all of its key's intervals with ``start <= time < end``.

    Intervals may overlap. Keys with few intervals are joined on the key alone. Each hot key gets a
    grid of time bins, with the bin count proportional to its interval count, and a fact is compared
    only with intervals that overlap its bin. Binning affects performance but never the result.
    """
    grids = broadcast(_build_bin_grids(intervals.dropna(subset=[key]), key, start))
    binned_facts = (
        facts.join(grids, key, "left")
        .withColumn("_cell", _bin_index(time))
        .drop("_grid")
    )
    binned_intervals = (
        intervals.filter(f"{start} < {end}")
        .join(grids, key, "left")
        .withColumn("_covered", explode(sequence(_bin_index(start), _bin_index(end))))
        .withColumnRenamed(key, "_key")
    )
    condition = expr(
        f"{key} = _key AND _cell = _covered AND {start} <= {time} AND {time} < {end}"
    )
    interval_cols = [name for name in intervals.columns if name != key]
    return binned_facts.join(binned_intervals, condition, "left").selectExpr(
        *facts.columns, *interval_cols
    )


def _join_null_safe(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in on}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _build_bin_grids(intervals: DataFrame, key: str, start: str) -> DataFrame:
    """Build a grid per hot key over the start times' 1.5 IQR fences, so outliers can't widen it."""
    hot_keys = (
        intervals.groupBy(key)
        .agg(
            expr(f"least(count(*) div {_INTERVALS_PER_BIN}, {_MAX_BINS}) AS cells"),
            percentile_approx(epoch_seconds(start), [0.25, 0.75], 100).alias("q"),
        )
        .filter("cells >= 8")
        .orderBy(desc("cells"), key)
        .limit(_MAX_GRIDS)
    )
    return hot_keys.selectExpr(
        key,
        """struct(
            q[0] - 1.5d * (q[1] - q[0]) AS origin,
            greatest(4 * (q[1] - q[0]) / cells, 1d) AS width,
            cells
        ) AS _grid""",
    )


def _bin_index(time: str) -> Column:
    """Return the bin index of ``time`` in ``_grid``, or 0 if the key has no grid."""
    raw_index = floor((epoch_seconds(time) - col("_grid.origin")) / col("_grid.width"))
    return greatest(least(raw_index, col("_grid.cells")), lit(0))
