"""Skew-safe window functions that avoid sorting a hot key in a single task.

``Window.partitionBy(player)`` sends every row of the most frequent player to one task. This module
range-partitions a hot key's rows into slices by sort order. Windows run within each slice, and a
second window over only one or two rows per slice propagates values across slice boundaries. All
other keys use a single ordinary window. Results are exact in both cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import latest_per_key
from rosterlake.operators.shaping import union_by_name
from rosterlake.operators.slicing import HotKeySlicer

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class OrderedRows:
    """Window operations over rows ordered within each key, with nulls last.

    The input is sampled eagerly on construction. ``identity`` lists the columns that uniquely
    identify a row and defaults to the last ``order_by`` column.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
        identity: Sequence[str] = (),
    ):
        self._slicing = HotKeySlicer(
            rows, keys, order_by, identity or order_by[-1:], descending
        )
        self._rows = self._slicing.sliced(rows)
        self._keys = list(keys)
        self._order = [
            (desc_nulls_last if descending else asc_nulls_last)(n) for n in order_by
        ]

    def with_neighbours(self, *columns: str) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs containing ``columns``.

        They are null for a key's first and last row, respectively. The ordering must have no ties.
        """
        payload = struct(*columns)
        rows, slice_window = self._slicing.grouped(self._rows)
        window = slice_window.orderBy(*self._order)
        linked = rows.withColumns(
            {
                "previous": lag(payload).over(window),
                "following": lead(payload).over(window),
            }
        )
        if not self._slicing.has_hot_keys:
            return linked.drop("_slice")

        is_boundary = "_slice IS NOT NULL AND (previous IS NULL OR following IS NULL)"
        key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        boundary_rows = linked.filter(is_boundary).withColumns(
            {
                "previous": coalesce("previous", lag(payload).over(key_window)),
                "following": coalesce("following", lead(payload).over(key_window)),
            }
        )
        return (
            linked.filter(f"NOT ({is_boundary})")
            .unionByName(boundary_rows)
            .drop("_slice")
        )

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 1-based row number within each key. Ties are broken arbitrarily."""
        rows = self._rows.withColumn("_before", lit(0).cast("bigint"))
        if self._slicing.has_hot_keys:
            preceding = (
                Window.partitionBy(*self._keys)
                .orderBy("_slice")
                .rowsBetween(_FIRST, -1)
            )
            sizes = (
                self._slicing.hot_rows(self._rows)
                .groupBy(*self._keys, "_slice")
                .count()
            )
            offsets = sizes.withColumn("_before", F.sum("count").over(preceding)).drop(
                "count"
            )
            rows = union_by_name([rows, offsets.filter("_before > 0")])
        rows, slice_window = self._slicing.grouped(rows)
        # Each slice's offset row sorts first and holds the row count of all preceding slices.
        running_window = slice_window.orderBy(
            desc("_before"), *self._order
        ).rowsBetween(_FIRST, 0)
        offset = greatest(first("_before").over(running_window) - 1, lit(0))
        row_number = F.row_number().over(running_window) + offset
        return (
            rows.withColumn(name, row_number)
            .filter("_before = 0")
            .drop("_slice", "_before")
        )

    def with_running_sums(self, **measures: Column) -> DataFrame:
        """Add each measure's running sum as ``<name>`` and its per-key total as ``<name>_overall``.

        Tied rows are accumulated one at a time, in arbitrary order.
        """
        rows = self._rows.withColumns({**measures, "_side": lit(0)})
        if self._slicing.has_hot_keys:
            rows = union_by_name([rows, self._other_slices(rows, list(measures))])
        rows, slice_window = self._slicing.grouped(rows)
        running_window = slice_window.orderBy("_side", *self._order).rowsBetween(
            _FIRST, 0
        )
        full_window = running_window.rowsBetween(_FIRST, _LAST)
        sums = {name: F.sum(name).over(running_window) for name in measures}
        totals = {f"{name}_overall": F.sum(name).over(full_window) for name in measures}
        return (
            rows.withColumns(sums | totals).filter("_side = 0").drop("_slice", "_side")
        )

    def _other_slices(self, rows: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Build two subtotal rows per slice, for all preceding and all following slices."""
        preceding = Window.partitionBy(*self._keys).rowsBetween(_FIRST, -1)
        frames = {-1: preceding.orderBy("_slice"), 1: preceding.orderBy(desc("_slice"))}
        subtotals = [
            struct(
                lit(side).alias("_side"),
                *[F.sum(n).over(frame).alias(n) for n in measures],
            )
            for side, frame in frames.items()
        ]
        return (
            rows.filter("_slice IS NOT NULL")
            .groupBy(*self._keys, "_slice")
            .agg(*[F.sum(name).alias(name) for name in measures])
            .withColumn("sides", array(*subtotals))
            .select(*self._keys, "_slice", inline("sides"))
        )


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_col: str, name: str
) -> DataFrame:
    """Rank rows within each key by descending score. As in SQL ``RANK``, ties share a rank."""
    score_counts = rows.groupBy(*keys, score_col).agg(count("*").alias("tied"))
    ordered = OrderedRows(score_counts, keys, [score_col], descending=True)
    ranks = ordered.with_running_sums(at_least=col("tied")).selectExpr(
        *keys, score_col, f"at_least - tied + 1 AS {name}"
    )
    return lookup(rows, ranks, [*keys, score_col])


def with_prior_sums(
    probes: DataFrame, events: DataFrame, key: str, time: str, identity: Sequence[str]
) -> DataFrame:
    """Add to each probe row the sums of the value columns of its key's strictly earlier events.

    Sums are 0 if there are no earlier events. Probes and events are unioned and sorted rather than
    joined. Together, the ``identity`` columns must uniquely identify the rows of each input.
    """
    measures = [name for name in events.columns if name not in (key, time, *identity)]
    rows = union_by_name(
        [probes.withColumn("_event", lit(0)), events.withColumn("_event", lit(1))]
    ).withColumn("_id", xxhash64(*identity))
    running_sums = OrderedRows(rows, [key], [time, "_event", "_id"]).with_running_sums(
        **{name: col(name) for name in measures}
    )
    sum_exprs = [f"coalesce({name}, 0) AS {name}" for name in measures]
    return running_sums.filter("_event = 0").selectExpr(*probes.columns, *sum_exprs)


def as_of_join(
    facts: DataFrame, states: DataFrame, key: str, time: str, identity: Sequence[str]
) -> DataFrame:
    """Left join each fact to its key's latest state at or before the fact's time.

    ``states`` must have at most one row per key and time, both non-null, and ``identity`` must
    uniquely identify facts. Facts and states are unioned and sorted rather than joined pairwise, so
    the cost stays linear for a key that is hot on both sides.
    """
    payload = ", ".join(name for name in states.columns if name not in (key, time))
    changes = states.selectExpr(
        key,
        time,
        f"struct({payload}) AS _state",
        "0 AS _fact",
        f"xxhash64({key}, {time}) AS _id",
    )
    probes = facts.selectExpr(
        "*", "1 AS _fact", f"xxhash64({', '.join(identity)}) AS _id"
    )
    rows = union_by_name([probes, changes])
    slicer = HotKeySlicer(rows, [key], [time, "_fact", "_id"], identity=["_id"])

    rows = slicer.sliced(rows)
    if slicer.has_hot_keys:
        rows = union_by_name([rows, _initial_slice_states(changes, slicer, key, time)])
    rows, slice_window = slicer.grouped(rows)
    # Initial states have a null time and sort first. So do null-time facts, which get no state.
    running_window = slice_window.orderBy(time, "_fact").rowsBetween(_FIRST, 0)
    latest_state = last("_state", ignorenulls=True).over(running_window)
    merged = rows.withColumn("_state", when(col(time).isNotNull(), latest_state))
    return merged.filter("_fact = 1").selectExpr(*facts.columns, "_state.*")


def _initial_slice_states(
    changes: DataFrame, slicer: HotKeySlicer, key: str, time: str
) -> DataFrame:
    """Return the latest state from the preceding slices for each slice of a hot key."""
    sliced = slicer.sliced(changes).filter("_slice IS NOT NULL")
    next_changed_slice = lead("_slice").over(Window.partitionBy(key).orderBy("_slice"))
    return (
        latest_per_key(sliced, [key, "_slice"], [time])
        .withColumn("_until", coalesce(next_changed_slice, slicer.last_slice()))
        .filter("_slice < _until")
        .selectExpr(key, "_state", "explode(sequence(_slice + 1, _until)) AS _slice")
    )
