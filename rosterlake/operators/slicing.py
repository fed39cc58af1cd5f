"""Mitigate data skew by detecting hot keys and splitting them into range slices.

Slice boundaries are sampled, but they only affect partitioning, never results. They are collected
up front and embedded as literals, so they stay consistent across scans and task retries.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, when
from pyspark.sql.types import ArrayType, NumericType, StringType, TimestampNTZType

from rosterlake.functions.dates import epoch_seconds_sql
from rosterlake.sources.scratch import cached

# A hash filter keeps one in THINNING rows before sampling. The sample is sized so that each slice
# holds SAMPLES_PER_SLICE sampled rows and an average task holds SLICES_PER_TASK slices.
THINNING = 64
SAMPLES_PER_SLICE = 32
SLICES_PER_TASK = 4

_MAX_SAMPLES = 1_000_000


class HotKeySlicer:
    """Range-partition each hot key into slices by sort order, with nulls last.

    A key is hot if it would fill half of an average shuffle task. ``identity`` lists the columns
    that uniquely identify a row.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        identity: Sequence[str],
        descending: bool = False,
    ):
        self._keys = list(keys)
        self._sign = -1 if descending else 1
        self._key_hash = f"xxhash64({', '.join(keys) or 0})"
        self._lead_hash = f"xxhash64({keys[0] if keys else 0})"
        sort_keys = _comparable_sort_keys(rows, order_by, nulls_first=descending)
        self._position = [self._key_hash, self._lead_hash, *sort_keys]
        aliased_exprs = [
            f"{expr} AS part{index}" for index, expr in enumerate(self._position)
        ]
        positions = _sample_by_hash(rows, identity).selectExpr(*aliased_exprs)
        self._position_type = positions.schema.toNullable()
        self._cuts = _cuts(_collect_sample(positions))

    @property
    def has_hot_keys(self) -> bool:
        return bool(self._cuts)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a ``_slice`` id that is non-decreasing in sort order for hot keys, otherwise null."""
        if not self._cuts:
            return rows.selectExpr("*", "int(NULL) AS _slice")
        hot_key_hashes = ", ".join(map(str, {boundary[0] for boundary in self._cuts}))
        is_hot = F.expr(f"{self._key_hash} IN ({hot_key_hashes})")
        return rows.withColumn("_slice", when(is_hot, self._cuts_passed * self._sign))

    def hot_rows(self, sliced: DataFrame) -> DataFrame:
        """Filter a sliced DataFrame to the rows with hot keys.

        The predicate on the first key column can be pushed below any join that adds the others.
        """
        lead_hashes = ", ".join(map(str, {boundary[1] for boundary in self._cuts}))
        return sliced.filter(
            f"{self._lead_hash} IN ({lead_hashes}) AND _slice IS NOT NULL"
        )

    def grouped(self, rows: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return the sliced rows and a window partitioned by key and slice.

        The repartition is explicit because Spark would skip the shuffle for rows that are already
        partitioned by key alone.
        """
        if not self._cuts:
            return rows, Window.partitionBy(*self._keys)
        return rows.repartition(*self._keys, "_slice"), Window.partitionBy(
            *self._keys, "_slice"
        )

    def last_slice(self) -> Column:
        """Return the highest slice id for each hot key, assuming ascending order."""
        last_slice_by_key = {
            boundary[0]: slice_id
            for slice_id, boundary in enumerate(self._cuts, start=1)
        }
        map_entries = ", ".join(
            f"{key_hash}L, {slice_id}"
            for key_hash, slice_id in last_slice_by_key.items()
        )
        return F.expr(f"map({map_entries})[{self._key_hash}]")

    @cached_property
    def _cuts_passed(self) -> Column:
        """The number of slice boundaries at or before each row, found by binary search."""
        boundaries_sql = ", ".join(
            f"struct({', '.join(map(_sql_literal, boundary))})"
            for boundary in self._cuts
        )
        boundaries = F.expr(f"array({boundaries_sql})").cast(
            ArrayType(self._position_type)
        )
        position = F.expr(f"struct({', '.join(self._position)})")

        def search_step(count: Column, stride: Column) -> Column:
            candidate = count + stride
            return when(
                get(boundaries, candidate - 1) <= position, candidate
            ).otherwise(count)

        strides = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        return aggregate(lit(strides), lit(0), search_step)


def _comparable_sort_keys(
    rows: DataFrame, order_by: Sequence[str], nulls_first: bool
) -> list[str]:
    """Build sort keys that compare identically in Python and SQL.

    Stops at the first column that is not a numeric, timestamp or string type.
    """
    sort_keys = []
    for name in order_by:
        dtype = rows.schema[name].dataType
        if isinstance(dtype, NumericType):
            value = name
        elif isinstance(dtype, TimestampNTZType):
            value = epoch_seconds_sql(name, "decimal(20, 6)")
        elif isinstance(dtype, StringType):
            value = f"binary({name})"
        else:
            break
        sort_keys += [
            f"{name} IS NOT NULL" if nulls_first else f"{name} IS NULL",
            value,
        ]
    return sort_keys


def _sample_by_hash(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Sample rows by hashing their identity columns.

    Unlike ``sample``, a hash predicate is pushed down to the scan, which also reduces shuffle size.
    """
    return rows.filter(f"pmod(xxhash64({', '.join(identity)}), {THINNING}) = 0")


def _collect_sample(positions: DataFrame) -> list[tuple]:
    num_partitions = int(
        positions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = min(
        SAMPLES_PER_SLICE * SLICES_PER_TASK * num_partitions, _MAX_SAMPLES
    )
    with cached(positions):
        return positions.sample(
            sample_size / max(positions.count(), sample_size), seed=0
        ).collect()


def _cuts(sample: list[tuple]) -> list[tuple]:
    """Return the start of every slice after the first, for keys that fill at least two slices."""
    boundaries = []
    for _, group in groupby(sorted(sample), key=lambda position: position[0]):
        positions = list(group)
        num_slices = len(positions) // SAMPLES_PER_SLICE
        boundaries.extend(
            positions[index * len(positions) // num_slices]
            for index in range(1, num_slices)
        )
    return boundaries


def _sql_literal(value: object) -> str:
    if isinstance(value, bytes | bytearray):
        return f"X'{value.hex()}'"
    return "NULL" if value is None else str(value)
