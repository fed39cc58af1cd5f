"""Stratified training shards that each preserve the source distribution of the corpus.

Rows are ranked within each source in a seeded random order. Sorting all rows by fractional rank
(rank divided by source size) interleaves the sources evenly, so any contiguous range has the same
source distribution as the corpus. Shards are equal-sized ranges of this global order.

Ranks are computed on hashes alone, bucketed by hash range (``cell``), so a large source is never
sorted in a single task. The rank determines each row's range partition (``stretch``), and the full
rows are then shuffled directly to that partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rosterlake.functions.names import quoted
from rosterlake.llm.columns import group_key
from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize

_BUCKETS_PER_RANGE = 2
_DUPLICATES_PER_BATCH = 1024


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, strata: Sequence[str] = ("source",)
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The order depends only on the seed and the row values.
    Nulls and texts of any length are supported, and a null source forms its own stratum. Any number
    of duplicate rows are kept and distributed like distinct rows. If there are fewer rows than
    shards, some shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [col(quoted(name)) for name in df.columns]
    column_hashes = [xxhash64(column.cast("string")) for column in columns]
    hashed_df = df.select(
        struct(*columns).alias("row"),
        group_key(*strata).alias("stratum"),
        xxhash64(lit(seed), *column_hashes).alias("draw"),
    )
    hash_bucket = _bucket_index(
        _hash_to_unit_interval(col("draw")), num_partitions * _BUCKETS_PER_RANGE
    )
    with Scratch(df.sparkSession) as scratch:
        hashed_df, row_hashes = _salt_duplicates(hashed_df, num_partitions, scratch)
        runs = _split_into_runs(
            row_hashes.withColumn("cell", hash_bucket), num_partitions, seed
        )

    partition_sizes = dict(runs.groupBy("stretch").agg(F.sum("rows")).collect())
    *offsets, total_rows = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[stretch]"
    )
    run_window = Window.partitionBy("stretch", "stratum", "cell").orderBy("draw")
    partition_window = Window.partitionBy("stretch").orderBy(
        "fraction", "stratum", "draw"
    )
    sharded_df = (
        hashed_df.withColumn("cell", hash_bucket)
        .join(runs, ["stratum", "cell"])
        .filter("draw BETWEEN first_draw AND last_draw")
        .repartitionById(num_partitions, "stretch")
        .withColumn("rank", col("first_rank") + rank().over(run_window) - 1)
        .withColumn("fraction", _fractional_rank(seed))
        .withColumn(
            "position", partition_offset + row_number().over(partition_window) - 1
        )
        .withColumn(
            "shard", expr(f"int(position * {shards} div {max(total_rows, 1)}L)")
        )
    )
    slot = expr(f"position - (shard * {total_rows}L + {shards - 1}) div {shards}")
    return sharded_df.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory and return the written rows.

    Shard ``n`` is stored in partition ``shard=n``. Its files, sorted by name, are in slot order.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _salt_duplicates(
    hashed_df: DataFrame, num_partitions: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Give each duplicate its own ``draw`` hash and return the result with and without ``row``.

    Duplicates are indistinguishable, so they are collapsed to a count before the shuffle and then
    exploded back into numbered copies, in batches distributed across partitions.
    """
    row_hashes = scratch.materialize(hashed_df.drop("row"))
    duplicate_hashes, metrics = scratch.measured(
        row_hashes.groupBy("draw").count().filter("count > 1").select("draw"),
        draws=count("*"),
    )
    if not metrics["draws"]:
        return hashed_df, row_hashes
    duplicates = lookup(hashed_df, duplicate_hashes, ["draw"], "left_semi")
    duplicate_counts = materialize(duplicates.groupBy(*hashed_df.columns).count())
    salted_df = (
        duplicate_counts.selectExpr(
            "*", f"explode(sequence(1L, count, {_DUPLICATES_PER_BATCH}L)) AS first"
        )
        .repartition(num_partitions, "draw", "first")
        .withColumn("last", least(col("first") + _DUPLICATES_PER_BATCH - 1, "count"))
        .withColumn("copy", explode(sequence("first", "last")))
        .withColumn("draw", xxhash64("draw", "copy"))
    )

    def replace_duplicates(df: DataFrame) -> DataFrame:
        unique_df = lookup(df, duplicate_counts.select("draw"), ["draw"], "left_anti")
        return unique_df.union(salted_df.select(*df.columns))

    return replace_duplicates(hashed_df), replace_duplicates(row_hashes)


def _split_into_runs(
    row_hashes: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Split the hashes of each stratum and bucket into runs that each map to one partition."""
    stratum_window = Window.partitionBy("stratum")
    bucket_counts = (
        row_hashes.groupBy("stratum", "cell")
        .count()
        .withColumn(
            "before", F.sum("count").over(stratum_window.orderBy("cell")) - col("count")
        )
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
    )
    bucket_window = Window.partitionBy("stratum", "cell").orderBy("draw")
    return materialize(
        row_hashes.join(bucket_counts, ["stratum", "cell"])
        .withColumn("rank", col("before") + rank().over(bucket_window) - 1)
        .withColumn("stretch", _bucket_index(_fractional_rank(seed), num_partitions))
        .groupBy("stratum", "cell", "stretch", "stratum_rows")
        .agg(
            F.min("draw").alias("first_draw"),
            F.max("draw").alias("last_draw"),
            F.min("rank").alias("first_rank"),
            count("*").alias("rows"),
        )
    )


def _fractional_rank(seed: int) -> Column:
    """Return the fractional rank, offset per stratum so tiny strata don't all cluster at 0.5."""
    offset = _hash_to_unit_interval(xxhash64(lit(seed), "stratum"))
    return (col("rank") + offset) / col("stratum_rows")


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1], preserving order."""
    return hash_col / 2.0**64 + 0.5


def _bucket_index(fraction: Column, num_buckets: int) -> Column:
    return least(floor(fraction * num_buckets), lit(num_buckets - 1)).cast("int")
