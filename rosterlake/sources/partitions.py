"""Read and write Parquet tables partitioned by day or month."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.functions.dates import ALL_DAYS, DayRange
from rosterlake.functions.names import quoted
from rosterlake.session import tuned
from rosterlake.sources import files
from rosterlake.sources.parallelism import get_parallel_write_settings

_DAY_PREFIX = "partition_key="

# Write with enough shuffle partitions that each task has few open files, even for years of daily
# partitions. If a task reaches the open file limit, Spark falls back to sorting its remaining rows.
_MIN_SHUFFLE_PARTITIONS = 128
_MAX_OPEN_FILES = 32


def read_parquet(
    spark: SparkSession,
    *paths: str,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read Parquet files, resolving columns by name and filling missing columns with null.

    If no schema is given, the schemas of all files are merged.
    """
    reader = spark.read.options(**options)
    with limit_listing_parallelism(spark):
        if schema is None:
            return reader.parquet(*paths, mergeSchema=True)
        df = reader.schema(schema).parquet(*paths)
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    replace: Literal["all", "written"],
    sort_by: Sequence[str] = (),
) -> None:
    """Write a partitioned table, overwriting either all partitions or only those in ``df``.

    Rebalancing writes one file per small partition and splits large ones across tasks. Without
    ``sort_by``, rows are written unsorted: sorting by the partition columns would buffer all of a
    task's rows uncompressed, at many times the size that Spark uses to plan tasks.
    """
    spark = df.sparkSession
    min_partitions = max(_MIN_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    rebalanced_df = df.hint("rebalance", num_partitions, *partition_columns)
    if sort_by:
        rebalanced_df = rebalanced_df.sortWithinPartitions(*partition_columns, *sort_by)
    open_file_settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(min_partitions),
        "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    }
    overwrite_mode = "static" if replace == "all" else "dynamic"
    with tuned(spark, get_parallel_write_settings(df) | open_file_settings):
        writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_columns))


def get_day_partition_paths(
    spark: SparkSession, path: str, days: DayRange
) -> list[str]:
    """Return the partition paths for ``days``, or the table root if pruning does not apply."""
    if not files.exists(spark, path):
        return []
    names = set() if days == ALL_DAYS else files.list_child_names(spark, path)
    if not any(name.startswith(_DAY_PREFIX) for name in names):
        return [path]
    first = f"{_DAY_PREFIX}{days.first or date.min}"
    last = f"{_DAY_PREFIX}{days.last or date.max}"
    return [f"{path}/{name}" for name in sorted(names) if first <= name <= last]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core. Spark defaults to one per directory."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return tuned(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )
