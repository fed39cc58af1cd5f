"""Increase parallelism when the input is only a few small files.

Spark sizes tasks by bytes, which suits large inputs, so their query plans are left unchanged.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from rosterlake.sources import files

# Spark's minimum file split size, which applies however expensive the rows are to parse, and its
# target partition size after a shuffle.
_MIN_SPLIT_BYTES = 4 << 20
_TYPICAL_TASK_BYTES = 64 << 20

# The smallest input that justifies a task, and the most files whose sizes are worth looking up.
_MIN_PARTITION_BYTES = 64 << 10
_MAX_FILES = 32


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the input file splits would use at most half of the cores."""
    size = get_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        size is None
        or cores < 2
        or not _MIN_PARTITION_BYTES <= size <= _MIN_SPLIT_BYTES * cores // 2
    ):
        return df
    return df.repartition(min(cores, size // _MIN_PARTITION_BYTES + 1), *keys)


def get_parallel_write_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that run a rebalanced write on all cores; opening files is its main cost."""
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    size = get_input_bytes(df)
    num_writers = min(df.sparkSession.sparkContext.defaultParallelism, _MAX_FILES)
    if size is not None and size < _TYPICAL_TASK_BYTES * num_writers:
        partition_bytes = max(size // num_writers, _MIN_SPLIT_BYTES // 2)
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            partition_bytes
        )
    return settings


def get_input_bytes(df: DataFrame) -> int | None:
    """Return the total input size in bytes, or None for a stream, no files or too many files."""
    if df.isStreaming or not 0 < files.count_input_files(df) <= _MAX_FILES:
        return None
    return sum(files.size(df.sparkSession, unquote(path)) for path in df.inputFiles())
