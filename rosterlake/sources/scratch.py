"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rosterlake.session import is_local
from rosterlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Scratch:
    """Manages temporary directories in shared storage, deleting only those it created.

    They are deleted on ``release``, at the end of a ``with`` block, or on application exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._removers: list[Callable[[], None]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.release()

    def folder(self) -> str:
        path = (
            f"{_get_scratch_root(self.spark).rstrip('/')}/rosterlake-{uuid.uuid4().hex}"
        )
        self._removers.append(files.make_temporary_folder(self.spark, path))
        return path

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to a new scratch directory and read it back.

        This truncates the lineage in a way that survives executor loss, and gives Spark accurate
        size statistics for choosing join strategies.
        """
        path = f"{self.folder()}/rows"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``materialize``, but also return the metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return (
            self.materialize(rows.observe(observation, *metric_columns)),
            observation.get,
        )

    def release(self, keep_last: int = 0) -> None:
        """Delete the directories created so far, except for the most recent ``keep_last``."""
        while len(self._removers) > keep_last:
            self._removers.pop(0)()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted on application exit."""
    return Scratch(spark).folder()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` until application exit and read it in ``spark`` or its own session."""
    return Scratch(spark or rows.sparkSession).materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the metrics observed during the write."""
    return Scratch(rows.sparkSession).measured(rows, **metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if is_local(spark):
        return f"file:{Path(tempfile.gettempdir()).as_posix()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
