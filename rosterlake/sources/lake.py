"""Data lake storage for job output: tables, reports and the run log."""

import json
import logging
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rosterlake.operators.shaping import empty_table
from rosterlake.session import CODEGEN_METHOD_LIMIT_SETTINGS, tuned
from rosterlake.sources import files, scratch
from rosterlake.sources.keyed_table import KeyedTable
from rosterlake.sources.partitions import read_parquet, write_partitions

logger = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = (
    "run_id string, step string, status string, elapsed_seconds double, facts string"
)


class Lake:
    """Read and write access to a data lake for a single run.

    Tables are identified by their path relative to the root, starting with the layer: ``raw``,
    ``stage``, ``refined`` or ``live``. Rejected or flagged rows go to ``reports``, and run metrics
    and statuses to ``run_log``. If no root is given, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.is_scratch = root is None
        self.root = files.qualify_path(
            spark, root or scratch.create_scratch_folder(spark)
        ).rstrip("/")
        self.run_id = (
            f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        )
        self._started = time.monotonic()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return whether a full write of the table has been committed."""
        return files.is_complete(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If a schema is given, a missing table returns an empty DataFrame."""
        if schema is not None and not self.exists(table):
            return empty_table(self.spark, schema)
        return read_parquet(self.spark, self.path(table), schema=schema)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a whole table and read it back. ``sort_by`` sorts rows in partition files."""
        if partition_by:
            write_partitions(
                rows, self.path(table), [partition_by], replace="all", sort_by=sort_by
            )
        else:
            with tuned(self.spark, CODEGEN_METHOD_LIMIT_SETTINGS):
                rows.write.parquet(self.path(table), mode="overwrite")
        return self.read(table, rows.schema)

    def publish(self, table: str, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Like ``replace``, but also log the row count and metrics observed during the write."""
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = rows.observe(
            observation, expr("count(*) AS row_count"), *metric_columns
        )
        with self.step(table) as facts:
            published_df = self.replace(table, observed_df)
            facts.update(observation.get, column_names=rows.columns)
        return published_df

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the whole table."""
        write_partitions(
            rows, self.path(table), [partition_by], replace="written", sort_by=sort_by
        )
        return self.read(table, rows.schema)

    def keyed(
        self,
        table: str,
        keys: Sequence[str],
        schema: StructType,
        clustered: bool = False,
    ) -> KeyedTable:
        """Return a keyed table that supports upserts."""
        return KeyedTable(self.spark, self.path(table), keys, schema, clustered)

    def seeded(self, table: str, keys: Sequence[str], rows: DataFrame) -> KeyedTable:
        """Return a keyed table, initializing it with ``rows`` if it does not exist."""
        keyed_table = self.keyed(table, keys, rows.schema)
        if not keyed_table.exists():
            keyed_table.replace(rows)
        return keyed_table

    def report(self, name: str, rows: DataFrame) -> None:
        """Append rejected or flagged rows to a report partitioned by run ID."""
        rows.write.parquet(
            self.path(f"reports/{name}/run_id={self.run_id}"), mode="append"
        )

    def record(self, step: str, status: str = "succeeded", **facts: Any) -> None:
        """Add an entry to the run log."""
        entry = {
            "run_id": self.run_id,
            "step": step,
            "status": status,
            "elapsed_seconds": time.monotonic() - self._started,
            "facts": facts,
        }
        entry_json = json.dumps(entry, default=str)
        files.write_text(
            self.spark, self.path(f"run_log/{uuid.uuid4().hex}.json"), entry_json
        )
        logger.info("%s", entry_json)

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, Any]]:
        """Log the block's success or failure, with any metadata added to the yielded dict."""
        facts: dict[str, Any] = {}
        try:
            yield facts
        except Exception as error:
            self.record(name, "failed", error=str(error).partition("\n")[0], **facts)
            raise
        self.record(name, **facts)

    def run_log(self) -> DataFrame:
        """Read the log entries of all runs. The ``facts`` column is a JSON string."""
        return self.spark.read.schema(_RUN_LOG_SCHEMA).json(self.path("run_log"))
