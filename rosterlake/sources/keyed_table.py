"""Atomic upserts on plain Parquet, with write cost proportional to the size of the change."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import BooleanType, StructField, StructType

from rosterlake.operators.latest import latest_per_key
from rosterlake.operators.shaping import empty_table
from rosterlake.sources import files

# Compact into a new snapshot after this many change sets to keep reads cheap.
CHANGE_SETS_PER_SNAPSHOT = 16

_MAX_RANGES = 32


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    Each write goes to a new versioned directory that is visible only once Spark commits it, so an
    interrupted write leaves either the old or the new version. Key comparison is null-safe. Assumes
    a single writer. A ``clustered`` table is sorted by key on write, which enables data skipping in
    ``read_matching``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.clustered = clustered

    def exists(self) -> bool:
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        live_paths = [f"{self.path}/{name}" for name in self._live_folders()]
        if not live_paths:
            return empty_table(self.spark, self.schema)
        snapshot_df = self.spark.read.schema(self.schema).parquet(live_paths[0])
        if len(live_paths) == 1:
            return snapshot_df

        changes_schema = StructType(
            [*self.schema, StructField("_removed", BooleanType())]
        )
        changes_df = self.spark.read.schema(changes_schema).parquet(*live_paths[1:])
        join_condition = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self.keys
        ]
        unchanged_df = snapshot_df.join(changes_df, join_condition, "left_anti")
        if len(live_paths) > 2:
            changes_df = latest_per_key(changes_df, self.keys, ["_metadata.file_path"])
        return unchanged_df.unionByName(
            changes_df.filter("NOT _removed").select(*self.schema.names)
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows that match ``rows`` on the first key, which must be an integer.

        A bounded number of range predicates covering those keys is pushed down to the Parquet scan.
        """
        key = self.keys[0]
        keys_df = rows.select(key).dropna()
        low, high = keys_df.agg(F.min(key), F.max(key)).first()
        if low is None:
            return empty_table(self.spark, self.schema)
        bucket = expr(f"{key} div {(high - low) // _MAX_RANGES + 1}L")
        ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        predicate = " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges
        )
        return self.read().filter(predicate).join(keys_df.distinct(), key, "left_semi")

    def replace(self, rows: DataFrame) -> int:
        """Replace the table's contents with a new snapshot and return its row count."""
        observation = Observation()
        self._write(rows.select(*self.schema.names), "snapshot", observation)
        return observation.get["rows"]

    def upsert(self, rows: DataFrame, removed: str = "false") -> None:
        """Insert or update rows by key. Keys must be unique within ``rows``.

        Rows matching the SQL predicate ``removed`` are tombstones that delete their key.
        """
        live_dirs = self._live_folders()
        if not live_dirs:
            self.replace(rows.filter(f"NOT ({removed})"))
            return
        self._write(
            rows.select(*self.schema.names, expr(removed).alias("_removed")), "changes"
        )
        if len(live_dirs) >= CHANGE_SETS_PER_SNAPSHOT:
            self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List directories that ``read`` no longer needs, for a retention policy to expire."""
        live_dirs = self._live_folders()
        return [
            f"{self.path}/{name}" for name in self._folders() if name not in live_dirs
        ]

    def _folders(self) -> list[str]:
        return files.list_committed_folders(self.spark, self.path)

    def _live_folders(self) -> list[str]:
        names = self._folders()
        latest_snapshot = max(
            (name for name in names if name.endswith("snapshot")), default=""
        )
        return [name for name in names if name >= latest_snapshot]

    def _write(
        self, rows: DataFrame, kind: str, observation: Observation | None = None
    ) -> None:
        if self.clustered:
            rows = rows.orderBy(*self.keys)
        if observation:
            rows = rows.observe(observation, count("*").alias("rows"))
        version = (
            max((int(name.partition("-")[0]) for name in self._folders()), default=0)
            + 1
        )
        rows.write.parquet(f"{self.path}/{version:010d}-{uuid.uuid4().hex[:8]}-{kind}")
