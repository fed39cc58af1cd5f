"""Resolve logical source names to stored tables with declared schemas."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlake.functions.text import parse_id
from rosterlake.operators.shaping import empty_table, literal_table
from rosterlake.sources import files
from rosterlake.sources.lake import Lake
from rosterlake.sources.partitions import read_parquet
from rosterlake.sources.schemas import SCHEMAS
from rosterlake.sources.tolerant import read_skipping_corrupt_files

logger = logging.getLogger(__name__)

# Maps a source name to the lake table that holds its refreshed data.
REFRESHED_TABLES = {
    "game_schedule": "stage/game_schedule",
    "box_score": "stage/box_score",
    "league_transactions": "stage/merged_log",
    "player_universe": "raw/player_universe",
}


class Source(NamedTuple):
    location: str
    schema: StructType


class Catalog:
    """Registry of the sources in a data directory. Refreshed lake tables take precedence.

    Source ``name`` is located at ``<data_dir>/<name>.parquet``, either a single file or an
    optionally partitioned directory. Use ``register`` to override a source or add a new one.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lake_dir: str | None = None):
        self.spark = spark
        self.sources = {
            name: Source(f"{data_dir}/{name}.parquet", schema)
            for name, schema in SCHEMAS.items()
        }
        self._lake = Lake(spark, lake_dir) if lake_dir else None

    def register(self, name: str, location: str, schema: StructType) -> None:
        self.sources[name] = Source(location, schema)

    def read(self, name: str) -> DataFrame:
        """Read the source's current data. A missing or corrupt source fails the job."""
        refreshed_df = self._refreshed(name)
        return self.delivered(name) if refreshed_df is None else refreshed_df

    def delivered(self, name: str) -> DataFrame:
        """Read the source from the data directory, ignoring any refreshed lake table."""
        location, schema = self.sources[name]
        return read_parquet(self.spark, location, schema=schema)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the source, or warn and return an empty DataFrame if it is missing or corrupt."""
        if self.is_readable(name):
            return self.read(name)
        return empty_table(self.spark, self.sources[name].schema)

    def is_present(self, name: str) -> bool:
        location_exists = files.exists(self.spark, self.sources[name].location)
        return location_exists or self._refreshed(name) is not None

    def is_readable(self, name: str) -> bool:
        """Return whether the source is in the lake or all its files are readable. Warn if not."""
        if self._refreshed(name) is not None:
            return True
        location, schema = self.sources[name]
        if not self.is_present(name):
            logger.warning(
                "source %s is missing at %s and reads as empty", name, location
            )
            return False
        if read_skipping_corrupt_files(self.spark, location, schema).damaged_files:
            logger.warning(
                "source %s is damaged at %s and reads as empty", name, location
            )
            return False
        return True

    def check(self, *names: str) -> DataFrame:
        """Return one row per source with its presence, readability, and row and column counts."""
        report_rows = []
        for name in names:
            readable = self.is_readable(name)
            shape = self.read(name).count() if readable else 0, len(
                self.sources[name].schema
            )
            report_rows.append((name, self.is_present(name), readable, *shape))
        return literal_table(
            self.spark,
            report_rows,
            "source_name string, is_present boolean, is_readable boolean, "
            "row_count bigint, column_count int",
        )

    def create_views(self) -> None:
        """Register each source as a temporary view of the same name."""
        for name in self.sources:
            self.read_or_empty(name).createOrReplaceTempView(name)

    def _refreshed(self, name: str) -> DataFrame | None:
        lake = self._lake
        table = REFRESHED_TABLES.get(name)
        schema = self.sources[name].schema
        if not (lake and table and lake.exists(table)):
            return None
        if name == "league_transactions":
            merged_log = lake.keyed(table, ["transaction_id"], schema)
            return merged_log.read() if merged_log.exists() else None
        if not lake.is_complete(table):
            raise RuntimeError(
                f"{table} is half written; run the job that writes it again first"
            )
        if name == "player_universe":
            parsed_ids = {
                column: parse_id(column) for column in ("fantasy_id", "pro_id")
            }
            return lake.read(table).withColumns(parsed_ids).select(*schema.names)
        return lake.read(table, schema)


def open_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> tuple[Lake, Catalog]:
    """Return a job's output lake and a source catalog backed by it."""
    lake = Lake(spark, lake_dir)
    return lake, Catalog(spark, data_dir, lake.root)


def read_source(
    spark: SparkSession, data_dir: str, name: str, lake_dir: str | None = None
) -> DataFrame:
    """Read a source from its refreshed lake table, falling back to the data directory."""
    return Catalog(spark, data_dir, lake_dir).read(name)


def read_sources(
    spark: SparkSession, data_dir: str, *names: str, lake_dir: str | None = None
) -> list[DataFrame]:
    """Read multiple sources and return them in the order given."""
    catalog = Catalog(spark, data_dir, lake_dir)
    return [catalog.read(name) for name in names]
