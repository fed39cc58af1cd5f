"""Versioned (SCD Type 2) history of the player directory, built from downloaded snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_if, expr, lag, struct
from pyspark.sql.types import StructType

from rosterlake.functions.text import parse_id
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import latest_per_key
from rosterlake.operators.ordered import OrderedRows
from rosterlake.plans.loads.directory import listing_records
from rosterlake.sources.catalog import read_source
from rosterlake.sources.lake import Lake

TABLE = "refined/player_universe_history"
KEY = ("fantasy_id", "version")

_TRACKED_COLUMNS = ("full_name", "pro_id", "positions")
_SCHEMA = (
    "fantasy_id bigint, version int, full_name string, pro_id string, positions string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def rebuild_history_since(
    history: DataFrame, exports: DataFrame, since: str
) -> DataFrame:
    """Rebuild the history from the exports at or after ``since``, preserving earlier history."""
    cutoff = f"TIMESTAMP_NTZ '{since}'"
    prior_history = history.filter(f"valid_from < {cutoff}").drop("version")
    closed_history = prior_history.withColumn(
        "valid_to", expr(f"least(valid_to, {cutoff})")
    )
    return _merge_adjacent_intervals(
        closed_history.unionByName(
            _build_export_intervals(exports.filter(f"fetched_at >= {cutoff}"))
        )
    )


def player_universe_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply new directory exports to the stored history of names, pro ids and positions.

    The history is rebuilt from the earliest snapshot with an unprocessed file, so the source must
    retain that snapshot and all later ones. Earlier snapshots may have been purged.
    """
    lake = Lake(spark, lake_dir)
    exports = read_source(spark, data_dir, "universe_exports")
    table = lake.keyed(TABLE, KEY, StructType.fromDDL(_SCHEMA))
    applied_exports = lake.keyed(
        f"{TABLE}_exports", ["export_id"], exports.select("export_id").schema
    )
    pending_exports = exports.join(applied_exports.read(), "export_id", "left_anti")
    if since := pending_exports.selectExpr("string(min(fetched_at))").first()[0]:
        table.replace(rebuild_history_since(table.read(), exports, since))
        applied_exports.upsert(pending_exports)
    return table.read()


def _build_export_intervals(exports: DataFrame) -> DataFrame:
    """Return one row per snapshot and player, valid until the next snapshot."""
    snapshot_times = exports.selectExpr("fetched_at AS valid_from").distinct()
    neighbours = OrderedRows(snapshot_times, [], ["valid_from"]).with_neighbours(
        "valid_from"
    )
    snapshot_intervals = neighbours.selectExpr(
        "valid_from", "following.valid_from AS valid_to"
    )

    records = listing_records(exports).withColumn("fantasy_id", parse_id("fantasy_id"))
    listings = latest_per_key(
        records, ["fantasy_id", "load_time"], ["export_id", "record_number"]
    )
    player_snapshots = listings.selectExpr(
        "fantasy_id", *_TRACKED_COLUMNS, "load_time AS valid_from"
    )
    return lookup(
        player_snapshots.dropna(subset="fantasy_id"), snapshot_intervals, ["valid_from"]
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals whose tracked columns are equal.

    Each player has at most one interval per snapshot.
    """
    player_window = Window.partitionBy("fantasy_id").orderBy("valid_from")
    previous = lag(struct(*_TRACKED_COLUMNS, expr("valid_to AS at"))).over(
        player_window
    )
    is_new_version = ~previous.eqNullSafe(
        struct(*_TRACKED_COLUMNS, expr("valid_from AS at"))
    )
    return (
        intervals.withColumn("starts", is_new_version)
        .withColumn("version", count_if("starts").over(player_window).cast("int"))
        .groupBy(*KEY, *_TRACKED_COLUMNS)
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr("max_by(valid_to, valid_from) AS valid_to"),
        )
    )
