"""Streaming tables derived from box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, expr
from pyspark.sql.types import StructType

from rosterlake.functions.scoring import with_points
from rosterlake.operators.joins import lookup
from rosterlake.operators.merge import merge_changes, update_if_newer
from rosterlake.plans.common.lines import (
    LINE_KEY,
    LINE_VERSION,
    latest_lines,
    scored_lines,
    with_season,
)
from rosterlake.plans.common.log import get_ownership_history, with_owner
from rosterlake.plans.loads.box_scores import line_records
from rosterlake.sources.catalog import Catalog, open_lake
from rosterlake.sources.keyed_table import KeyedTable
from rosterlake.sources.lake import Lake
from rosterlake.sources.partitions import write_partitions
from rosterlake.sources.scratch import Scratch, cached, materialize
from rosterlake.streaming.runner import (
    run_available_batches,
    append_stream,
    read_source_stream,
)

REPLY_LINES_TABLE = "live/reply_lines"
REJECTED_REPLIES_TABLE = "live/rejected_replies"
ROSTERED_LINES_TABLE = "live/rostered_lines"
LINE_POINTS_TABLE = "live/line_points"
LINE_CHANGES_TABLE = "live/line_changes"
PLAYER_TOTALS_TABLE = "live/player_totals"

_REPLY_LINE_COLUMNS = (
    "reply_id",
    "line_number",
    "game_pk",
    "player_id",
    "total_points",
    "load_time",
)
_REJECTED_REPLY_COLUMNS = (
    "reply_id",
    "game_pk",
    "load_time",
    "problem",
    "clashing_names",
)
_SEASON_KEY = ("player_id", "season")
_TOTALS_SCHEMA = (
    "player_id bigint, season int, games bigint, total_points decimal(28, 4), "
    "last_game_time timestamp_ntz, batch bigint"
)
_LAST_GAME_UNKNOWN = "games > 0 AND last_game_time IS NULL"


def compute_season_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute deltas per player and season by adding new lines and retracting ``old`` ones.

    ``withdrawn_time`` is the latest game time that was retracted and not reinserted.
    """
    signed_rows_expr = """stack(
        2,
        1, game_time, total_points, NULL,
        -1, old.game_time, old.total_points, nullif(old.game_time, game_time)
    ) AS (sign, game_time, total_points, withdrawn_time)"""
    return (
        with_season(changes_df.selectExpr("player_id", signed_rows_expr))
        .groupBy(*_SEASON_KEY)
        .agg(
            expr("sum(sign) AS added_games"),
            expr("sum(sign * total_points) AS added_points"),
            expr("max(if(sign = 1, game_time, NULL)) AS added_time"),
            expr("max(withdrawn_time) AS withdrawn_time"),
        )
    )


def stream_box_reply_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append scored lines from incoming box score replies, partitioned by load date.

    Each batch has its own partition within a date, so a retry overwrites the earlier attempt.
    Invalid replies are written to ``live/rejected_replies`` with the rejection reason.
    """
    lake = Lake(spark, lake_dir)
    replies_df = read_source_stream(lake, Catalog(spark, data_dir), "box_replies")
    records_df = with_points(line_records(replies_df)).select(
        *_REPLY_LINE_COLUMNS, "problem", "clashing_names"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            lines_df = cached_df.filter("problem IS NULL").selectExpr(
                *_REPLY_LINE_COLUMNS,
                "date(load_time) AS load_day",
                f"{batch_id} AS batch",
            )
            rejected_df = cached_df.filter("problem != 'empty'").select(
                *_REJECTED_REPLY_COLUMNS
            )
            write_partitions(
                lines_df, lake.path(REPLY_LINES_TABLE), ["load_day", "batch"], "written"
            )
            lake.replace(f"{REJECTED_REPLIES_TABLE}/batch={batch_id}", rejected_df)

    run_available_batches(lake, REPLY_LINES_TABLE, records_df, write_batch)
    return lake.read(REPLY_LINES_TABLE, records_df.select(*_REPLY_LINE_COLUMNS).schema)


def stream_rostered_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append deduplicated lines, enriched with points and the team that owned the player."""
    lake, catalog = open_lake(spark, data_dir, lake_dir)
    ownership_df = materialize(
        get_ownership_history(catalog.read("league_transactions"))
    )
    player_universe_df = catalog.read("player_universe")
    new_lines_df = (
        scored_lines(read_source_stream(lake, catalog, "box_score"))
        .select("line_id", *LINE_KEY, "game_time", "total_points")
        .dropDuplicates(["line_id"])
    )

    def add_ownership(lines_df: DataFrame) -> DataFrame:
        return with_owner(lines_df, ownership_df, player_universe_df).selectExpr(
            *lines_df.columns, "team_id", "if(team_id IS NULL, NULL, salary) AS salary"
        )

    return append_stream(lake, ROSTERED_LINES_TABLE, new_lines_df, add_ownership)


def stream_player_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update season totals per player, with corrections replacing earlier lines.

    Each batch reads only the stored lines for its games and applies the deltas to the totals.
    Changes are persisted first and each total records its last batch ID, so retries are
    idempotent.
    """
    lake = Lake(spark, lake_dir)
    catalog = Catalog(spark, data_dir)
    line_points_df = _select_line_points(catalog.read("box_score"))
    lines_table = lake.keyed(
        LINE_POINTS_TABLE, LINE_KEY, line_points_df.schema, clustered=True
    )
    totals_schema = StructType.fromDDL(_TOTALS_SCHEMA)
    totals_table = lake.keyed(
        PLAYER_TOTALS_TABLE, _SEASON_KEY, totals_schema, clustered=True
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changelog_path = f"{LINE_CHANGES_TABLE}/batch={batch_id}"
        with Scratch(spark) as scratch:
            if not lake.is_complete(changelog_path):
                incoming_df = scratch.materialize(_select_line_points(batch_df))
                existing_df = lines_table.read_matching(incoming_df)
                lake.replace(
                    changelog_path,
                    merge_changes(
                        existing_df,
                        incoming_df,
                        LINE_KEY,
                        update_if_newer(*LINE_VERSION),
                    ),
                )
            changes_df = lake.read(changelog_path)
            lines_table.upsert(changes_df)
            totals_table.upsert(
                _update_totals(totals_table, lines_table, changes_df, batch_id, scratch)
            )

    run_available_batches(
        lake,
        PLAYER_TOTALS_TABLE,
        read_source_stream(lake, catalog, "box_score"),
        write_batch,
    )
    return totals_table.read().filter("games > 0").drop("batch")


def _update_totals(
    totals_table: KeyedTable,
    lines_table: KeyedTable,
    changes_df: DataFrame,
    batch_id: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the affected season totals with the batch's deltas applied.

    A delta cannot undo a maximum, so a retracted last game time is recomputed from stored lines.
    """
    updated_df, metrics = scratch.measured(
        compute_season_deltas(changes_df)
        .join(totals_table.read_matching(changes_df), list(_SEASON_KEY), "left")
        .filter(f"NOT batch <=> {batch_id}")
        .selectExpr(
            *_SEASON_KEY,
            "coalesce(games, 0) + added_games AS games",
            "(coalesce(total_points, 0) + added_points)::decimal(28, 4) AS total_points",
            "nullif(greatest(last_game_time, added_time), withdrawn_time) AS last_game_time",
            f"{batch_id}L AS batch",
        ),
        unknown=count_if(expr(_LAST_GAME_UNKNOWN)),
    )
    if not metrics["unknown"]:
        return updated_df
    recompute_keys_df = updated_df.filter(_LAST_GAME_UNKNOWN).select(*_SEASON_KEY)
    season_lines_df = lookup(
        with_season(lines_table.read()), recompute_keys_df, _SEASON_KEY, "left_semi"
    )
    last_game_df = season_lines_df.groupBy(*_SEASON_KEY).agg(
        expr("max(game_time) AS found_time")
    )
    joined_df = updated_df.join(last_game_df, list(_SEASON_KEY), "left")
    return joined_df.withColumn(
        "last_game_time", coalesce("last_game_time", "found_time")
    )


def _select_line_points(box_score_df: DataFrame) -> DataFrame:
    return latest_lines(box_score_df).select(
        *LINE_KEY, *LINE_VERSION, "game_time", "total_points"
    )
