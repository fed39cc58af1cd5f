"""Field-level change detection across schedule loads."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.text import parse_timestamp
from rosterlake.operators.ordered import OrderedRows
from rosterlake.plans.common.schedule import ENTRY_VERSION
from rosterlake.sources.catalog import read_source

# Maps each reported field to the column used to detect changes in it.
_COMPARISON_COLUMNS = {
    "game_date": "game_time",
    "game_type": "game_type",
    "season": "season",
    "game_number": "game_number",
    "status": "status",
    "venue_id": "venue_id",
}


def find_changed_fields(game_schedule: DataFrame) -> DataFrame:
    """Return one row per entry and field that changed since the game's previous entry."""
    entries = game_schedule.dropna(subset="game_pk").drop("partition_key").distinct()
    parsed = entries.withColumn("game_time", parse_timestamp("game_date"))
    with_previous = OrderedRows(parsed, ["game_pk"], ENTRY_VERSION).with_neighbours(
        *_COMPARISON_COLUMNS, "game_time"
    )
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name}), previous.{compare_col} <=> {compare_col}"
        for name, compare_col in _COMPARISON_COLUMNS.items()
    )
    unpivot_expr = f"stack({len(_COMPARISON_COLUMNS)}, {stack_args}) AS (field_name, old_value, new_value, same)"
    return (
        with_previous.filter("previous IS NOT NULL")
        .selectExpr("*", unpivot_expr)
        .filter("NOT same")
        .select(
            "entry_id", "field_name", "game_pk", "load_time", "old_value", "new_value"
        )
    )


def schedule_revisions(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """List the fields that changed between successive loads of each game."""
    return find_changed_fields(read_source(spark, data_dir, "game_schedule", lake_dir))
