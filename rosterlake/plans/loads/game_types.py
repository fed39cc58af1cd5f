"""Load the game type lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, size

from rosterlake.functions.payloads import parse_json_objects
from rosterlake.operators.records import json_records, expand_fields
from rosterlake.sources.catalog import read_source
from rosterlake.sources.lake import Lake
from rosterlake.sources.scratch import cached

TABLE = "raw/game_types"

COLUMNS = ("entry_number", "id", "description", "load_time")


def get_latest_game_types(responses: DataFrame) -> DataFrame:
    """Return the game types from the latest response that contains at least one record."""
    valid_responses = responses.filter(size(parse_json_objects("body")) > 0)
    latest_response = valid_responses.orderBy(
        desc("fetched_at"), desc("reply_id")
    ).limit(1)
    return json_records(latest_response, normalise_keys=False).selectExpr(
        "position AS entry_number",
        "fields.id",
        "fields.description",
        "fetched_at AS load_time",
        "fields",
    )


def game_types_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the game type table from the latest valid response, or skip if there is none."""
    lake = Lake(spark, lake_dir)
    with cached(
        get_latest_game_types(read_source(spark, data_dir, "game_type_replies"))
    ) as game_types:
        if game_types.isEmpty():
            lake.record(TABLE, "skipped", row_count=0)
            return game_types.select(*COLUMNS)
        published_df = lake.publish(
            TABLE, expand_fields(game_types, used=("id", "description"))
        )
    return published_df.select(*COLUMNS)
