"""Globally ordered export of the transaction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from rosterlake.functions.text import parse_log_timestamp
from rosterlake.operators.sequence import with_sequence_number
from rosterlake.sources.catalog import read_source
from rosterlake.sources.lake import Lake

TABLE = "export/ordered_log"

_DETAIL_COLUMNS = (
    "transaction_time",
    "player_id",
    "transaction_type",
    "team_id",
    "salary",
)


def build_sequenced_log(log: DataFrame) -> DataFrame:
    """Deduplicate transactions and number them from 1 by time, player and ID, with nulls last."""
    parsed = log.withColumn("transaction_time", parse_log_timestamp("transaction_date"))
    order_by = [
        asc_nulls_last(name)
        for name in ("transaction_time", "player_id", "transaction_id")
    ]
    deduplicated = parsed.select("transaction_id", *_DETAIL_COLUMNS).distinct()
    sequenced = with_sequence_number(deduplicated, order_by, "sequence_number")
    return sequenced.select("transaction_id", "sequence_number", *_DETAIL_COLUMNS)


def ordered_log_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the log with gapless sequence numbers; file name order matches sequence order."""
    sequenced = build_sequenced_log(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )
    return Lake(spark, lake_dir).publish(TABLE, sequenced.orderBy("sequence_number"))
