"""Ingest fetched JSON and CSV files into the raw payload tables that the load jobs read."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake.sources.catalog import Catalog

# Maps each payload source to its (ID column, payload column).
PAYLOAD_SOURCES = {
    "schedule_replies": ("reply_id", "body"),
    "box_replies": ("reply_id", "body"),
    "transaction_replies": ("reply_id", "body"),
    "game_type_replies": ("reply_id", "body"),
    "universe_exports": ("export_id", "csv_text"),
}

# By default a file stream skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def land_payloads(
    spark: SparkSession, landing_dir: str, data_dir: str, name: str
) -> None:
    """Append each unprocessed file in ``landing_dir`` to source ``name`` as a single row.

    The remaining columns come from the partition directories in the file path, for example
    ``request_date=2024-04-01/fetched_at=2024-04-02T06%3A00%3A00/page-1.json``.
    """
    location, schema = Catalog(spark, data_dir).sources[name]
    id_column, text_column = PAYLOAD_SOURCES[name]
    partition_fields = [
        field for field in schema if field.name not in (id_column, text_column)
    ]
    payloads_df = (
        spark.readStream.schema(
            StructType([StructField(text_column, StringType()), *partition_fields])
        )
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .text(landing_dir, wholetext=True)
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64(_metadata.file_path), 1) AS {id_column}"
        )
        .select(*schema.names)
    )
    writer = payloads_df.writeStream.option(
        "checkpointLocation", f"{data_dir}/_landing/{name}"
    )
    writer.trigger(availableNow=True).start(
        location, format="parquet"
    ).awaitTermination()
