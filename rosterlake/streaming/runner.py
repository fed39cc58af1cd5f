"""Helpers for reading sources as streams and writing micro-batches to the lake.

These streams have no watermark because corrections must apply however late they arrive. State
therefore grows with the number of keys and is stored in RocksDB rather than on the executor heap.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake.operators.shaping import empty_table
from rosterlake.session import is_local, tuned
from rosterlake.sources import files
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.lake import Lake
from rosterlake.sources.landing import UNLIMITED_FILE_AGE
from rosterlake.sources.partitions import read_parquet
from rosterlake.sources.scratch import Scratch

# Target number of micro-batches for a backlog, subject to the per-batch file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Target chunk size in bytes for a replayed file. Chunks per batch are capped at the core count.
_CHUNK_SIZE = 128 << 10

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(lake: Lake, catalog: Catalog, source_name: str) -> DataFrame:
    """Read a catalog source as a file stream.

    A directory is streamed in place, so later runs pick up new files. A single file cannot grow;
    it is split into chunks in the lake once and replayed from there. Replacing the file afterwards
    raises an error, because its new rows would otherwise be silently skipped.
    """
    location, schema = catalog.sources[source_name]
    if files.is_file(lake.spark, location):
        replay_dir = lake.path(f"replay/{source_name}")
        version = files.get_file_version(lake.spark, location)
        staged_versions = files.list_committed_folders(lake.spark, replay_dir)
        if staged_versions and version not in staged_versions:
            raise RuntimeError(
                f"{location} has changed; a source that grows must be a folder"
            )
        size_bytes = files.size(lake.spark, location)
        location = f"{replay_dir}/{version}"
        if not staged_versions:
            _write_chunks(catalog.delivered(source_name), size_bytes, location)
    num_files = files.count_input_files(
        read_parquet(lake.spark, location, schema=schema)
    )
    files_per_batch = min(
        max(math.ceil(num_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    reader = lake.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(location)


def run_available_batches(
    lake: Lake,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run, then stop.

    An interrupted batch is retried on restart, so ``process_batch`` must be idempotent.
    """
    with tuned(lake.spark, _get_state_settings(lake.spark)):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", lake.path(f"checkpoints/{stream_name}"))
            .trigger(availableNow=True)
            .start()
        )
    with lake.step(stream_name) as metrics:
        try:
            query.awaitTermination()
        finally:
            query.stop()
        metrics["rows_per_batch"] = [
            progress.numInputRows for progress in query.recentProgress
        ]


def upsert_stream(
    lake: Lake, table_name: str, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate after each batch, and return the table."""
    table = lake.keyed(table_name, keys, updates_df.schema)
    run_available_batches(
        lake,
        table_name,
        updates_df,
        lambda batch_df, _: table.upsert(batch_df),
        output_mode="update",
    )
    return table.read()


def append_stream(
    lake: Lake,
    table_name: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append each batch as its own partition, overwritten on retry, and return the table.

    ``transform`` is applied to each batch before writing. It runs outside the stream's session,
    which has adaptive query execution, and therefore skew join optimization, disabled.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            lake.replace(
                f"{table_name}/batch={batch_id}",
                transform(scratch.materialize(batch_df)),
            )

    run_available_batches(lake, table_name, stream_df, write_batch)
    return lake.read(
        table_name, transform(empty_table(lake.spark, stream_df.schema)).schema
    )


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings.

    In local mode, one state store per core is enough; Spark's default would open 200.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return _ROCKSDB_STATE_SETTINGS | (local_settings if is_local(spark) else {})


def _write_chunks(df: DataFrame, size_bytes: int, path: str) -> None:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_chunks = BACKLOG_BATCHES * min(
        size_bytes // BACKLOG_BATCHES // _CHUNK_SIZE + 1, num_cores
    )
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_chunks))
    writer.parquet(path, mode="overwrite")
