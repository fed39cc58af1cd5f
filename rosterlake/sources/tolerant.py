"""Read Parquet tables that may contain corrupt files."""

import logging
import re
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from rosterlake.functions.dates import ALL_DAYS, DayRange
from rosterlake.functions.names import quoted
from rosterlake.operators.shaping import union_by_name, empty_table
from rosterlake.sources import files
from rosterlake.sources.partitions import (
    get_day_partition_paths,
    limit_listing_parallelism,
    read_parquet,
)

logger = logging.getLogger(__name__)

_FILE_PATH_COLUMN = "_metadata.file_path"
_PARTITION_DATE_PATTERN = re.compile(
    r"/partition_key=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"
)
_TOLERANT_READ_OPTIONS = {
    "ignoreCorruptFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}


class TolerantReadResult(NamedTuple):
    """Rows from the fully readable files, and the paths of the corrupt files."""

    rows: DataFrame
    damaged_files: list[str]


class DayScanResult(NamedTuple):
    """Rows for a date range, and the dates that have no data or contain corrupt files."""

    rows: DataFrame
    absent_days: list[date]
    unreadable_days: list[date]


def read_skipping_corrupt_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: DayRange = ALL_DAYS,
    include_extra_columns: bool = False,
) -> TolerantReadResult:
    """Read the rows for ``days``, entirely skipping any file that is even partially corrupt.

    Detecting corrupt files takes one pass that decodes every column. In a table partitioned by day,
    other partitions are pruned before file listing. With ``include_extra_columns``, undeclared
    columns are appended after the declared ones.
    """
    paths = get_day_partition_paths(spark, path, days)
    if not paths:
        return TolerantReadResult(empty_table(spark, schema), [])
    options = (
        _TOLERANT_READ_OPTIONS
        if paths == [path]
        else {**_TOLERANT_READ_OPTIONS, "basePath": path}
    )
    if include_extra_columns:
        schema = _extend_schema(spark, paths, schema, options)
    tolerant_df = read_parquet(spark, *paths, schema=schema, **options)
    corrupt_files = _find_corrupt_files(tolerant_df, paths)
    if corrupt_files:
        logger.warning("%s has unreadable files: %s", path, ", ".join(corrupt_files))
    df = read_parquet(
        spark, *paths, schema=schema, **{**options, "ignoreCorruptFiles": False}
    )
    valid_df = (
        df.filter(~col(_FILE_PATH_COLUMN).isin(corrupt_files)) if corrupt_files else df
    )
    return TolerantReadResult(
        valid_df.filter(days.covers("partition_key")), corrupt_files
    )


def scan_days(
    spark: SparkSession, path: str, schema: StructType, start_date: date, end_date: date
) -> DayScanResult:
    """Read the ``partition_key`` partitions from ``start_date`` to ``end_date``, inclusive.

    Other partitions are pruned before file listing. Missing days and corrupt files are reported
    instead of failing the read.
    """
    df, corrupt_files = read_skipping_corrupt_files(
        spark, path, schema, DayRange(start_date, end_date)
    )
    corrupt_days = {
        date.fromisoformat(_PARTITION_DATE_PATTERN.search(file)[1])
        for file in corrupt_files
    }
    present_days = corrupt_days | {
        day for (day,) in df.select("partition_key").distinct().collect()
    }
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return DayScanResult(
        df, [day for day in days if day not in present_days], sorted(corrupt_days)
    )


def _find_corrupt_files(df: DataFrame, paths: list[str]) -> list[str]:
    """Return files that have no readable footer or decode to fewer rows than the footer reports."""
    spark = df.sparkSession
    with limit_listing_parallelism(spark):
        files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    null_checks = ", ".join(f"isnull({quoted(name)})" for name in df.columns)
    scans = [
        files_df.selectExpr(_FILE_PATH_COLUMN),
        df.selectExpr(_FILE_PATH_COLUMN, "1 AS stated"),
        df.selectExpr(_FILE_PATH_COLUMN, f"array_max(array({null_checks})) AS decoded"),
    ]
    candidates_df = (
        union_by_name(scans)
        .groupBy("file_path")
        .agg(count("stated").alias("stated"), count("decoded").alias("decoded"))
        .filter("decoded < stated OR stated = 0")
    )
    return sorted(
        file
        for file, footer_row_count, _ in candidates_df.collect()
        if footer_row_count or not files.is_empty_parquet(spark, file)
    )


def _extend_schema(
    spark: SparkSession, paths: list[str], schema: StructType, options: dict
) -> StructType:
    try:
        inferred = read_parquet(spark, *paths, **options).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return schema
    return StructType(
        [*schema, *[field for field in inferred if field.name not in schema.names]]
    )
