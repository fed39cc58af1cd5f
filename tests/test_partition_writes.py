"""Tests that partitioned writes avoid buffering all rows of a task and limit open files."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from rosterlake.sources.partitions import read_parquet, write_partitions
from tests.support import get_data_file_mtimes, collect_row_multiset, settings

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_write_avoids_sort_and_stays_below_concurrent_writer_limit(
    spark, tmp_path, monkeypatch, capsys
):
    write_stats = {}

    def capture_write_stats(writer, *_, **__):
        writer._df.explain()
        rows = writer._df.withColumn("task", spark_partition_id()).collect()
        task_ids = [task_id for task_id, _ in {(row.task, row.day) for row in rows}]
        write_stats.update(
            most=max(map(task_ids.count, task_ids)),
            limit=int(spark.conf.get(MAX_WRITERS_SETTING)),
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write_stats)
    df = spark.range(60_000).selectExpr("id", "int(id % 1500) AS day")
    write_partitions(df, str(tmp_path), ["day"], "all")

    assert "Sort" not in capsys.readouterr().out
    assert write_stats["most"] < write_stats["limit"]
    assert spark.conf.get(MAX_WRITERS_SETTING) == "0"


@pytest.mark.parametrize(
    "chosen", [{}, {MAX_WRITERS_SETTING: "2"}, {MAX_WRITERS_SETTING: "0"}]
)
def test_writes_one_file_per_partition_preserving_nulls_and_duplicates(
    spark, tmp_path, chosen
):
    df = spark.range(120).selectExpr(
        "nullif(id % 4, 0) AS value", "nullif(id % 5, 0) AS day"
    )
    with settings(spark, chosen):
        write_partitions(df, str(tmp_path), ["day"], "all")
        write_partitions(df.filter("false"), str(tmp_path), ["day"], "written")
    assert collect_row_multiset(
        read_parquet(spark, str(tmp_path), schema=df.schema)
    ) == collect_row_multiset(df)
    assert len(get_data_file_mtimes(tmp_path)) == 5


@pytest.mark.parametrize("sort_by", [(), ("value",)])
def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path, sort_by):
    df = spark.range(40_000).selectExpr(
        "xxhash64(id) AS value", "if(id < 3, id, 3) AS day"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        write_partitions(df, str(tmp_path), ["day"], "all", sort_by)
    large_partition_files = get_data_file_mtimes(tmp_path / "day=3")
    assert (
        len(large_partition_files) > 1
        and len(get_data_file_mtimes(tmp_path)) == len(large_partition_files) + 3
    )
    for path in large_partition_files if sort_by else ():
        values = spark.read.parquet(str(path)).collect()
        assert values == sorted(values)
