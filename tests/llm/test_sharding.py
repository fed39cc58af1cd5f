"""Tests that shards are balanced, contiguous, stratified and independent of Spark settings."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_rows_pass_through, make_edge_case_documents
from tests.support import collect_row_multiset, settings

SOURCES = {"hot": 1500, "warm": 700, None: 200, "rare": 23}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = list(enumerate(Counter(SOURCES).elements()))
    return spark.createDataFrame(rows, "doc_id long, source string").cache()


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert all(
        abs(sizes[shard] - len(rows) / num_shards) < 1 for shard in range(num_shards)
    )
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_source_proportions_are_preserved_across_and_within_shards(corpus):
    rows = assign_shards(corpus, shards=7).orderBy("shard", "slot").collect()
    assert sorted(row.doc_id for row in rows) == list(range(sum(SOURCES.values())))
    assert_balanced_and_contiguous(rows, 7)
    source_counts = Counter()
    for count, row in enumerate(rows, start=1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[name] - count * size / len(rows)) < 2
            for name, size in SOURCES.items()
        )


def test_order_depends_on_seed_but_not_partitioning(spark, corpus):
    baseline = collect_row_multiset(assign_shards(corpus, 7, seed=1))
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_row_multiset(assign_shards(corpus.repartition(5), 7, seed=1))
            == baseline
        )
    assert len(collect_row_multiset(assign_shards(corpus, 7, seed=2)) & baseline) < 20


def test_single_row_sources_are_distributed_across_all_shards(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id < 1000, string(id), 'large') AS source"
    )
    singleton_counts = Counter(
        row.shard for row in assign_shards(df, 5).filter("id < 1000").collect()
    )
    assert min(singleton_counts[shard] for shard in range(5)) > 160


def test_duplicate_rows_are_distributed_evenly(spark):
    df = spark.range(6000).selectExpr("greatest(id, 2499) AS id", "id < 2500 AS source")
    rows = assign_shards(df, 5).collect()
    assert Counter(row.id for row in rows) == Counter(max(n, 2499) for n in range(6000))
    assert_balanced_and_contiguous(rows, 5)
    duplicate_counts = Counter(row.shard for row in rows if row.source)
    assert all(abs(duplicate_counts[shard] - 500) <= 1 for shard in range(5))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert sorted(assign_shards(df.repartition(3), 5).collect()) == sorted(rows)


def test_files_sorted_by_name_are_in_slot_order(corpus, tmp_path):
    written_df = write_shards(assign_shards(corpus, 3), str(tmp_path / "shards"))
    for shard, size in written_df.groupBy("shard").count().collect():
        paths = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = assert_rows_pass_through(
        lambda docs: assign_shards(docs, 40),
        make_edge_case_documents(spark),
        "shard",
        "slot",
    )
    assert_balanced_and_contiguous(rows, 40)


def test_write_shards_handles_empty_input(corpus, tmp_path):
    assert (
        write_shards(
            assign_shards(corpus.limit(0), 3), str(tmp_path / "shards")
        ).collect()
        == []
    )
