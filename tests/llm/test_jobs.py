"""Tests that validate the jobs on sample tables against reference SQL and ground-truth labels."""

import html
import re

import duckdb
import pyarrow as pa
import pytest

from rosterlake.llm import jobs, plain_sql
from rosterlake.llm.__main__ import main
from tests.support import assert_same_table


@pytest.fixture
def query(medium_data):
    """Return a function that runs DuckDB SQL over the sample tables and a job's ``result``."""

    def run_query(sql, result_df=None):
        with duckdb.connect() as connection:
            for name in ("documents", "pages", "labels", "benchmark"):
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{medium_data}/{name}.parquet'"
                )
            if result_df is not None:
                connection.register("result", result_df.toArrow())
            return pa.table(connection.sql(sql))

    return run_query


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.archived_pages, plain_sql.PAGE_CAPTURES_SQL),
        (jobs.quality_verdicts, plain_sql.TEXT_STATISTICS_SQL),
    ],
    ids=["captures", "statistics"],
)
def test_job_matches_reference_sql(spark, medium_data, query, job, sql):
    expected = query(sql)
    assert_same_table(
        job(spark, medium_data).select(*expected.schema.names).toArrow(), expected
    )


def test_shards_contain_every_document(spark, medium_data, query):
    sql = """
        SELECT
            count(DISTINCT shard) AS shards,
            bool_and(size IS NOT DISTINCT FROM strlen(text) + 16) AS whole
        FROM documents FULL JOIN result USING (doc_id)
    """
    actual = query(sql, jobs.mixed_shards(spark, medium_data))
    assert actual.to_pylist() == [{"shards": jobs.SHARDS, "whole": True}]


def test_contamination_flag_matches_documents_containing_benchmark_items(
    spark, medium_data, query
):
    sql = """
        SELECT doc_id FROM documents JOIN result USING (doc_id)
        WHERE contaminated != EXISTS (
            FROM benchmark WHERE contains(lower(documents.text), lower(benchmark.text))
        )
    """
    assert query(sql, jobs.benchmark_leaks(spark, medium_data)).num_rows == 0


def test_toxicity_predictions_meet_f1_threshold_on_held_out_data(
    spark, medium_data, query
):
    sql = """
        SELECT 2 * sum(toxic * predicted) / sum(toxic + predicted) AS f1
        FROM labels JOIN result USING (doc_id) WHERE held_out
    """
    assert query(sql, jobs.toxicity_scores(spark, medium_data))["f1"][0].as_py() >= 0.85


def test_cli_writes_article_text_for_every_page(spark, medium_data, query, tmp_path):
    main(["page_texts", f"--data-dir={medium_data}", f"--output={tmp_path}/texts"])
    sql = "SELECT html, text FROM pages LEFT JOIN result USING (page_id)"
    for page in query(sql, spark.read.parquet(f"{tmp_path}/texts")).to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page["text"] == "\n".join(filter(None, lines))
