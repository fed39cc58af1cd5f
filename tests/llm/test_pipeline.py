"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from rosterlake.llm.pieces import decode
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_toxic_text

QUESTION = generate_prose(4000, 40)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {
        n: generate_prose(n) if n % 5 else generate_toxic_text(n)
        for n in range(100, 300)
    }
    labels = [(n, int(n % 5 == 0)) for n in texts]
    texts |= {
        301: generate_toxic_text(301),
        302: texts[101].upper(),
        303: f"{generate_prose(303)} {QUESTION}",
        304: f"{generate_prose(304)} made.up@mail.example",
    }
    rows = make_edge_case_rows() + [
        (n, text, "en", "web", len(text)) for n, text in texts.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, LABEL_SCHEMA),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, data_dir):
    rows = decode(corpus_pipeline.run(spark, data_dir)).collect()
    clean_ids = [n for n in range(100, 300) if n % 5]
    assert sorted(row.doc_id or 0 for row in rows) == [
        0,
        2,
        5,
        6,
        7,
        9,
        9,
        *clean_ids,
        304,
    ]
    assert all(
        row.lossless
        and [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in rows
    )
    assert all(
        row.text == generate_prose(row.doc_id)
        for row in rows
        if row.doc_id in clean_ids
    )
    (redacted,) = (row for row in rows if row.doc_id == 304)
    assert (
        redacted.text == f"{generate_prose(304)} [EMAIL]"
        and redacted.n_chars == len(redacted.text)
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, data_dir, name, stage):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    result_df = stage(spark, docs, data_dir)
    assert result_df.collect() == []
    assert name == "tokens" or result_df.dtypes == docs.dtypes
