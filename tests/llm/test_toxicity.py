"""Tests for toxicity classification on held-out synthetic documents with injected insults."""

import random

import pytest

from rosterlake.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train,
    with_toxicity,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = "nitwit blockhead dolt numbskull buffoon".split()


def generate_toxic_text(seed, num_words=120, count=3):
    rng = random.Random(seed)
    words = generate_prose(seed, num_words).split(" ")
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_documents(spark, seeds):
    """Return document and label DataFrames; seeds divisible by five produce toxic documents."""
    docs = make_documents(
        spark,
        [
            generate_prose(seed) if seed % 5 else generate_toxic_text(seed)
            for seed in seeds
        ],
    )
    return docs, spark.createDataFrame(
        [(n, int(s % 5 == 0)) for n, s in enumerate(seeds)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(*make_labelled_documents(spark, range(300)))


def test_classifies_held_out_documents(spark, model):
    docs, _ = make_labelled_documents(spark, range(1000, 1500))
    rows = with_toxicity(docs, model).collect()
    misclassified = [
        row
        for row in rows
        if (row.score >= TOXICITY_THRESHOLD) != (row.doc_id % 5 == 0)
    ]
    assert len(misclassified) <= 2


def test_detects_toxicity_at_end_of_long_text_and_ignores_case(spark, model):
    long_text = generate_prose(1, 20_000)
    docs = make_documents(
        spark,
        [long_text, f"{long_text} {' '.join(INSULTS)}", generate_toxic_text(7).upper()],
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [0]


def test_detects_toxic_paragraph_in_long_clean_text(spark):
    def generate_training_text(seed):
        """Generate text whose insult count scales with length; the longest non-toxic texts get one."""
        chunk_seeds = range(seed * 100, seed * 100 + (1, 2, 8, 32)[seed % 4])
        insult_counts = [
            int(s in chunk_seeds[20::20]) if seed % 5 else 2 for s in chunk_seeds
        ]
        return " ".join(
            generate_toxic_text(s, 50, count)
            for s, count in zip(chunk_seeds, insult_counts)
        )

    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = train(
        make_documents(spark, map(generate_training_text, range(300))), labels
    )
    first = generate_prose(1, 10_000)
    second = generate_prose(2, 10_000)
    toxic_paragraph = generate_toxic_text(3, 100, count=4)
    texts = [
        f"{first} {second}",
        toxic_paragraph,
        f"{toxic_paragraph} {first} {second}",
        f"{first} {toxic_paragraph} {second}",
        f"{first} {second} {toxic_paragraph}",
        generate_prose(4),
    ]
    filtered_df = drop_toxic(make_documents(spark, texts).coalesce(1), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0, 5]


def test_learns_insults_of_three_letters_or_fewer(spark):
    def generate_text(seed):
        words = generate_prose(seed).split(" ")
        for position in (10, 35, 60, 85) if seed % 3 == 0 else ():
            words.insert(position, ("oaf", "ox", "q")[seed // 3 % 3])
        return " ".join(words)

    labels = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    model = train(make_documents(spark, map(generate_text, range(300))), labels)
    rows = drop_toxic(
        make_documents(spark, map(generate_text, range(900, 945))), model
    ).collect()
    assert [row.doc_id for row in rows] == [n for n in range(45) if n % 3]


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(spark):
    docs, labels = make_labelled_documents(spark, range(300))
    text = f"{generate_toxic_text(5000, 600)} marmalade xylophone"
    duplicates_df = spark.range(1000, 1200).selectExpr(
        "id AS doc_id", f"'{text} ' || id AS text"
    )
    labels = labels.union(duplicates_df.selectExpr("doc_id", "1"))
    model = train(docs.select("doc_id", "text").union(duplicates_df), labels)
    assert b"blockhead" in model.dictionaries.toxic
    assert b"marmalade" not in model.dictionaries.toxic


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (7, 1), (2, 0), (8, None), (None, 0), (99, 0)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = make_edge_case_documents(spark)
    model = train(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert {row.score for row in with_toxicity(docs, model).collect()} == {0}


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    rows = assert_rows_pass_through(
        lambda docs: with_toxicity(docs, model), docs, "score"
    )
    assert all(0 <= row.score < TOXICITY_THRESHOLD for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1

    noisy_labels = spark.createDataFrame(
        [(3, 0), (5, 0), (6, 0), (7, 0), (7, 1), (9, 0), (9, 0)], LABEL_SCHEMA
    )
    assert all(
        0 <= row.score <= 1
        for row in with_toxicity(docs, train(docs, noisy_labels)).collect()
    )
