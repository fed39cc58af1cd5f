"""Synthetic test documents and edge-case rows that every operator must handle."""

import random

from rosterlake.session import run_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key _values _computed _copy _score _leaks _spans _fit _own count rank group value row "
    "start id position center finding a.b"
).split()

_SYLLABLES = "ba ke ri mo tu sha len dor wi pe gan us fel ni".split()


def generate_prose(seed, num_words=120):
    """Generate multiline text made up of sentences of random pseudo-words."""
    rng = random.Random(seed)
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 30 == 29 else ". " if i % 10 == 9 else " "
        parts.append((word if i % 10 else word.capitalize()) + separator)
    return "".join(parts).strip()


def make_documents(spark, texts):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows with nulls, empty and very long texts, ties, and duplicate IDs and rows."""
    return [
        (None, None, None, None, None),
        (None, generate_prose(1), "en", "web", 1),
        (2, None, "en", "web", 7),
        (3, "", "en", None, 0),
        (4, " \t\n", None, "web", 3),
        (5, generate_prose(5, 60_000), "en", "web", None),
        (6, "x" * 30_000, "en", "web", None),
        (7, generate_prose(7), "en", "web", 1),
        (7, generate_prose(7), "en", "web", 1),
        (8, generate_prose(7), "de", "news", 1),
        (9, generate_prose(9), None, None, 1),
        (9, "İß 日本語 🦩\0\r\n\ufeff" + generate_prose(10), "en", "web", 1),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def assert_rows_pass_through(operator, df, *output_columns):
    """Assert that the operator preserves all input rows and columns, and return the result rows.

    Also check that it overwrites existing output columns and handles an empty DataFrame.
    """
    stale_df = df.selectExpr("*", *[f"'stale' AS {name}" for name in output_columns])
    result_df, empty_result_df = run_concurrently(
        df.sparkSession, lambda: operator(stale_df), lambda: operator(stale_df.limit(0))
    )
    assert sorted(result_df.columns) == sorted(stale_df.columns)
    result_rows = result_df.collect()
    passthrough_values = [[row[name] for name in df.columns] for row in result_rows]
    assert sorted(passthrough_values, key=repr) == sorted(
        map(list, df.collect()), key=repr
    )
    assert all(row[name] != "stale" for row in result_rows for name in output_columns)
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    return result_rows
