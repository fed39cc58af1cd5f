"""Test leak detection against brute-force edit distance on perturbed synthetic benchmark items."""

import os
import random

import numpy as np
import pytest

from rosterlake.llm import decontamination
from rosterlake.llm.batches import TextNormalizer, to_code_points
from rosterlake.llm.decontamination import (
    PassageIndex,
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_min_edit_distances(passages, text):
    """Return the minimum edit distance between each passage and any substring of the text."""
    distances = np.zeros((len(passages), len(text) + 1), int)
    offsets = np.arange(len(text) + 1)
    for characters in np.array(passages).T:
        edit_costs = np.minimum(
            distances[:, :-1] + (text != characters[:, None]), distances[:, 1:] + 1
        )
        distances = np.hstack([distances[:, :1] + 1, edit_costs])
        distances = np.minimum.accumulate(distances - offsets, axis=1) + offsets
    return distances.min(axis=1)


def list_passages(item, search):
    starts = range(max(len(item) - search.passage_chars, 0) + 1)
    passages = [
        to_code_points(item[start : start + search.passage_chars]) for start in starts
    ]
    return passages if len(item) >= search.min_chars else []


def apply_random_edits(rng, text, edits):
    for _ in range(edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 20, 40])
@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(30, 12, 0.2, 3)]
)
def test_candidate_filter_has_no_false_negatives(monkeypatch, search, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)

    def random_text(length):
        return "".join(rng.choices("abcé", k=length))

    items = list(enumerate(map(random_text, (11, 24, 40, 79, 130))))
    texts = [
        random_text(rng.randrange(3) * 20)
        + apply_random_edits(rng, item, edits)
        + random_text(rng.randrange(2) * 9)
        for _, item in items[1:]
        for edits in (0, 1, 2, 3, 5, 7, 8, 9, 11, 14, 18)
    ]
    leaks_per_text = PassageIndex(items, search, TextNormalizer()).leaks(texts)
    for text, leaks in zip(texts, leaks_per_text):
        for item_id, item in items:
            passages = list_passages(item, search)
            distances = compute_min_edit_distances(passages, to_code_points(text))
            max_edits = search.edit_budget(
                np.array(min(len(item), search.passage_chars))
            )
            expected = min(
                (edits for edits in distances if edits <= max_edits), default=None
            )
            assert (
                min((leak[3] for leak in leaks if leak[0] == item_id), default=None)
                == expected
            )
    assert 10 < sum(map(bool, leaks_per_text)) < len(texts)


@pytest.mark.parametrize("edits", [0, 2, 4, 8, 11])
def test_detects_excerpt_at_any_offset(edits):
    rng = random.Random(edits)
    search = LeakSearchConfig()
    unrelated_item, item, noise = (
        "".join(rng.choices("abcdefghijkl", k=n)) for n in (95, 165, 30)
    )
    texts = [
        noise[: offset % 30]
        + apply_random_edits(rng, item[offset : offset + 80], edits)
        + noise
        for offset in range(86)
    ]
    leaks_per_text = PassageIndex(
        [(0, unrelated_item), (1, item)], search, TextNormalizer()
    ).leaks(texts)
    passages = list_passages(item, search)
    for text, leaks in zip(texts, leaks_per_text):
        min_distance = compute_min_edit_distances(passages, to_code_points(text)).min()
        assert [(leak[0], leak[3]) for leak in leaks] == (
            [(1, min_distance)] if min_distance <= 8 else []
        )


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_detects_leaks_and_reports_offsets(spark, block_chars):
    items = [(n, generate_prose(n, 40)) for n in range(3)] + [
        (3, "Yes."),
        (4, None),
        (None, generate_prose(9, 40)),
    ]
    first, second, third = (text.rstrip(".") for _, text in items[:3])
    prefix = generate_prose(20, 30_000) + " 🦩 "
    texts = [
        prefix + first,
        second.upper().replace(" ", " -- "),
        f"{generate_prose(21)} {third[30:150]} {generate_prose(22)}",
        f"Yes. {generate_prose(23)} {first[:45]}",
        first[45:90],
        generate_prose(9, 40),
    ]
    benchmark_df = spark.createDataFrame(items * 2, ITEM_SCHEMA)
    result_df = with_leaks(
        make_documents(spark, texts),
        benchmark_df,
        LeakSearchConfig(block_chars=block_chars),
    )
    leaks_per_text = [row.leaks for row in result_df.orderBy("doc_id").collect()]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_text] == [
        [0],
        [1],
        [2],
        [],
        [],
        [None],
    ]
    assert leaks_per_text[0] == [(0, len(prefix), len(texts[0]), 0)]


def test_benchmark_index_is_built_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_init = PassageIndex.__init__

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("an index was built outside the tasks")
        original_init(*args)

    monkeypatch.setattr(PassageIndex, "__init__", init_on_executor_only)
    texts = [generate_prose(n, 20) for n in range(12)]
    benchmark_df = spark.createDataFrame(list(enumerate(texts)), ITEM_SCHEMA)
    rows = with_leaks(
        make_documents(spark, texts), benchmark_df, LeakSearchConfig(block_chars=350)
    ).collect()
    item_ids_by_doc = {row.doc_id: [leak.item_id for leak in row.leaks] for row in rows}
    assert item_ids_by_doc == {n: [n] for n in range(12)}


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    benchmark_df = spark.createDataFrame([(1, generate_prose(7))], ITEM_SCHEMA)
    rows = assert_rows_pass_through(
        lambda df: with_leaks(df, benchmark_df), docs_df, "leaks"
    )
    assert [row.doc_id for row in rows if row.leaks] == [7, 7, 8]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(rows) - 3
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
