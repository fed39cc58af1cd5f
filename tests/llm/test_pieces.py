"""Tokenizer tests: comparison with SentencePiece and a naive BPE encoder, plus round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rosterlake.llm.batches import to_code_points, decode_utf8
from rosterlake.llm.pieces import DEFAULT_MODEL, Vocabulary, decode, encode, is_dropped
from tests.llm.corpus import (
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

TEXTS = [
    generate_prose(1, 29),
    "",
    " ",
    "a" * 200,
    " " * 90 + "x",
    "thethe" * 30,
    "=" * 70,
    "Straße  über",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def naive_encode(vocabulary, text, key, dropout):
    """Encode text with BPE-dropout, rescanning all adjacent token pairs before each merge."""
    ids = vocabulary.character_ids[to_code_points(text and f" {text}")]
    position_keys = np.arange(len(ids), dtype=np.uint64) + key
    while True:
        merge_ids = vocabulary.merge_numbers(ids[:-1], ids[1:])
        candidates = np.flatnonzero(
            (merge_ids >= 0) & ~is_dropped(position_keys[:-1], merge_ids, dropout)
        )
        if not len(candidates):
            return ids.tolist()
        best = candidates[vocabulary.ranks[merge_ids[candidates]].argmin()]
        ids[best] = vocabulary.results[merge_ids[best]]
        ids = np.delete(ids, best + 1)
        position_keys = np.delete(position_keys, best + 1)


@settings(deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁"))))
def test_encode_without_dropout_matches_sentencepiece(
    vocabulary, library, generated_texts
):
    texts = TEXTS + generated_texts
    actual = vocabulary.encode(texts, np.zeros(len(texts), np.uint64), 0)
    assert actual.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_encode_with_dropout_matches_naive_encoder(vocabulary, dropout):
    keys = np.arange(len(TEXTS), dtype=np.uint64) << np.uint64(61)
    expected = [
        naive_encode(vocabulary, text, key, dropout) for text, key in zip(TEXTS, keys)
    ]
    assert vocabulary.encode(TEXTS, keys, dropout).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text() | st.text("▁ a<s>\n"), min_size=1), st.floats(0, 1))
def test_round_trip_is_lossless_at_any_dropout_rate(vocabulary, texts, dropout):
    ids = vocabulary.encode(texts, np.arange(len(texts), dtype=np.uint64), dropout)
    assert decode_utf8(vocabulary.decode(ids)) == texts


def test_merges_are_dropped_at_the_given_rate():
    position_keys = np.arange(100_000, dtype=np.uint64)
    assert is_dropped(
        position_keys, np.full(len(position_keys), 7), 0.1
    ).mean() == pytest.approx(0.1, abs=0.005)


def test_token_ids_are_deterministic_and_vary_by_seed_and_document(spark, library):
    def collect_token_ids(docs, seed):
        return [
            row.token_ids for row in encode(docs, seed=seed).orderBy("doc_id").collect()
        ]

    docs = make_documents(spark, [generate_prose(1)] * 2)
    seed1_ids = collect_token_ids(docs, 1)
    seed2_ids = collect_token_ids(docs, 2)
    assert seed1_ids == collect_token_ids(docs.repartition(1), 1)
    assert len({tuple(ids) for ids in seed1_ids + seed2_ids}) == 4
    assert library.decode(seed1_ids + seed2_ids) == [generate_prose(1)] * 4


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = assert_rows_pass_through(encode, docs, "token_ids", "n_tokens", "lossless")
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)
    assert all(row.token_ids == [] for row in rows if not row.text)
    assert [row.text for row in decode(encode(docs)).collect()] == [
        row.text or "" for row in rows
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    input_rows = [
        (None,),
        ([1, library["▁a"], 2],),
        ([None, -5, 10**6, library["<0xFF>"]],),
    ]
    decoded_rows = decode(
        spark.createDataFrame(input_rows, "token_ids array<int>")
    ).collect()
    assert [row.text for row in decoded_rows] == ["", "a", "\ufffd" * 4]
