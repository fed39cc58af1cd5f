"""Tests for SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from rosterlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    with_duplicate_group,
    with_fingerprint,
)
from tests.llm.corpus import (
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

ALL_BITS = 2**64 - 1


def naive_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def naive_groups(fingerprints, max_distance):
    groups = []
    for fp in fingerprints:
        matches = [
            g
            for g in groups
            if any(
                ((fp ^ member) & ALL_BITS).bit_count() <= max_distance for member in g
            )
        ]
        groups = [group for group in groups if group not in matches] + [
            {fp}.union(*matches)
        ]
    return {fp: min(group) for group in groups if len(group) > 1 for fp in group}


def test_fingerprints_match_naive_implementation(spark):
    texts = [
        None,
        "",
        "\v\f",
        "One",
        "a B c",
        "a b c d e",
        "É\xa0x \x1c y z w",
        "a " * 9,
        generate_prose(1),
    ]
    rows = with_fingerprint(make_documents(spark, texts)).collect()
    assert [row.fingerprint & ALL_BITS for row in rows] == list(
        map(naive_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "distance, bucket_variants", [(4, 1 << 22), (4, 20_000), (3, 1 << 22), (1, 9)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, bucket_variants
):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, *[rng.getrandbits(64) for _ in range(8)]]
    for _ in range(25 if distance == 1 else 400):
        bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_fingerprints = [fp - (fp >> 63 << 64) for fp in fingerprints]
    df = spark.createDataFrame(zip(signed_fingerprints), "fingerprint long")
    rows = fingerprint_components(df, distance, bucket_variants).collect()
    assert dict(rows) == naive_groups(signed_fingerprints, distance)


def test_groups_only_near_duplicates(spark):
    long_text = generate_prose(1, 3000)
    texts = [
        generate_prose(2),
        long_text + " tail",
        long_text.upper(),
        generate_prose(3),
        long_text,
    ]
    result_df = with_duplicate_group(make_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert dict(result_df.collect()) == {0: 0, 1: 1, 2: 1, 3: 3, 4: 1}


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = assert_rows_pass_through(
        with_duplicate_group, docs, "fingerprint", "component_id"
    )
    assert {(row.doc_id, row.component_id) for row in rows} == {
        *[(None, 2), (2, 2), (3, 2), (4, 2), (None, None)],
        *[(5, 5), (6, 6), (7, 7), (8, 7), (9, 9)],
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        5,
        6,
        7,
        9,
        9,
    ]
