"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``d`` if and only if their Hamming balls of radius
``d / 2`` share a variant. Each distinct fingerprint therefore emits every variant in its ball, the
variants are shuffled, and fingerprints that collide on a variant are linked.

A ball of radius 2 has 2,081 variants, too many to shuffle individually. Variants are instead
bucketed by their low bytes, which form the shuffle key. All variants of a fingerprint in the same
bucket are shuffled as one row and expanded by the receiving task. Oversized buckets are split on
the next byte, down to a single variant if necessary, so task size does not grow with the corpus or
with the size of a near-duplicate group.
"""

from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rosterlake.functions.names import quoted
from rosterlake.llm.batches import with_arrow_columns
from rosterlake.llm.columns import (
    left_join_by_key,
    document_key,
    unique_column_name,
    encode_utf8,
)
from rosterlake.operators.graph import connected_components
from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET_VARIANTS = 1 << 22

_FINGERPRINT_BITS = 64
_HASH_SEED = 42


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of a text's shingle hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with too few words is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        docs, compute_fingerprints, "fingerprint long", encode_utf8()
    )


def with_duplicate_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked. Null and empty texts are
    matched like any other, and duplicate rows share a group. A group with only null IDs has a null
    ``component_id``. Existing columns with either name are replaced. Empty input gives empty output.
    """
    groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    components = groups.selectExpr(
        "key", "fingerprint", "leader.doc_id AS component_id"
    )
    return left_join_by_key(docs, document_key(), components)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``with_duplicate_group`` group, leaving its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by the
    text hash, then by a hash of the other columns. Exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    groups = _find_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.where("key = leader").select(col("key").alias(key_col))
    tiebreak_cols = [
        col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(xxhash64(*tiebreak_cols))
    # Match the stored key's exact type so the join needs no cast and reuses the window's shuffle.
    return (
        docs.withColumn(
            key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .where(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` linked to another.

    ``max_bucket_variants`` limits the variants a task holds in memory and never affects the result.
    """
    radius = (max_distance + 1) // 2
    ball_masks = _bit_flip_masks(range(_FINGERPRINT_BITS), radius)

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _bucket_edges(ball_masks, max_distance, bucket)

    with Scratch(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = scratch.materialize(
            fingerprints.select("fingerprint").distinct()
        )
        edges = (
            _bucket_hamming_balls(
                distinct_fingerprints, radius, max_bucket_variants, scratch
            )
            .groupBy("depth", "bucket")
            .applyInArrow(find_edges, "high long, low long")
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct document ``key``, its ``fingerprint`` and canonical key (``leader``)."""
    fingerprinted_docs = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    fingerprints = materialize(
        fingerprinted_docs.select(document_key().alias("key"), "fingerprint").distinct()
    )
    members = materialize(
        lookup(
            fingerprints,
            fingerprint_components(fingerprints, max_distance),
            ["fingerprint"],
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = members.groupBy("component").agg(
        expr("min(struct(key.doc_id IS NULL, key)).key AS leader")
    )
    return lookup(members, canonical_keys, ["component"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, _FINGERPRINT_BITS
    )
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _bit_flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the given bits set."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _bucket_hamming_balls(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int, scratch: Scratch
) -> DataFrame:
    """Return one row per fingerprint and ``bucket``, keyed on its variants' low ``depth`` bits."""
    pending_df = fingerprints.selectExpr("fingerprint", "0L AS flipped")
    remaining_flips = radius - bit_count("flipped")
    completed_dfs = []
    for depth in range(8, _FINGERPRINT_BITS + 1, 8):
        byte_masks = [
            _bit_flip_masks(range(depth - 8, depth), max_flips).view(np.int64)
            for max_flips in range(radius + 1)
        ]
        masks_sql = ", ".join(
            f"array({', '.join(f'{m}L' for m in masks)})" for masks in byte_masks
        )
        bucketed_df = (
            pending_df.select(
                "*", explode(expr(f"array({masks_sql})")[remaining_flips]).alias("flip")
            )
            .selectExpr("fingerprint", "flipped | flip AS flipped", f"{depth} AS depth")
            .withColumn(
                "bucket",
                expr(f"shiftleft(fingerprint ^ flipped, {_FINGERPRINT_BITS - depth})"),
            )
        )
        ball_sizes = np.cumsum(
            [comb(_FINGERPRINT_BITS - depth, count) for count in range(radius + 1)]
        )
        bucket_sizes = bucketed_df.groupBy("bucket").agg(
            F.sum(lit(ball_sizes.tolist())[remaining_flips]).alias("load")
        )
        oversized_buckets, metrics = scratch.measured(
            bucket_sizes.where(
                f"load > {max_bucket_variants} AND {depth} < {_FINGERPRINT_BITS}"
            ),
            buckets=F.count("*"),
        )
        if not metrics["buckets"]:
            break
        completed_dfs.append(bucketed_df.join(oversized_buckets, "bucket", "left_anti"))
        pending_df = scratch.materialize(
            bucketed_df.join(oversized_buckets, "bucket", "left_semi")
        )
    return reduce(DataFrame.unionByName, completed_dfs, bucketed_df).drop("flipped")


def _bucket_edges(
    ball_masks: np.ndarray, max_distance: int, bucket: pa.Table
) -> pa.Table:
    """Return edges that yield the same connected components as all matching pairs in a bucket."""
    depth = bucket["depth"][0].as_py()
    low_bits = np.uint64((1 << depth) - 1)
    signed_fingerprints = np.sort(bucket["fingerprint"].to_numpy())
    fingerprints = signed_fingerprints.view(np.uint64)
    prefix = bucket["bucket"].to_numpy().view(np.uint64)[0] >> np.uint64(
        _FINGERPRINT_BITS - depth
    )
    remaining_flips = np.bitwise_count(ball_masks).max() - np.bitwise_count(
        (fingerprints ^ prefix) & low_bits
    )

    variants, node_ids = [], []
    for max_flips in np.unique(remaining_flips):
        masks = ball_masks[
            ((ball_masks & low_bits) == 0) & (np.bitwise_count(ball_masks) <= max_flips)
        ]
        indices = np.flatnonzero(remaining_flips == max_flips).astype(np.int32)
        variants.append(
            ((fingerprints[indices] & ~low_bits | prefix)[:, None] ^ masks).ravel()
        )
        node_ids.append(np.repeat(indices, len(masks)))

    src, dst = _colliding_pairs(
        np.concatenate(variants), np.concatenate(node_ids), fingerprints
    )
    is_match = np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= max_distance
    roots = _label_components(len(fingerprints), src[is_match], dst[is_match])
    is_child = roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "high": signed_fingerprints[is_child],
            "low": signed_fingerprints[roots[is_child]],
        }
    )


def _colliding_pairs(
    variants: np.ndarray, node_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint that shares a variant with the fingerprint nearest to that variant.

    Returns distinct index pairs. Any fingerprint with a match through the variant also matches the
    nearest one, so this star graph has the same connectivity as an all-pairs comparison.
    """
    sorted_variants = np.sort(variants)
    is_shared = (
        pd.Series(variants)
        .isin(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
        .to_numpy()
    )
    variants = variants[is_shared]
    node_ids = node_ids[is_shared]
    order = np.lexsort(
        (node_ids, np.bitwise_count(variants ^ fingerprints[node_ids]), variants)
    )
    variants = variants[order]
    node_ids = node_ids[order].astype(np.int64)
    nearest_ids = node_ids[np.searchsorted(variants, variants)]
    return np.divmod(
        pd.unique(node_ids * len(fingerprints) + nearest_ids), len(fingerprints)
    )


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
