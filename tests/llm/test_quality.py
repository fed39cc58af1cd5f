"""Tests for text statistics, robust estimates (against NumPy) and low-quality text filtering."""

import re

import numpy as np
import pytest

from rosterlake.llm import robust
from rosterlake.llm.quality import STATISTICS, with_quality_verdict, with_statistics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)


def with_verdict(docs):
    return with_quality_verdict(with_statistics(docs))


def test_statistics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "é🦩\xa0x\v<a>#": (2, 8, 3, 0, 0),
        "a b\n \na b\n \na b \na b\r": (8, 8, 0, 1, 8),
        "x a b c y a b c a b": (10, 10, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
    }
    rows = (
        with_statistics(make_documents(spark, expected))
        .select("text", *STATISTICS[:5])
        .collect()
    )
    assert {row.text: row[1:] for row in rows} == expected


def test_chi_square_quantiles():
    assert robust.chi_square_quantile(0.975, 1) == pytest.approx(5.024, abs=0.001)
    assert robust.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=0.001)


def test_mcd_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 2]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    contaminated = np.concatenate([inliers, rng.normal([11, -9], 0.3, (2000, 2))])
    rows = [("sound", v) for v in inliers.tolist()] + [
        ("spoilt", v) for v in contaminated.tolist()
    ]
    rows.append(("one", [1.0, 2.0]))
    points_df = spark.createDataFrame(rows, "group string, vector array<double>")
    fits_df = robust.minimum_covariance_determinant(points_df, floors=[0.01, 0.01])
    fits = {fit.group: fit for fit in fits_df.collect()}

    subset = contaminated
    for _ in range(50):
        offsets = contaminated - (
            np.median(contaminated, axis=0)
            if subset is contaminated
            else subset.mean(axis=0)
        )
        inv_covariance = (
            np.eye(2) if subset is contaminated else np.linalg.inv(np.cov(subset.T))
        )
        subset = contaminated[
            ((offsets @ inv_covariance) * offsets).sum(axis=1).argsort()[:3000]
        ]
    assert fits["spoilt"].center == pytest.approx(subset.mean(axis=0), abs=0.05)
    assert fits["spoilt"].center == pytest.approx([3, -1], abs=0.15)
    assert fits["sound"].scatter == pytest.approx(covariance.ravel(), abs=0.25)
    assert fits["one"].center == pytest.approx([1, 2])


def test_quality_outliers_are_detected_per_language_and_source(spark):
    def generate_long_words(seed):
        return re.sub("(?<=[aeni]) ", "", generate_prose(seed, 360))

    groups = {
        ("en", "web", True): [generate_prose(seed) for seed in range(100)],
        ("en", "web", False): [
            generate_prose(1).upper(),
            generate_prose(2).replace(" ", " | "),
            generate_long_words(3),
            *[generate_prose(4).replace(" ", "### ")] * 300,
        ],
        ("en", "tiny", False): [generate_prose(5).upper()],
        ("de", "web", True): [generate_long_words(seed) for seed in range(100)],
    }
    rows = [
        (should_keep, text, *group, 0)
        for (*group, should_keep), texts in groups.items()
        for text in texts
    ]
    docs = spark.createDataFrame(
        [(int(should_keep), *rest) for should_keep, *rest in rows], DOCUMENT_SCHEMA
    )
    actual = with_verdict(docs).collect()
    assert not any(row.base_failed for row in actual)
    assert [row for row in actual if row.kept != row.doc_id] == []


def test_handles_edge_case_rows(spark):
    added_columns = *STATISTICS, "base_failed", "distance", "kept"
    for row in assert_rows_pass_through(
        with_verdict, make_edge_case_documents(spark), *added_columns
    ):
        assert (
            row.base_failed == (row.n_words < 50) == (row.distance is None) != row.kept
        )
