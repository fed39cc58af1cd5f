"""Tests for per-file license detection in synthetic repositories."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from rosterlake.llm.license_templates import TEMPLATES
from rosterlake.llm.licenses import RESERVED, UNKNOWN, with_license
from tests.llm.corpus import (
    assert_rows_pass_through,
    generate_prose,
    with_conflicting_columns,
)

FILE_SCHEMA = "repo string, path string, text string"


def comment_out(text):
    return "".join(f"# {line}\n" for line in text.splitlines())


def test_uses_in_file_notice_or_inherits_nearest_directory_license(spark):
    mit = f"Copyright (c) 2020 Example Ltd\n\n{TEMPLATES['MIT'][0]}\n\nNo warranty."
    apache = comment_out(
        f"Copyright Example\nAll rights reserved.\n\n{TEMPLATES['Apache-2.0'][0]}"
    )
    long_text = f"{generate_prose(1, 60_000)} Licensed under CC BY-SA 4.0."
    expected = [
        ("a", "LICENSE", mit, "MIT", "LICENSE"),
        ("a", "main.py", "print(1)", "MIT", "LICENSE"),
        ("a", "./src//deep/er/x.py", "A driving licence is needed.", "MIT", "LICENSE"),
        ("a", "src/own.py", apache + "import os", "Apache-2.0", "src/own.py"),
        (
            "a",
            "src/id.c",
            "// SPDX-License-Identifier: GPL-3.0-only",
            "GPL-3.0",
            "src/id.c",
        ),
        ("a", "src/reserved.py", "# All rights reserved.", "MIT", "LICENSE"),
        ("a", "src/license_check.py", "x = 1", "MIT", "LICENSE"),
        ("a", "lib/COPYING", TEMPLATES["GPL-2.0"][0], "GPL-2.0", "lib/COPYING"),
        ("a", "lib/x/y.c", "", "GPL-2.0", "lib/COPYING"),
        ("a", "library/y.c", "", "MIT", "LICENSE"),
        ("a", "lib/odd/Licence.txt", "Ask us first.", UNKNOWN, "lib/odd/Licence.txt"),
        ("a", "lib/odd/z.c", "", UNKNOWN, "lib/odd/Licence.txt"),
        ("b", "lib/x/y.c", "", None, None),
        ("b", "r.txt", "All rights reserved.", RESERVED, "r.txt"),
        ("b", "end.txt", long_text, "CC-BY-SA-4.0", "end.txt"),
    ]
    result_df = with_license(
        spark.createDataFrame([row[:3] for row in expected], FILE_SCHEMA)
    )
    assert {
        row[:2]: row[2:] for row in result_df.drop("text", "similarity").collect()
    } == {row[:2]: row[3:] for row in expected}


def test_each_template_matches_its_own_license(spark):
    rows = [
        (name, "a.py", comment_out(text))
        for name in TEMPLATES
        for text in TEMPLATES[name]
    ]
    actual = with_license(spark.createDataFrame(rows, FILE_SCHEMA)).collect()
    assert [
        row for row in actual if (row.license, row.similarity) != (row.repo, 1)
    ] == []


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["free license to use and to share"], "B": ["license to read"]}
    text = "A free license to use, to use and to share"

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    def compute_normalized_tf_idf(text):
        doc_freqs = Counter(
            term for (template,) in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(2 / max(doc_freqs[term], 1)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text_vector = compute_normalized_tf_idf(text)
    template_vector = compute_normalized_tf_idf(templates["A"][0])
    cosine = sum(
        weight * text_vector.get(term, 0) for term, weight in template_vector.items()
    )
    (row,) = with_license(
        spark.createDataFrame([("r", "p", text)], FILE_SCHEMA), templates
    ).collect()
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License"
    isc = "Released under the ISC License"
    expected = [
        (None, None, None, None),
        (None, None, mit, "MIT"),
        *[(None, "LICENSE-MIT", mit, "MIT")] * 2,
        (None, "LICENSE-ISC", isc, "ISC"),
        (None, "tie.c", None, "ISC"),
        (None, "", "", "ISC"),
        ("a", "LICENSE", None, UNKNOWN),
    ]
    files_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in expected], FILE_SCHEMA)
    )
    rows = assert_rows_pass_through(
        with_license, files_df, "license", "similarity", "license_path"
    )
    assert Counter((*row[:3], row.license) for row in rows) == Counter(expected)
