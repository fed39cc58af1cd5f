"""Tests for PII detection against reference regexes and for bootstrapping on synthetic contexts.

All addresses, numbers and passwords are synthetic test data.
"""

import random
import re

from rosterlake.llm.pii import BootstrapConfig, redact, with_personal_data
from tests.llm.corpus import (
    assert_rows_pass_through,
    make_edge_case_documents,
    make_documents,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"4111111111111111,4111-1111 1111 1111,+1 (555) 010-9999,10.0.0.1,0000255,256,a@b.c".split(
        ","
    ),
    *"0 1 7 . . - + @ ( ) _ % x é 🦩 ٣".split(),
    *"  \n",
]


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_identifiers(spark, texts, **options):
    rows = with_personal_data(
        make_documents(spark, texts), BootstrapConfig(**options)
    ).collect()
    return {
        row.text[s.start : s.end]
        for row in rows
        for s in row.spans
        if s.kind == "identifier"
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "+4111 1111 1111 1111", "999.1.2.3.4"]
    for row in with_personal_data(
        make_documents(spark, texts), BootstrapConfig(iterations=0)
    ).collect():
        seed_spans = [
            tuple(span) for span in row.spans if span.kind in REFERENCE_PATTERNS
        ]
        assert seed_spans == find_reference_spans(row.text), row.text


def test_bootstrapping_learns_patterns_and_values_iteratively(spark):
    local_numbers = [f"(555) 010-000{n}" for n in range(4)]
    texts = [
        *[f"Please ring me on +1 555 010 1{n:03}." for n in range(20)],
        *[f"Or ring me on {number}. The old fax: {number}" for number in local_numbers],
        "Our fax: 0100-4455; and unannounced, 0100-4455 again.",
        *[
            f"See the a{n}@b.example list, see the other list, see the last list."
            for n in range(9)
        ],
        "See the 1999-2000 list on paper, on time.",
    ]
    assert detect_identifiers(spark, texts, iterations=1) == set(local_numbers)
    assert detect_identifiers(spark, texts) == {*local_numbers, "0100-4455"}


def test_duplicate_seeds_yield_no_pattern_but_keyword_cues_still_match(spark):
    texts = ["Write to a@b.example"] * 50 + [
        "Write to room-1234567",
        'password = "hunter2000"',
    ]
    assert detect_identifiers(spark, texts) == {"hunter2000"}


def test_short_values_are_redacted_only_in_matching_contexts(spark):
    expected = {
        **{f"Ring me on +1 555 010 100{n}": "Ring me on [PHONE]" for n in range(5)},
        "Ring me on 4455": "Ring me on [IDENTIFIER]",
        'password = "abc123"': 'password = "[IDENTIFIER]"',
        "token 482913, row 482913": "token [IDENTIFIER], row 482913",
        "passwd: 7": "passwd: [IDENTIFIER]",
        "Model abc123 costs 4455": "Model abc123 costs 4455",
    }
    rows = redact(make_documents(spark, expected)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == list(expected.values())


def test_overlapping_spans_are_redacted_once(spark):
    expected = {
        "\ufeff🦩 a@b.example, é\ufeff10.0.0.1\ufeff": "\ufeff🦩 [EMAIL], é\ufeff[IP]\ufeff",
        "root@10.0.0.1.example and +1 555 010 9999": "[EMAIL] and [PHONE]",
        "+1 555 010 9999 4111111111111111 run together": "[IDENTIFIER] run together",
        "a@b.example " * 20_000: "[EMAIL] " * 20_000,
        "1 " * 200_000 + "a." * 100_000: "1 " * 200_000 + "a." * 100_000,
        None: None,
    }
    docs = make_documents(spark, expected).selectExpr("*", "7 AS Spans")
    rows = redact(docs).orderBy("doc_id").collect()
    assert [(row.text, row.Spans) for row in rows] == [
        (text, 7) for text in expected.values()
    ]


def test_handles_edge_case_rows(spark):
    rows = assert_rows_pass_through(
        with_personal_data, make_edge_case_documents(spark), "spans"
    )
    assert all(row.spans == [] for row in rows)

    input_rows = [
        (None, "a@b.example"),
        (None, "a@b.example"),
        (1, "a@b.example"),
        (1, "x a@b.example"),
    ]
    actual = with_personal_data(
        spark.createDataFrame(input_rows, "doc_id long, text string")
    ).collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        find_reference_spans(r.text) for r in actual
    ]
