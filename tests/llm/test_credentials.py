"""Tests for detecting and linking credential parts. All keys and passwords here are fake."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from articlemill.llm.credentials import (
    STANDALONE_KINDS,
    find_credentials,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zx/Lm2Vb9Ty4Kc8Wd1Rf6Hs3Jn5Pg0"

CASES = [
    ("pwd=tiny", []),
    ("user=ann host=db.example.com", []),
    (f"see {RANDOM} at https://example.com/{RANDOM}", []),
    (f"{RANDOM} pwd=tiny", []),
    ("user=ann pwd=tiny", [("account", "user=ann", 0), ("password", "pwd=tiny", 0)]),
    ("user=ann\n\npwd=tiny", []),
    (
        f"user=ann{' ' * 200}pwd=tiny",
        [("account", "user=ann", 0), ("password", "pwd=tiny", 0)],
    ),
    (f"user=ann{' ' * 201}pwd=tiny", []),
    (
        "pwd: tiny 192.0.2.1:5432",
        [("password", "pwd: tiny", 0), ("endpoint", "192.0.2.1:5432", 0)],
    ),
    (f"é {ACCESS}\n{RANDOM}", [("access", ACCESS, 0), ("random", RANDOM, 0)]),
    (
        "db://ann:tiny@db.example.com:1/x",
        [
            ("account", "ann", 0),
            ("password", "tiny", 0),
            ("endpoint", "db.example.com:1", 0),
        ],
    ),
    (
        f"login: ann, Password='made-up1'\n\n{ACCESS}",
        [
            ("account", "login: ann", 0),
            ("assign", "Password='made-up1", 0),
            ("access", ACCESS, 1),
        ],
    ),
]

PARTS = [
    "Token",
    "api_key",
    "ſecret",
    "pwd",
    "user",
    ":",
    "=",
    " ",
    "'",
    "AKIA",
    "Z9" * 3,
    "😀",
]
mixed_texts = st.lists(
    st.sampled_from([*PARTS, "ab12", "f" * 14, "\n"]), max_size=40
).map("".join)


@pytest.mark.parametrize("text, expected", CASES)
def test_weak_matches_require_nearby_complementary_part(text, expected):
    findings = find_credentials(text)
    assert [
        (part.kind, text[part.start : part.end], part.credential) for part in findings
    ] == expected


@settings(deadline=None, max_examples=500)
@given(mixed_texts)
def test_linking_does_not_change_standalone_matches(text):
    findings = [
        (f.kind, f.start, f.end)
        for f in find_credentials(text)
        if f.kind in STANDALONE_KINDS
    ]
    assert findings == brute.find_standalone_secrets(text)


def test_scan_reports_all_findings_for_edge_cases(spark):
    adversarial_texts = [
        "a" * 2_200_000 + f" {ACCESS}",
        "://a:" * 50_000,
        "user=ann pwd=tiny " * 5000,
    ]
    texts = [
        *(text for text, _ in CASES),
        "0f" * 16,
        f"uid=ann {RANDOM}",
        *corpora.EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts + adversarial_texts), (None, ACCESS), (None, ACCESS)]
    result = scan_secrets(make_documents_df(spark, rows).withColumn("secrets", lit(1)))
    expected = [
        (doc_id, [part._asdict() for part in find_credentials(text or "")])
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(result, "doc_id", "secrets") == sort_rows(expected)


def test_redaction_replaces_overlapping_findings_once(spark):
    texts = [None, "plain", f"{ACCESS} 😀 token = '{'0f' * 20}' end"]
    result = redact_secrets(
        make_documents_df(spark, list(enumerate(texts))), placeholder="#"
    )
    assert collect_sorted_tuples(result, "doc_id", "redacted_text") == [
        (0, None),
        (1, "plain"),
        (2, "# 😀 #' end"),
    ]


def test_empty_table(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []
