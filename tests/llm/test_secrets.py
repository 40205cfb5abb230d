"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelyard.llm import queries, secrets
from parcelyard.llm.spans import find_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_column_in_id_order

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KEYWORDS = ["Token", "api_key", "paſſwd", "to\u212aen"]
FRAGMENTS = [
    *SECRET_KEYWORDS,
    "=",
    ": ",
    '"',
    " ",
    "abc",
    "😀",
    "AKIA",
    "Z" * 8,
    "0a1b2c3d4e5f",
]


def find_reference_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, warehouse):
    return secrets.fit_secret_model(
        secrets.build_training_samples(queries.read_corpus_table(spark, warehouse))
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=400, deadline=None)
def test_patterns_match_reference_detectors(text):
    assert [
        span[:3] for span in find_spans(secrets.PATTERNS, pa.array([text]))[0]
    ] == find_reference_spans(text)


def test_minimum_length_boundaries_and_overlapping_spans():
    texts = [
        "token=12345",
        "😀 token=123456",
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "f" * 23,
        "secret:" + "f" * 24,
    ]
    expected = [
        [],
        [("assign", 2, 14)],
        [],
        [("access", 0, 20)],
        [],
        [("assign", 0, 31), ("hex", 7, 31)],
    ]
    assert [
        [span[:3] for span in spans]
        for spans in find_spans(secrets.PATTERNS, pa.array(texts))
    ] == expected


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits, "0123456789ABCDEF", string.ascii_letters],
)
def test_detects_unseen_random_keys(model, alphabet):
    rng = random.Random(6)
    spans_per_text = model.scan(
        pa.array([f"clé {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)])
    )
    assert sum(spans == [("random", 4, 36, False)] for spans in spans_per_text) >= 190


def test_does_not_flag_words_identifiers_or_numbers(model):
    benign_text = """
        internationalization get_connection_timeout AbstractSingletonProxyFactory MAX_RETRY_INTERVAL_SECONDS
        /usr/share/dictionary/words 2021-11-15-release-notes 1234567890123456 Donaudampfschifffahrt
    """
    assert model.scan(pa.array([benign_text])) == [[]]


def test_preserves_edge_case_texts_and_redacts_trailing_secrets(spark, model):
    key = "q7Zp0XvK3mWb9RfT2yLc8HdN"
    cases = {f"é token = {'ab12' * 8} and {key}": "é [REDACTED] and [REDACTED]"}
    cases[f"{EDGE_CASE_TEXTS[-1]} {key}"] = f"{EDGE_CASE_TEXTS[-1]} [REDACTED]"
    redacted_df = secrets.redact_secrets(
        documents(spark, [*EDGE_CASE_TEXTS[:-2], *cases]), model
    )
    assert collect_column_in_id_order(redacted_df, "text") == [
        *EDGE_CASE_TEXTS[:-2],
        *cases.values(),
    ]
    assert not any(
        collect_column_in_id_order(secrets.scan_secrets(redacted_df, model), "spans")
    )


def test_model_fit_on_empty_corpus_detects_no_random_keys(spark):
    model = secrets.fit_secret_model(
        secrets.build_training_samples(documents(spark, []))
    )
    assert model.scan(pa.array(["q7Zp0XvK3mWb9RfT2yLc8HdN"])) == [[]]
    assert secrets.scan_secrets(documents(spark, []), model).collect() == []


def test_query_reports_reference_spans_and_does_not_flag_ordinary_words(
    spark, warehouse
):
    findings_df = queries.secret_findings(spark, warehouse)
    for row in findings_df.join(
        queries.read_corpus_table(spark, warehouse), "doc_id"
    ).collect():
        expected = [":".join(map(str, span)) for span in find_reference_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected
        assert not any(
            row.text[int(start) : int(end)].isalpha()
            for start, end in re.findall(r"random:(\d+):(\d+)", row.spans)
        )
