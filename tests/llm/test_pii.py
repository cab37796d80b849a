"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm.boosting import fit_boosted_trees
from shelftide.llm.pii import redact_pii, train_pii_model
from shelftide.llm.pii_candidates import (
    PREFILTER_PATTERN,
    candidates,
    find_certain_spans,
    iter_candidate_lines,
)
from shelftide.llm.pii_surrogates import generate_surrogate_examples
from shelftide.llm.queries import personal_data_spans
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import collect_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[pii_type]


def reference_spans(text):
    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(7)
    return documents(spark, [prose(rng, 40) for _ in range(200)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_pii_model(generate_surrogate_examples(corpus))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (\né٣019",
                "255",
                "256",
                "1.2.",
                "b@c.d",
                "4111111111111111",
                "+1 555 010 ",
            ]
        )
    )
)
def test_certain_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [
        span
        for offset, line in iter_candidate_lines(text)
        for span in find_certain_spans(line, offset)
    ]
    assert sorted(actual) == sorted(reference_spans(text))


FUZZ_FRAGMENTS = [
    *"afé .:=-'",
    " at ",
    "(AT)",
    " dot ",
    "[dot]",
    "org",
    "Password",
    "key",
    " is ",
    "bearer ",
    "x" * 20,
]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=12).map("".join))
def test_candidate_lines_pass_prefilter_in_python_and_arrow(line):
    if any(candidates(line)):
        assert (
            any(iter_candidate_lines(line))
            and pc.match_substring_regex(line, PREFILTER_PATTERN).as_py()
        )


def test_redacts_candidates_by_context_and_certain_spans_unconditionally(spark, model):
    digest = "9f2c4e7a1b8d3f6c0e5a7b9d2f4c6e8a0b1d3f5c"
    expected = {
        "😀 jo@mail.example\n10.0.0.1 and 4111 1111 1111 1111": "😀 [EMAIL]\n[IP] and [CARD]",
        "ring +1 (202) 555-0147 or (202) 555-0148 soon": "ring [PHONE] or [PHONE] soon",
        "write joanna [at] example [dot] org today": "write [EMAIL] today",
        "my phone: 2025550149 thanks": "my phone: [PHONE] thanks",
        f'use token = "{digest}" here': 'use token = "[SECRET]" here',
        "to 10.0.0.1@mail.example": "to [EMAIL]",
        "write to joanna at example.org": "write to [EMAIL]",
        "password: hunter2!x": "password: [SECRET]",
        'password = "correctHorseBatteryStapleXyz"': 'password = "[SECRET]"',
    }
    non_pii_texts = [
        None,
        "",
        "your order 2025550149 left",
        "the key is simple, as shown at example.org",
        f"see commit {digest} too",
        "on 2024-03-15, version 2.0",
        "a" * 300_000 + "1" * 300_000,
    ]
    expected |= {text: text for text in non_pii_texts} | {
        "word " * 100_000 + "jo@mail.example": "word " * 100_000 + "[EMAIL]"
    }
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in [*expected] * 2]), "spans"
    )
    actual = collect_rows(redact_pii(docs, model))
    assert len(actual) == 2 * len(expected) and colliding_columns_preserved(actual)
    for row in actual:
        assert row["redacted_text"] == expected[row["text"]]
    overlapping = next(
        row["spans"] for row in actual if row["redacted_text"] == "to [EMAIL]"
    )
    assert [tuple(span.values()) for span in overlapping] == [
        ("email", 3, 24, True),
        ("ip", 3, 11, True),
    ]


def test_recall_and_precision_on_held_out_surrogates(corpus, model):
    examples = generate_surrogate_examples(corpus, 1_500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    outcomes = [
        (bool(row.truth), bool(row.spans))
        for row in redact_pii(examples, model).collect()
    ]
    assert np.mean([detected for has_pii, detected in outcomes if has_pii]) >= 0.95
    assert np.mean([has_pii for has_pii, detected in outcomes if detected]) >= 0.95


def test_model_trained_on_empty_input_redacts_only_certain_spans(spark):
    empty_df = documents(spark, [])
    model = train_pii_model(generate_surrogate_examples(empty_df, 10).limit(0))
    assert (
        redact_pii(documents(spark, ["a@b.example 202-555-0147"]), model).first()[-1]
        == "[EMAIL] 202-555-0147"
    )
    assert redact_pii(empty_df, model).isEmpty()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2_000, 4)).astype(float)
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 3)
    trees = fit_boosted_trees(features[:1_500], labels[:1_500])
    assert (
        np.mean((trees.probabilities(features[1_500:]) > 0.5) == labels[1_500:]) > 0.99
    )


def test_query_span_counts_and_hashes_match_reference(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    }
    for row in collect_rows(personal_data_spans(spark, str(data_root / "sf0.01"))):
        spans = reference_spans(texts.pop(row["doc_id"]))
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert [row[f"n_{pii_type}"] for pii_type in PII_PATTERNS] == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
    assert not texts
