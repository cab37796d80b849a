"""Tests that token counts from merged chunks and cached words match full-text tokenization."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from shelftide.llm import queries, token_counts
from shelftide.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import collect_rows

# Sequences a chunk boundary can split: whitespace runs, contractions, special tokens and multibyte characters.
EDGE_CASE_FRAGMENTS = [
    *"  \n\t 　\u0085'é😀語1.",
    "'ll",
    "'s",
    " the",
    "word",
    "<|endoftext|>",
    "<|endof",
    "|>",
    "\r\n",
]


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def collect_token_counts(counts_df):
    return [row["n_tokens"] for row in collect_rows(counts_df.orderBy("doc_id"))]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer_definition())


@pytest.fixture
def attempts(monkeypatch):
    """Record the overlap and row count of each chunking attempt."""
    calls, original_chunks = [], token_counts._chunks

    def chunks_spy(texts, stride, overlap):
        calls.append((overlap, texts.count()))
        return original_chunks(texts, stride, overlap)

    monkeypatch.setattr(token_counts, "_chunks", chunks_spy)
    return calls


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_full_text_across_edge_case_chunk_boundaries(
    spark, attempts, name
):
    rng = Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 700)))
        for _ in range(200)
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        read_tokenizer_definition(name),
        chunk_chars=101,
        overlap_chars=90,
    )
    assert collect_token_counts(counts_df) == reference_token_counts(
        Tokenizer.from_str(read_tokenizer_definition(name)), texts
    )
    assert sum(row_count for _, row_count in attempts[1:]) < 20


def test_only_texts_with_unresolved_boundaries_are_retried_with_larger_overlap(
    spark, counter, attempts
):
    words = prose(Random(2), 400)
    texts = [words, f"{words} {'ab' * 200} {words}", f"{words}{' ' * 3_000}{words}"]
    counts_df = count_tokens(
        documents(spark, texts),
        read_tokenizer_definition(),
        chunk_chars=128,
        overlap_chars=64,
    )
    assert collect_token_counts(counts_df) == reference_token_counts(
        counter.tokenizer, texts
    )
    assert attempts == [(64, 3), (1_024, 2), (16_384, 1)]


def test_chunks_with_misaligned_digit_groups_are_not_merged(spark):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    digit_splitter = pre_tokenizers.Split(Regex(r"\d{1,3}|\D+"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [digit_splitter, pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    texts = [
        prefix + "".join(Random(3).choices("0123456789", k=900))
        for prefix in ("", "a", "ab")
    ]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer.to_str(), chunk_chars=99, overlap_chars=60
    )
    assert collect_token_counts(counts_df) == reference_token_counts(tokenizer, texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_cached_per_word_counts_sum_to_full_text_counts(counter, texts):
    assert counter.count(pa.array(["", *texts])[1:]).tolist() == reference_token_counts(
        counter.tokenizer, texts
    )


def test_handles_edge_case_inputs(spark, counter):
    long_text = prose(Random(4), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é <|endoftext|>"),
        (3, long_text),
        (3, long_text),
        (4, long_text),
    ]
    docs = with_colliding_columns(documents(spark, rows), "n_tokens", "n_bytes")
    actual = collect_rows(count_tokens(docs, read_tokenizer_definition()))
    texts = [row["text"] for row in actual]
    assert [row["n_tokens"] for row in actual] == reference_token_counts(
        counter.tokenizer, texts
    )
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert len(actual) == len(rows) and colliding_columns_preserved(actual)
    assert count_tokens(documents(spark, []), read_tokenizer_definition()).isEmpty()
    with pytest.raises(ValueError):
        count_tokens(
            docs, read_tokenizer_definition(), chunk_chars=10, overlap_chars=11
        )


def test_query_matches_reference_tokenizer(spark, counter, data_root):
    texts = (
        pq.read_table(data_root / "sf0.01/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = collect_rows(
        queries.token_counts(spark, str(data_root / "sf0.01")).orderBy("doc_id")
    )
    expected = [
        (count, count > 512)
        for count in reference_token_counts(counter.tokenizer, texts)
    ]
    assert [(row["n_tokens"], row["over_limit"]) for row in actual] == expected
