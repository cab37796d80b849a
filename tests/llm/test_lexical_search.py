"""Tests for top-k search with term presence masks against brute-force scoring."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelftide.llm import lexical_search, queries
from shelftide.llm.lexical_search import search_documents
from shelftide.llm.presence_masks import TopKDocuments, Segment
from tests.llm.corpus import (
    documents,
    create_df,
    run_corpus_sql,
    with_colliding_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_search_scores(docs, items, top=10):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_length = sum(terms.total() for _, terms in docs)

    def score(query_terms, terms):
        length_norm = 25 + 75 * terms.total() * len(docs) // total_length
        total = 0
        for term in query_terms.keys() & terms.keys():
            idf = math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            total += (
                query_terms[term]
                * idf
                * (10**9 * terms[term] // (1000 * terms[term] + 8 * length_norm))
            )
        return total

    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        ranking = sorted(
            (-score(query_terms, terms), doc_id is None, doc_id or 0)
            for doc_id, terms in docs
        )
        for rank, (neg_score, is_null_id, doc_id) in enumerate(ranking[:top], start=1):
            if neg_score:
                yield dict(
                    item_id=item_id,
                    rank=rank,
                    doc_id=None if is_null_id else doc_id,
                    score=-neg_score,
                )


def test_top_k_with_ties_is_exact_across_segments_and_blocks(spark, monkeypatch):
    rng = Random(1)
    vocabulary = words(rng, 300)

    def make_text(count):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=count)
        )

    duplicate_text = make_text(20)
    texts = [
        duplicate_text if i % 3 == 0 else make_text(rng.randint(1, 120))
        for i in range(900)
    ]
    docs = list(zip(rng.sample(range(-500, 5_000), len(texts)), texts))
    items = list(
        enumerate(
            [
                duplicate_text,
                " ".join(vocabulary),
                *(make_text(rng.randint(1, 70)) for _ in range(30)),
            ]
        )
    )
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", 70)
    actual = search_documents(
        documents(spark, docs).repartition(3),
        create_df(spark, ITEMS_SCHEMA, items),
        block_bytes=5_000,
    )
    assert_same_rows(collect_rows(actual), list(reference_search_scores(docs, items)))


def test_prunes_masks_below_top_k_threshold():
    # The common term 0 occurs in every document, and the rare term 1 in every hundredth document.
    cells = np.concatenate([np.arange(6_400), 6_400 + np.arange(0, 6_400, 100)])
    doc_keys = np.array([np.zeros(6_400), np.arange(6_400)], np.int64)
    segment = Segment(cells, np.ones_like(cells), doc_keys, terms=2, width=6_400)
    top_k = TopKDocuments(3)
    assert segment.search(np.array([0, 1]), np.array([1, 50]), top_k) == 64
    assert top_k.rows.tolist() == [[-51] * 3, [0] * 3, [0, 100, 200]]


def test_search_handles_edge_cases(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Élan_Vital x"),
        (4, "Élan_Vital x"),
        (4, "Élan_Vital x"),
    ]
    docs += [
        (5, "élan vital"),
        (2**63 - 1, "VITAL"),
        (6, "filler " * 400_000 + "needle"),
    ]
    items = [
        (1, None),
        (2, "--"),
        (3, "vital, Vital! Élan"),
        (None, "needle"),
        (4, "x"),
        (4, "x"),
        (4, "absent"),
    ]
    items_df = with_colliding_columns(
        create_df(spark, ITEMS_SCHEMA, items), "query", "block", "rank"
    )
    actual = search_documents(
        with_colliding_columns(documents(spark, docs), "score", "rank"), items_df, top=4
    )
    assert_same_rows(
        collect_rows(actual), list(reference_search_scores(docs, items, top=4))
    )
    assert search_documents(documents(spark, []), items_df).isEmpty()
    assert search_documents(
        documents(spark, docs), create_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()
    with pytest.raises(ValueError):
        search_documents(documents(spark, docs), items_df, top=0)


def test_benchmark_search_query_matches_reference_sql(spark, data_root):
    actual = queries.benchmark_matches(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        collect_rows(actual),
        run_corpus_sql(data_root / "sf0.01", queries.BENCHMARK_MATCHES_SQL),
    )
