"""Tests for block-max WAND against brute-force scoring, and for detection of injected benchmark leaks."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelftide.llm.arrays import mix_hash64
from shelftide.llm.decontamination import find_leaks
from shelftide.llm.queries import benchmark_leaks
from shelftide.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    create_df,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import collect_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 60, 150, 10_000])
def test_wand_finds_exactly_the_items_that_reach_the_threshold(threshold):
    rng = np.random.default_rng(threshold)
    frequency = 1 / np.arange(1, 41)
    impacts = (rng.random((300, 40)) < frequency) * np.minimum(
        rng.zipf(1.5, (300, 40)), 100
    )
    query_mask = rng.random((80, 40)) < np.sqrt(frequency)
    items, terms = np.nonzero(impacts)
    index = BlockMaxIndex(mix_hash64(terms), items, impacts[items, terms])
    queries, query_terms = np.nonzero(query_mask)
    positions, term_ids = index.find_terms(mix_hash64(np.append(query_terms, 99)))
    scores = query_mask @ impacts.T
    expected = [
        (query, item, scores[query, item])
        for query, item in np.argwhere(scores >= threshold)
    ]
    assert sorted(index.search(queries[positions], term_ids, threshold)) == expected


@pytest.mark.parametrize("shard_words", [400, 1_000_000])
def test_detects_leaks_at_any_offset_without_flagging_clean_documents(
    spark, shard_words
):
    rng = Random(10)
    items = [(i, prose(rng, 30), prose(rng, 10)) for i in range(15)] + [
        (15, prose(rng, 90), None)
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited = [
        word if i % 13 else "changed" for i, word in enumerate(item_texts[2].split())
    ]
    expected = {
        f"{prose(rng, offset)} {item_texts[15]} {prose(rng, offset % 7)}": [15]
        for offset in range(0, 280, 9)
    }
    long_answer_item = (25, prose(rng, 30), prose(rng, 700))
    expected |= {
        f"{prose(rng, 60_000)} {item_texts[0]}": [0],
        item_texts[1].upper().replace(" ", ",\n") + f" {item_texts[5]}": [1, 5],
        " ".join(edited): [2],
        f"{items[3][1]} {prose(rng, 50)}": [3],
        f"{prose(rng, 50)} {items[4][2]}": [],
        " ".join(rng.sample(item_texts[6].split(), 40)): [],
        "Who wrote the first opera?": [22],
        "who wrote the first letter": [],
        f"{prose(rng, 70)} Xylophonist": [23],
        "前言。世界上最高的山峰叫什么名字呢": [24],
        f"{prose(rng, 9)} {long_answer_item[1]}": [25],
        "why": [],
        "": [],
        None: [],
    }
    edge_cases = [
        items[0],
        (20, None, None),
        (21, "", ""),
        (22, "who wrote the first opera"),
        (23, "xylophonist"),
    ]
    edge_cases += [
        (24, "世界上最高的山峰叫什么名字？"),
        long_answer_item,
        (26, "Why?", prose(rng, 30)),
    ]
    docs = with_colliding_columns(
        documents(spark, [*expected, (None, item_texts[7]), (None, item_texts[7])]),
        "leaks",
        "contaminated",
    )
    actual = collect_rows(
        find_leaks(
            docs,
            create_df(spark, ITEMS_SCHEMA, items + edge_cases),
            shard_words=shard_words,
        )
    )
    assert len(actual) == len(expected) + 2 and colliding_columns_preserved(actual)
    for row in actual:
        assert [leak["item_id"] for leak in row["leaks"]] == expected.get(
            row["text"], [7]
        )
        assert row["contaminated"] == bool(row["leaks"])
    overlaps = {
        leak["item_id"]: (leak["question_overlap"], leak["answer_overlap"])
        for row in actual
        for leak in row["leaks"]
    }
    assert (overlaps[0], overlaps[3], overlaps[15]) == ((1, 1), (1, 0), (1, 1))


def coverage_ratio(tokens, passage):
    ngrams = {tuple(passage[i : i + 4]) for i in range(len(passage))}
    matched_spans = [
        range(i, i + 4)
        for i in range(len(tokens) - 3)
        if tuple(tokens[i : i + 4]) in ngrams
    ]
    return len(set().union(*matched_spans)) / len(tokens)


def test_leaks_match_brute_force_reference(spark):
    rng = Random(19)
    items = [
        (words(rng, rng.randint(8, 40)), words(rng, rng.randint(6, 24)))
        for _ in range(25)
    ]

    def sample_excerpt():
        item_words = sum(rng.choice(items), [])
        return (
            words(rng, rng.randint(0, 150))
            + item_words[rng.randint(0, 15) : rng.randint(15, 64)]
        )

    def is_leak(passage, question, answer):
        return coverage_ratio(question, passage) >= (
            0.3 if coverage_ratio(answer, passage) >= 0.6 else 0.6
        )

    texts = [sample_excerpt() + sample_excerpt() for _ in range(120)]
    expected = [
        [
            i
            for i, item in enumerate(items)
            if any(is_leak(text[n : n + 128], *item) for n in range(0, len(text), 64))
        ]
        for text in texts
    ]
    items_df = create_df(
        spark, ITEMS_SCHEMA, [(i, *map(" ".join, item)) for i, item in enumerate(items)]
    )
    actual = (
        find_leaks(documents(spark, map(" ".join, texts)), items_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [leak.item_id for leak in row.leaks] for row in actual
    ] == expected and [] in expected


def test_bm25_is_normalized_by_question_self_score(spark):
    rng = Random(11)
    vocabulary = words(rng, 7)
    items = [rng.choices(vocabulary, k=rng.randint(20, 50)) for _ in range(12)]
    term_freqs = [
        Counter(zip(tokens, tokens[1:]))
        for item in items
        for tokens in (item, ["answer"] * 6)
    ]
    length_norm = 1.2 * (
        0.25
        + 0.75
        * term_freqs[0].total()
        / np.mean([counts.total() for counts in term_freqs])
    )
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    idf = {
        term: math.log(1 + (24.5 - count) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    weights = {
        term: idf[term] * tf / (tf + length_norm) for term, tf in term_freqs[0].items()
    }
    passage = items[0][:-5]
    items_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(i, " ".join(item), "answer " * 6) for i, item in enumerate(items)],
    )
    leak = find_leaks(documents(spark, [" ".join(passage)]), items_df).first().leaks[0]
    assert leak.bm25 == pytest.approx(
        sum(map(weights.get, set(zip(passage, passage[1:])))) / sum(weights.values()),
        abs=1e-5,
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b c d e f g"])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d e f g")])
    assert find_leaks(docs, items.limit(0)).select("contaminated", "leaks").first() == (
        False,
        [],
    )
    assert find_leaks(docs.limit(0), items).isEmpty()


def test_benchmark_leaks_query_flags_contaminated_sample_documents(spark, data_root):
    docs, items = (
        pq.read_table(data_root / f"sf0.01/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc["doc_id"]: any(
            item["text"].upper() in doc["text"].upper() for item in items
        )
        for doc in docs
    }
    actual = benchmark_leaks(spark, str(data_root / "sf0.01"))
    assert dict(actual.select("doc_id", "contaminated").collect()) == expected
