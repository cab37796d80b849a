"""Tests for MinHash sketches, alignment and near-duplicate clustering against all-pairs edit distance."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.llm import near_duplicates
from shelftide.llm.arrays import hashed_words
from shelftide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelftide.llm.order_minhash import OrderMinHash, within_edit_distance
from tests.brute_force.graphs import connected_components
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    create_df,
    prose,
    with_colliding_columns,
    words,
)
from tests.support import collect_rows


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for symbol in first:
        prev_row, row = row, [row[0] + 1]
        for i, other in enumerate(second):
            row.append(
                min(prev_row[i] + (symbol != other), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def are_similar(first, second):
    max_edits = max(len(first), len(second)) // 5
    return (
        len(set(first) - set(second)) <= max_edits
        and edit_distance(first, second) <= max_edits
    )


def is_anchored(text, other):
    shingles = {tuple(other[i : i + 5]) for i in range(len(other) - 4)}
    anchors = [i for i in range(len(text) - 4) if tuple(text[i : i + 5]) in shingles]
    return 5 * sum(
        any(-5 <= pos - anchor < 10 for anchor in anchors) for pos in range(len(text))
    ) >= 4 * len(text)


def reference_clusters(texts):
    """Map each text's index to its cluster by comparing all pairs not already in the same cluster."""
    clusters = {i: {i} for i in range(len(texts))}
    for (a, first), (b, second) in combinations(enumerate(texts), 2):
        if b not in clusters[a] and are_similar(first, second):
            if is_anchored(first, second) and is_anchored(second, first):
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return clusters


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=25)
)
def test_banded_edit_distance_matches_reference_at_every_limit(first, second):
    longer, shorter = sorted((first, second), key=len, reverse=True)
    distance = edit_distance(longer, shorter)
    for limit in range(len(longer) - len(shorter), len(longer) + 2):
        assert within_edit_distance(longer, shorter, limit) == (distance <= limit)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = Random(12)
    parts = [prose(rng, 200) for _ in range(8)]
    texts = [
        " ".join(parts),
        " ".join(parts).upper(),
        " ".join(parts[::-1]),
        " ".join(parts * 3),
    ]
    for minima in (2, 3):
        sketches = OrderMinHash(minima=minima, sketches=2_000).sketch(
            hashed_words(texts)
        )
        match_rates = [
            np.mean(sketches.row(0) == sketches.row(other)) for other in (1, 2, 3)
        ]
        # For sketches to match, all minima must fall in one of the eight parts, or in the first of the three repeats.
        assert match_rates[0] == 1 and match_rates[1:] == pytest.approx(
            [8 ** (1 - minima), 3**-minima], abs=0.025
        )


def test_recall_by_word_edit_distance(spark):
    rng, pairs = Random(18), []
    for length, percent, _ in product((25, 60, 200), range(0, 21, 2), range(10)):
        text = words(rng, length)
        edit_positions = set(rng.sample(range(length), max(length * percent // 100, 1)))
        pairs.append(
            (
                percent,
                text,
                [
                    f"{word}x" if i in edit_positions else word
                    for i, word in enumerate(text)
                ],
            )
        )
    assert all(are_similar(text, edited) for _, text, edited in pairs)
    actual = find_near_duplicates(
        documents(spark, [" ".join(text) for _, *texts in pairs for text in texts])
    )
    clusters = dict(actual.select("doc_id", "class_id").collect())
    assert all(
        cluster_id // 2 == doc_id // 2 for doc_id, cluster_id in clusters.items()
    )
    matches = [
        (percent, clusters[2 * i + 1] == 2 * i) for i, (percent, *_) in enumerate(pairs)
    ]
    assert np.mean([is_match for _, is_match in matches]) >= 0.9
    assert np.mean([is_match for percent, is_match in matches if percent <= 10]) >= 0.98


def test_deduplication_is_order_independent_and_handles_empty_input(spark):
    rows = [(1, "one text from many sources", "en", source) for source in "abcdef"]
    results = [
        drop_near_duplicates(documents(spark, ordering)).collect()
        for ordering in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("tile_words", [8_000, 600_000])
def test_clusters_match_all_pairs_reference(spark, tile_words):
    rng = Random(13)
    shared_prefix = words(rng, 60)
    base = words(rng, 80)
    chain = [words(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    excluded_base = words(rng, 80)
    texts = [
        *chain,
        *(apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(90)),
        *(apply_random_edits(rng, excluded_base, 3) for _ in range(30)),
        *(shared_prefix + words(rng, rng.randint(8, 40)) for _ in range(60)),
        base[40:] + base[:40],
    ]
    rng.shuffle(texts)
    clusters = reference_clusters(texts)
    actual = find_near_duplicates(
        documents(spark, map(" ".join, texts)), tile_words=tile_words
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        members = clusters[row.doc_id]
        assert (row.class_id, row.class_size, row.is_duplicate) == (
            min(members),
            len(members),
            row.doc_id != min(members),
        )


def test_clusters_stay_connected_across_long_chains_of_centres(spark):
    rng = Random(15)
    edges = [
        (node - rng.randint(1, min(node % 40, 3)), node)
        for node in range(120)
        if node % 40
    ]
    clusters = near_duplicates._assign_clusters(
        create_df(spark, "a bigint, b bigint", edges)
    )
    cluster_by_node = dict(
        near_duplicates._with_cluster(spark.range(120).toDF("node"), clusters).collect()
    )
    components = connected_components(
        [
            tuple(row)
            for row in near_duplicates._link_chained_clusters(clusters).collect()
        ]
    )
    assert [min(components[cluster_by_node[node]]) for node in range(120)] == [
        node // 40 * 40 for node in range(120)
    ]


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    rng = Random(14)
    long_text = words(rng, 30_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                "?!",
                "!?",
                "Two words",
                "two, WORDS!",
                "again " * 500,
                "again " * 480,
            ]
        ),
        (8, " ".join(long_text)),
        (9, " ".join(apply_random_edits(rng, long_text, 300))),
        (10, " ".join(long_text[:20_000] + words(rng, 10_000))),
        *[(11, "the same row twice")] * 2,
        (None, "the same row twice"),
        (None, "alone and without an id"),
    ]
    docs = with_colliding_columns(documents(spark, rows), "class_id", "fingerprint")
    actual = collect_rows(find_near_duplicates(docs))
    clusters = {(row["doc_id"], row["text"]): row["class_id"] for row in actual}
    assert [clusters[row] for row in rows] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        8,
        10,
        11,
        11,
        11,
        None,
    ]
    assert len(actual) == len(rows) and colliding_columns_preserved(actual)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        0,
        2,
        3,
        4,
        6,
        8,
        10,
        11,
    ]
