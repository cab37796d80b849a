"""Tests for the filter order audit against a reference that applies each ordering to the documents."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col, expr, xxhash64

from shelftide.llm import counting_bloom, queries
from shelftide.llm.counting_bloom import build_duplicate_filter
from shelftide.llm.filter_audit import (
    audit_filter_orders,
    count_failure_masks,
    with_text_profile,
)
from tests.llm.corpus import (
    documents,
    create_df,
    prose,
    run_corpus_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_filter_audit(docs, good):
    def get_failures(doc_id, text):
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == (text or "") and other_id is not None
        ]
        checks = dict(S=len((text or "").split()) < 3, X="#" in (text or ""))
        return {
            name
            for name, failed in (
                checks | dict(D=doc_id is not None and doc_id > min(same_text_ids))
            ).items()
            if failed
        }

    rows, shapley = [], Counter()
    for group in {lang or "" for *_, lang in docs}:
        members = [
            (doc_id, get_failures(doc_id, text))
            for doc_id, text, lang in docs
            if (lang or "") == group
        ]
        for order in permutations("SXD"):
            remaining = members
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                shapley[group, name] += len(removed)
                rows.append(
                    dict(
                        part=group,
                        filter_order="".join(order),
                        step=step,
                        kept=len(remaining),
                        removed=len(removed),
                    )
                    | dict(
                        redundant=sum(name in failures for _, failures in members)
                        - len(removed)
                    )
                    | dict(
                        unique_fails=sum(failures == {name} for _, failures in members)
                    )
                    | dict(good_lost=sum(doc_id in good for doc_id in removed))
                )
    return [
        row | dict(shapley=shapley[row["part"], row["filter_order"][row["step"] - 1]])
        for row in rows
    ]


@pytest.mark.parametrize(
    "max_counters",
    [counting_bloom.MAX_COUNTERS, 50],
    ids=["roomy filter", "full filter"],
)
def test_audit_matches_reference_on_edge_cases(spark, max_counters):
    rng = Random(1)
    long_text = prose(Random(2), 200_000)
    texts = [None, "", " ", "a b", "a  b", "A b", "# one two three", "one two three"]
    docs = [
        (
            doc_id,
            rng.choice([*texts, *(prose(rng, 3) for _ in range(8))]),
            rng.choice(["en", "de", "", None]),
        )
        for doc_id in [*range(120), 0, 0, 7, None, None]
    ]
    docs += [
        docs[5],
        (200, long_text, "en"),
        (201, long_text, "de"),
        (202, long_text + ".", "fr"),
    ]
    labels = [
        (3, True),
        (3, True),
        (3, False),
        (8, None),
        (None, True),
        (999, True),
        (201, True),
    ]
    profiled = with_text_profile(
        with_colliding_columns(
            documents(spark, docs), "hash", "mask", "part", "n_words"
        )
    )
    rules = [col("n_words") < 3, col("text").contains("#")]
    counts = count_failure_masks(
        profiled,
        rules,
        create_df(spark, "doc_id bigint, good boolean", labels),
        max_counters,
    )
    assert_same_rows(
        collect_rows(audit_filter_orders(counts, "SXD")),
        reference_filter_audit(docs, good={3, 201}),
    )


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    counts = count_failure_masks(documents(spark, []), [])
    assert audit_filter_orders(counts, "D").isEmpty()
    with pytest.raises(ValueError):
        audit_filter_orders(counts, "ABCDEFGH")


def test_mask_counts_are_additive_across_corpora(spark):
    def audit(*counts):
        return collect_rows(
            audit_filter_orders(
                create_df(spark, "part string, mask int, documents bigint", counts),
                "AB",
            )
        )

    assert_same_rows(
        audit(("en", 3, 2), ("en", 1, 1), ("en", 3, 5)),
        audit(("en", 3, 7), ("en", 1, 1)),
    )


def test_merged_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(counting_bloom, "SHARD_COUNTERS", 1 << 16)
    value = expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30000 < 100 THEN id % 30000 ELSE id END"
    )
    df = spark.range(60_000, numPartitions=6).select(
        xxhash64(value).alias("hash"), (value < 100).alias("repeats")
    )
    candidate_counts = dict(
        df.filter(build_duplicate_filter(df)("hash"))
        .groupBy("repeats")
        .count()
        .collect()
    )
    assert (
        candidate_counts[True] == df.filter("repeats").count()
        and candidate_counts.get(False, 0) < 200
    )


def test_text_profile_counts_code_points_and_splits_only_on_ascii_whitespace(spark):
    profiled = with_text_profile(
        documents(spark, [None, " a\x0bA a b a\x1cb ÉZ😀 a\n"])
    ).orderBy("doc_id")
    assert [tuple(row)[-4:] for row in profiled.collect()] == [
        (0, 0, 0, 0),
        (6, 5, 2, 19),
    ]


def test_filter_interactions_query_matches_reference_sql(spark, data_root):
    actual = queries.filter_interactions(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        collect_rows(actual),
        run_corpus_sql(data_root / "sf0.01", queries.FILTER_INTERACTIONS_SQL),
    )
