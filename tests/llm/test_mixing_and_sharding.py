"""Tests for source mixing budgets and shard balancing."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from shelftide.llm.frames import word_count
from shelftide.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from shelftide.llm.queries import shard_places, source_mix
from shelftide.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    create_df,
    prose,
    with_colliding_columns,
)
from tests.support import get_query_plan, collect_rows, settings


def reference_targets(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 2 * sizes[source]
            for source in unallocated
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
    return targets


def sum_by(rows, value_col, key_col):
    sums = defaultdict(int)
    for row in rows:
        sums[row[key_col]] += row[value_col]
    return sums


def assert_budgets_are_met(rows):
    sizes = sum_by(rows, "size", "source")
    sampled = sum_by(rows, "taken", "source")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            abs(sampled[row["source"]] - row["target"]) <= 0.5
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        assert (
            abs(row["taken"] - row["size"] * row["target"] / max(row["source_size"], 1))
            <= row["size"]
        )
    assert (
        max(
            Counter(
                row["source"] for row in rows if row["taken"] % max(row["size"], 1)
            ).values()
        )
        == 1
    )


def test_mix_meets_budgets_on_edge_cases_regardless_of_partitioning(spark):
    rng = Random(15)
    sources = ["hot"] * 200 + ["a", "B", "é", "\uffff", "😀", "", None] * 20
    rows = [
        (i, prose(rng, rng.choice([5, 5, 40])).replace(" ", " \n", 2), None, source)
        for i, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "x y", None, "a"),
        (900, None, None, "void"),
        (901, "", None, "a"),
    ]
    rows.append((902, prose(rng, 20_000), None, "a"))
    docs = with_colliding_columns(
        documents(spark, rows), "taken", "target", "budget"
    ).withColumn("size", word_count("text"))
    mix_plan, repartitioned_plan = (
        plan_mix(df, assign_cyclic_weights(df, (3, 1, 2)), 1.5, 2)
        for df in (docs, docs.repartition(5))
    )
    actual = collect_rows(mix_plan)
    assert len(actual) == len(rows) and colliding_columns_preserved(actual)
    assert_budgets_are_met(actual)
    assert sum_by(actual, "taken", "doc_id") == sum_by(
        collect_rows(repartitioned_plan), "taken", "doc_id"
    )

    mixed_df = apply_mix_plan(mix_plan)
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )
    mixed_rows = [
        row | {"words": len(row["text"].split())} for row in collect_rows(mixed_df)
    ]
    assert sum_by(mixed_rows, "words", "doc_id") == +Counter(
        sum_by(actual, "taken", "doc_id")
    )
    originals = {row[0]: row[1] for row in rows}
    assert all(originals[row["doc_id"]].startswith(row["text"]) for row in mixed_rows)


def test_documents_are_sampled_in_hash_order_until_budget_is_exhausted(spark):
    rng = Random(20)
    docs = documents(
        spark,
        [(i, prose(rng, rng.randint(0, 30)), None, "aab"[i % 3]) for i in range(200)],
    )
    docs = docs.withColumns({"size": word_count("text"), "epoch": lit("mine")})
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1)), 1.5, 2)
    rows = collect_rows(mix_plan.orderBy(xxhash64("doc_id", "size", lit(0))))
    remaining = {row["source"]: int(row["target"] + 0.5) for row in rows}
    sampled = Counter()
    for row in rows * 2:
        allocation = min(row["size"], remaining[row["source"]])
        sampled[row["doc_id"]] += allocation
        remaining[row["source"]] -= allocation
    assert sum_by(rows, "taken", "doc_id") == sampled
    assert {row.epoch for row in apply_mix_plan(mix_plan).collect()} == {0, 1}


def test_mix_skips_unweighted_sources_and_caps_epochs_when_budget_is_infeasible(spark):
    docs = create_df(
        spark,
        "doc_id int, source string, size int",
        [(1, "a", 10), (2, "b", 90), (3, "c", 5), (4, "a", None)],
    )
    weights = create_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 0.0), ("absent", 9.0)]
    )
    assert dict(
        plan_mix(docs, weights, 1, 2.5).select("doc_id", "taken").collect()
    ) == {1: 25, 2: 0, 3: 0, 4: 0}
    assert plan_mix(docs.limit(0), weights).isEmpty()


def test_mix_meets_budgets_for_high_cardinality_sources_across_partitions(spark):
    rng = Random(21)
    rows = [
        (i, f"host{rng.random()}" if i else None, int(rng.paretovariate(1) * 9))
        for i in range(3_000)
    ]
    docs = create_df(spark, "doc_id int, source string, size int", rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = assign_cyclic_weights(docs, (3, 1, 2))
        assert len(weights.inputFiles()) > 1
        assert_budgets_are_met(collect_rows(plan_mix(docs, weights, 1.5, 2)))


def test_source_mix_query_meets_budgets_on_sample_data(spark, data_root):
    assert_budgets_are_met(collect_rows(source_mix(spark, str(data_root / "sf0.01"))))


def assert_slots_are_contiguous(rows):
    counts = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def test_differencing_outperforms_greedy_and_accounts_for_initial_loads():
    sizes = [8, 7, 6, 5, 4]
    # Greedily assigning the largest item to the least-loaded shard would give loads of 13 and 17.
    assert sorted(np.bincount(partition_by_differencing(sizes, [0, 0]), sizes)) == [
        14,
        16,
    ]
    assert np.bincount(
        partition_by_differencing([1] * 9, [0, 50, 3]), minlength=3
    ).tolist() == [6, 0, 3]


def reference_differencing(sizes, num_shards):
    partials = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda loads: max(loads) - min(loads))
        partials.append(
            [
                *map(
                    sum,
                    zip(sorted(partials.pop()), sorted(partials.pop(), reverse=True)),
                )
            ]
        )
    return sorted(partials[0])


@pytest.mark.parametrize("shards", [2, 5, 24])
def test_differencing_matches_reference(shards):
    sizes = Random(shards).sample(range(10**12), 200)
    assert sorted(
        np.bincount(partition_by_differencing(sizes, [0] * shards), sizes)
    ) == reference_differencing(sizes, shards)


def test_batch_imbalance_does_not_accumulate_over_three_levels(spark):
    docs = spark.range(200_000).selectExpr("id AS doc_id", "lpad(id, 92, '0') AS text")
    counts = [
        count
        for _, count in assign_shards(docs, 24, batch_groups=1)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(counts) == 24 and max(counts) - min(counts) == 1


@pytest.mark.parametrize("batch_groups", [1, 4_096])
def test_balances_shards_while_colocating_duplicates(spark, batch_groups):
    rng = Random(16)
    texts = [prose(rng, int(rng.paretovariate(1.5) * 3) % 300) for _ in range(1_500)]
    texts += ["a third of all rows are copies of this" * 2] * 750 + [
        "é" * 8_000,
        "y" * 9_000,
        None,
        "",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4]), (None, texts[4])]
    docs = with_colliding_columns(documents(spark, rows), "size", "shard", "slot")
    actual, repartitioned = (
        collect_rows(assign_shards(df, 4, batch_groups=batch_groups))
        for df in (docs, docs.repartition(3))
    )
    assert len(actual) == len(rows) and colliding_columns_preserved(actual)
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in actual)
    assert len({(row["text"], row["shard"]) for row in actual}) == len(set(texts))
    assert_slots_are_contiguous(actual)
    *others, largest = sorted(sum_by(actual, "size", "shard").values())
    assert largest == 750 * (len(texts[1_500]) + 8) and max(others) - min(
        others
    ) <= 0.005 * max(others)
    assert sorted(map(str, actual)) == sorted(map(str, repartitioned))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(100, 190))), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(30))


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    sharded_df = assign_shards(documents(spark, ["a", "b", "c" * 2_000_000]), 24)
    assert [row.slot for row in sharded_df.collect()] == [0, 0, 0]
    assert assign_shards(documents(spark, []), 24).isEmpty()


def test_shard_query_balances_sample_data(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.1/documents.parquet").to_pylist()
    }
    actual = collect_rows(shard_places(spark, str(data_root / "sf0.1")))
    assert {row["doc_id"]: row["text_crc32"] for row in actual} == {
        doc_id: crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert_slots_are_contiguous(actual)
    loads = sum_by(actual, "size", "shard")
    assert sorted(loads) == list(range(24)) and max(loads.values()) <= 1.0001 * min(
        loads.values()
    )
