"""Size-balanced sharding that keeps each group in one shard, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the
largest spread are merged, pairing the largest subset of one with the smallest of the other, until one remains.

For parallelism, the partial partitions are hashed into batches of bounded size. Each batch is merged into
one partial partition, and the results are batched and merged recursively until one remains. Groups too heavy
to balance within a batch are assigned first, in the same way. Each batch then includes its share of their
loads as an extra partial partition, so that it compensates for the imbalance left by the heavy groups.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelftide.llm.frames import (
    join_results,
    fingerprint,
    hash_range,
    exclusive_running_sum,
    text_or_empty,
    unique_column_name,
)
from shelftide.sources.scratch import materialize

# A group is heavy if fewer than this many groups of its size fill a batch's share of one shard.
LIGHT_GROUPS_PER_SHARE = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    row_overhead: int = 8,
    batch_groups: int = 4_096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's `size`, its `shard` (0 to `num_shards` - 1) and its contiguous, zero-based `slot` in that shard.

    The size is the text's UTF-8 byte length (0 for null) plus `row_overhead`. Rows with the same `group_key`,
    which defaults to the text, share a shard; a null key is treated as an empty string. A group larger than
    the target shard size gets its own shard. Slots are ordered by a hash of group and id; ids may be null.
    Duplicate rows are all counted and get adjacent slots. Ties between equal sizes are broken by a hash
    of the group, so the result is deterministic. With fewer groups than shards, some shards stay empty.
    Empty input gives empty output. Existing columns with the output names are replaced; others are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    member_col = unique_column_name(docs, "member")
    group_text = (
        text_or_empty(text_col)
        if group_key is None
        else coalesce(group_key.cast("string"), lit(""))
    )
    docs = docs.withColumns(
        {
            member_col: struct(
                fingerprint(group_text).alias("group"), col(id_col).alias("id")
            ),
            "size": octet_length(text_or_empty(text_col)).cast("bigint") + row_overhead,
        }
    )
    members = docs.groupBy(col(member_col).alias("key")).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    members = materialize(members)
    groups = materialize(members.groupBy("key.group").agg(F.sum("size").alias("size")))
    assignments = _place(
        groups, num_shards, max(batch_groups, 4 * LIGHT_GROUPS_PER_SHARE * num_shards)
    )
    members = materialize(
        members.join(assignments.drop("size"), col("key.group") == col("group")).drop(
            "group"
        )
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(member_col).orderBy("size")) - 1
    )
    return (
        join_results(docs, member_col, _compute_slot_offsets(members))
        .withColumn("slot", col("slot") + duplicate_index)
        .drop(member_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned into `shard=<n>` subdirectories.

    A shard may be written by several tasks; reading its files in name order gives ascending slots.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def partition_by_differencing(
    sizes: Sequence[float],
    loads: Sequence[float],
    partition_ids: Sequence | None = None,
) -> np.ndarray:
    """Return the shard index for each size, given the shards' existing `loads`.

    Sizes with the same partition id are subsets of one partial partition and are assigned to different shards.
    """

    def make_heap_entry(tiebreaker: int, subsets: list[tuple[float, int]]) -> tuple:
        subsets.sort(reverse=True)
        return (
            (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][0],
            tiebreaker,
            subsets,
        )

    num_shards = len(loads)
    num_items = len(sizes)
    partials = defaultdict(list)
    # A partial partition lists its non-empty subsets as (load, representative item), by descending load.
    # Item indices of `num_items` and above represent the shards themselves.
    for item, (size, partition_id) in enumerate(
        zip(sizes, partition_ids or range(num_items))
    ):
        partials[partition_id].append((size, item))
    initial_partition = [(load, num_items + shard) for shard, load in enumerate(loads)]
    heap = [
        make_heap_entry(*entry)
        for entry in enumerate([*partials.values(), initial_partition])
    ]
    heapq.heapify(heap)
    parent = list(range(num_items + num_shards))
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - num_shards, 0)
        unpaired_first = len(first) - overlap
        unpaired_second = len(second) - overlap
        subsets = first[:unpaired_first] + second[:unpaired_second]
        for (load, item), (other_load, other_item) in zip(
            first[unpaired_first:], reversed(second[unpaired_second:])
        ):
            parent[min(item, other_item)] = max(item, other_item)
            subsets.append((load + other_load, max(item, other_item)))
        heapq.heappush(heap, make_heap_entry(tiebreaker, subsets))
    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return np.array(parent[:num_items], np.int32) - num_items


def _place(groups: DataFrame, num_shards: int, batch_groups: int) -> DataFrame:
    """Assign a `shard` to each group. Fewer than half of the groups are heavy, so the recursion is shallow."""
    num_groups, total_size, max_size = groups.agg(
        count("*"), F.sum("size"), F.max("size")
    ).first()
    num_batches = max(math.ceil(num_groups / batch_groups), 1)
    heavy_threshold = (total_size or 0) / (
        num_batches * num_shards * LIGHT_GROUPS_PER_SHARE
    )
    loads, heavy_groups = np.zeros(num_shards), None
    if num_batches > 1 and max_size > heavy_threshold:
        heavy_groups = _place(
            materialize(groups.filter(col("size") > heavy_threshold)),
            num_shards,
            batch_groups,
        )
        for shard, load in heavy_groups.groupBy("shard").sum("size").collect():
            loads[shard] = load
        groups = groups.filter(col("size") <= heavy_threshold)
    loads_per_byte = loads / max((total_size or 0) - loads.sum(), 1)
    light_groups = _merge_partial_partitions(
        groups.withColumn("part", lit(0)), num_groups, loads_per_byte, batch_groups
    ).drop("part")
    return (
        light_groups if heavy_groups is None else light_groups.unionByName(heavy_groups)
    )


def _merge_partial_partitions(
    subsets: DataFrame, num_rows: int, loads_per_byte: np.ndarray, batch_size: int
) -> DataFrame:
    """Assign a `shard` to about `num_rows` rows, each a subset (`part`) of a partial partition (`group`)."""
    num_batches = max(math.ceil(num_rows / batch_size), 1)
    batched = subsets.select(
        "group",
        "part",
        "size",
        pmod(xxhash64("group"), lit(num_batches)).alias("batch"),
    )

    def balance_batch(batch):
        batch = batch.sort_by([("group", "ascending"), ("part", "ascending")])
        sizes = batch["size"].to_pylist()
        shard_ids = partition_by_differencing(
            sizes, (loads_per_byte * sum(sizes)).tolist(), batch["group"].to_pylist()
        )
        return batch.append_column("shard", pa.array(shard_ids))

    schema = ", ".join([*map(" ".join, batched.dtypes), "shard int"])
    assignments = materialize(
        batched.groupBy("batch").applyInArrow(balance_batch, schema)
    )
    if num_batches == 1:
        return assignments.drop("batch")
    batch_loads = (
        assignments.groupBy("batch", "shard").sum("size").toDF("group", "part", "size")
    )
    shard_mapping = _merge_partial_partitions(
        batch_loads, num_batches * len(loads_per_byte), loads_per_byte, batch_size
    )
    shard_mapping = shard_mapping.selectExpr(
        "group AS batch", "part AS shard", "shard AS final"
    )
    return assignments.join(shard_mapping, ["batch", "shard"]).selectExpr(
        "group", "part", "size", "final AS shard"
    )


def _compute_slot_offsets(members: DataFrame) -> DataFrame:
    """Compute each member's first `slot`: the row count of preceding hash ranges plus its offset within its range."""
    key_hash = xxhash64("key")
    members = members.withColumn("range", hash_range(members, key_hash))
    ranges = members.groupBy("shard", "range").agg(F.sum("rows").alias("rows"))
    ranges = ranges.select(
        "shard",
        "range",
        exclusive_running_sum("rows", ["shard"], ["range"]).alias("before"),
    )
    slot = col("before") + exclusive_running_sum(
        "rows", ["shard", "range"], [key_hash, "key"]
    )
    return materialize(
        members.join(ranges, ["shard", "range"]).select(
            "key", "shard", slot.alias("slot")
        )
    )
