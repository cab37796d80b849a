"""A counting Bloom filter over row hashes that rules out most unique rows as duplicate candidates.

Each row increments a few counters, which saturate at 2. Equal hashes increment the same counters, so a row with
any counter below 2 has no duplicate. Each task builds a sketch of its own rows, and the sketches are merged by shard.
Only one bit per counter, indicating whether it reached 2, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelftide.llm.arrays import RaggedArray, run_offsets, mix_hash64

# These settings give a false positive rate of about 1 in 400.
COUNTERS_PER_ROW, PROBES = 16, 4
SHARD_COUNTERS = 1 << 20
# Caps the broadcast at 128 MB. Beyond 67 million rows false positives increase, but false negatives never occur.
MAX_COUNTERS = 1 << 30


def build_duplicate_filter(
    hashes_df: DataFrame, max_counters: int = MAX_COUNTERS
) -> Callable[[Column | str], Column]:
    """Build a filter on the `hash` column and return a UDF that flags all duplicates, with possible false positives."""
    size = max(min(hashes_df.count() * COUNTERS_PER_ROW, max_counters), 1)
    bitmap = np.zeros((math.ceil(size / SHARD_COUNTERS), SHARD_COUNTERS // 8), np.uint8)
    for shard, shard_bitmap in zip(
        *_merge_sketches(_build_sketches(hashes_df.select("hash"), size))
        .toArrow()
        .columns
    ):
        bitmap[shard.as_py()] = np.frombuffer(shard_bitmap.as_buffer(), np.uint8)
    broadcast_bitmap = hashes_df.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def is_duplicate_candidate(hashes):
        counter_indices = _counter_indices(hashes, size)
        return pa.array(
            (
                broadcast_bitmap.value[counter_indices >> 3] >> (counter_indices & 7)
                & 1
            ).all(axis=0)
        )

    return arrow_udf(is_duplicate_candidate, "boolean")


def _counter_indices(hashes: pa.Array, size: int) -> np.ndarray:
    """Return the counter indices for each hash, with one row per probe."""
    salted = np.asarray(hashes).view(np.uint64) ^ mix_hash64(np.arange(PROBES))[:, None]
    return (mix_hash64(salted) % np.uint64(size)).view(np.int64)


def _build_sketches(hashes_df: DataFrame, size: int) -> DataFrame:
    """Return the nonzero counters of each batch, grouped by shard, with counts capped at 2."""

    def sketch_partition(batches):
        for batch in batches:
            counter_indices, counts = np.unique(
                _counter_indices(batch["hash"], size), return_counts=True
            )
            shards, local_indices = np.divmod(counter_indices, SHARD_COUNTERS)
            offsets = run_offsets(shards)
            list_values = (
                local_indices.astype(np.int32),
                np.minimum(counts, 2).astype(np.int8),
            )
            columns = [
                shards[offsets[:-1]],
                *(RaggedArray(values, offsets).to_arrow() for values in list_values),
            ]
            yield pa.record_batch(columns, ["shard", "places", "counts"])

    return hashes_df.mapInArrow(
        sketch_partition, "shard bigint, places array<int>, counts array<tinyint>"
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a per-shard bitmap (`reached`) of saturated counters. A task holds one shard at a time."""

    def merge_partition(batches):
        rows = (
            (shard.as_py(), *list_values)
            for batch in batches
            for shard, *list_values in zip(*batch.columns)
        )
        for shard, shard_rows in groupby(rows, key=itemgetter(0)):
            totals = np.zeros(SHARD_COUNTERS, np.int8)
            for _, *list_values in shard_rows:
                local_indices, counts = (
                    np.asarray(values.values) for values in list_values
                )
                totals[local_indices] = np.minimum(totals[local_indices] + counts, 2)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "reached": [np.packbits(totals > 1, bitorder="little").tobytes()],
                }
            )

    return (
        sketches.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(merge_partition, "shard bigint, reached binary")
    )
