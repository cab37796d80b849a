"""Audit what each filter in a cleaning pipeline removes under every ordering, evaluating each document once.

The set of filters a document fails, stored as a bitmask, is independent of filter order. Documents are therefore
only counted per mask, and all orderings are derived from those counts. The counts are additive: counts from
several corpora or days can be unioned and audited together, provided their duplicates were flagged together.

One filter performs exact deduplication. A counting Bloom filter rules out texts that are definitely unique, so
only duplicate candidates are shuffled and compared in full.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count_if,
    explode,
    from_json,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelftide.llm.arrays import (
    RaggedArray,
    run_offsets,
    split_on_whitespace,
    utf8_bytes,
)
from shelftide.llm.counting_bloom import MAX_COUNTERS, build_duplicate_filter
from shelftide.llm.frames import text_or_empty, with_text_measures
from shelftide.sources.scratch import materialize

# Seven filters have 5,040 permutations.
MAX_FILTERS = 7


def with_text_profile(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `n_words`, `n_distinct_words`, `n_capitals` (A to Z) and `n_code_points` for use in filter rules.

    Words are split on ASCII whitespace and compared exactly. Null text is treated as empty, so all counts are 0.
    """

    def profile_batch(texts: pa.Array) -> dict:
        words, offsets = split_on_whitespace(texts)
        word_ids = RaggedArray(np.asarray(words.dictionary_encode().indices), offsets)
        packed_keys = np.sort(word_ids.owners() << 32 | word_ids.values)
        data, byte_offsets = utf8_bytes(texts)
        return {
            "n_words": word_ids.lengths,
            "n_distinct_words": np.bincount(
                packed_keys[run_offsets(packed_keys)[:-1]] >> 32, minlength=len(texts)
            ),
            "n_capitals": np.diff(
                np.searchsorted(
                    np.flatnonzero((data >= ord("A")) & (data <= ord("Z"))),
                    byte_offsets,
                )
            ),
            "n_code_points": np.asarray(pc.utf8_length(texts), np.int64),
        }

    schema = "n_words bigint, n_distinct_words bigint, n_capitals bigint, n_code_points bigint"
    return with_text_measures(docs, text_col, profile_batch, schema)


def count_failure_masks(
    docs: DataFrame,
    rules: Sequence[Column],
    labels: DataFrame | None = None,
    max_counters: int = MAX_COUNTERS,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count `documents` per `part` and `mask`, where bit n is set if rule n is true (the document fails it).

    The bit after the last rule flags duplicates: rows with the same text as a smaller id anywhere in the table,
    treating null text as empty. Rows tied for the smallest id all pass, and null ids are excluded from the
    comparison. `labels` has the id column plus boolean columns, such as whether a document is known to be good.
    Each adds a count of the documents for which it is true in any matching row of `labels`.

    A rule that evaluates to null passes, and a null part becomes the empty string. Long texts are not truncated,
    duplicate rows are each counted, and empty input gives empty output. No other input columns are used or returned.
    """
    text = text_or_empty(text_col)
    failure_mask = sum(
        (when(rule, 1 << bit).otherwise(0) for bit, rule in enumerate(rules)), lit(0)
    )
    key_cols = [col(id_col).alias("id"), xxhash64(text).alias("hash")]
    flags = materialize(
        docs.select(
            *key_cols, text_or_empty(part_col).alias("part"), failure_mask.alias("mask")
        )
    )

    may_be_duplicate = build_duplicate_filter(flags, max_counters)
    candidates = docs.select(*key_cols, text.alias("text")).filter(
        may_be_duplicate("hash")
    )
    originals = materialize(
        candidates.groupBy("hash", "text").agg(F.min("id").alias("id")).drop("text")
    )
    flags = flags.join(
        originals.withColumn("is_original", lit(True)), ["id", "hash"], "left"
    )
    is_duplicate = (
        col("id").isNotNull() & col("is_original").isNull() & may_be_duplicate("hash")
    )
    flags = flags.select(
        "id",
        "part",
        (col("mask") + when(is_duplicate, 1 << len(rules)).otherwise(0)).alias("mask"),
    )

    label_cols = (
        [] if labels is None else [name for name in labels.columns if name != id_col]
    )
    if label_cols:
        label_struct = struct(
            *(bool_or(name).alias(name) for name in label_cols)
        ).alias("marked")
        flags = flags.join(
            materialize(labels.groupBy(col(id_col).alias("id")).agg(label_struct)),
            "id",
            "left",
        )
    label_counts = (count_if(col("marked")[name]).alias(name) for name in label_cols)
    return flags.groupBy("part", "mask").agg(
        F.count("*").alias("documents"), *label_counts
    )


def audit_filter_orders(
    mask_counts: DataFrame, filter_names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Return one row of metrics per `part`, `filter_order` and 1-based `step`, including zero counts.

    `filter_names` lists the filters in mask bit order. `kept` counts the documents left after the step and
    `removed` those it drops. `redundant` counts documents that fail its filter but were dropped earlier, and
    `unique_fails` those that fail only this filter. For each additional count column in the input, `<name>_lost`
    is its portion of `removed`. `shapley` sums the filter's `removed` over all orderings; dividing by the number
    of orderings gives the filter's Shapley value.
    """
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    steps = [
        dict(
            filter_order=separator.join(filter_names[bit] for bit in order),
            step=position + 1,
            own=1 << order[position],
            earlier=sum(1 << bit for bit in order[:position]),
        )
        for order in permutations(range(len(filter_names)))
        for position in range(len(filter_names))
    ]
    steps = from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )
    mask = col("mask")
    filter_bit = col("_step.own")
    fails = mask.bitwiseAND(filter_bit) != 0
    already_removed = mask.bitwiseAND(col("_step.earlier")) != 0
    # Among the filters a document fails, each comes first in the same number of orderings.
    orderings_per_filter = try_divide(
        lit(math.factorial(len(filter_names))), bit_count(mask)
    ).cast("bigint")

    def sum_if(condition: Column, count: Column = col("documents")) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    label_cols = [
        name
        for name in mask_counts.columns
        if name not in ("part", "mask", "documents")
    ]
    return (
        mask_counts.withColumn("_step", explode(steps))
        .groupBy("part", "_step.filter_order", "_step.step")
        .agg(
            sum_if(~fails & ~already_removed).alias("kept"),
            sum_if(fails & ~already_removed).alias("removed"),
            sum_if(fails & already_removed).alias("redundant"),
            sum_if(mask == filter_bit).alias("unique_fails"),
            *(
                sum_if(fails & ~already_removed, col(name)).alias(f"{name}_lost")
                for name in label_cols
            ),
            sum_if(fails, col("documents") * orderings_per_filter).alias("shapley"),
        )
    )
