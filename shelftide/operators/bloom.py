"""A Bloom filter on a batch's join keys that prunes nearly all non-matching stored rows before the shuffle.

The filter is built and probed with column expressions, and passed to the scans as a scalar subquery. All bits
for a key are in one 64-bit word, so a probe costs one memory access.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# These values give a false positive rate of about 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 5
# Caps the filter at 32 MB. False positives increase above 16 million keys; above 130 million it is skipped.
MAX_WORDS, MOST_KEYS_PER_WORD = 2**22, 32
WORDS_PER_PAGE = 4_096
# Approximate size of one key in a broadcast hash table.
BROADCAST_KEY_BYTES = 64


def bloom_prefilter(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Return the rows that may match any key set on that set's columns. There are no false negatives.

    Filtering is skipped if all key sets are small enough to broadcast, since the join then does not shuffle `df`.
    Key sets are counted and then read again, so materialize them first.
    """
    may_match = _build_bloom_predicate(df, key_sets)
    return df if may_match is None else df.filter(may_match)


def transform_matching_rows(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], *key_sets: DataFrame
) -> DataFrame:
    """Compute `transform(df)` for a transform that joins on these keys and leaves unmatched rows unchanged.

    Only rows that pass the Bloom filter are transformed. The rest are scanned a second time to avoid a shuffle.
    """
    may_match = _build_bloom_predicate(df, key_sets)
    if may_match is None:
        return transform(df).select(*df.columns)
    return df.filter(~may_match).union(
        transform(df.filter(may_match)).select(*df.columns)
    )


def _build_bloom_predicate(
    df: DataFrame, key_sets: Sequence[DataFrame]
) -> Column | None:
    counts = [keys.count() for keys in key_sets]
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if all(count * BROADCAST_KEY_BYTES <= broadcast_threshold for count in counts):
        return None

    def align_key_types(keys: DataFrame) -> DataFrame:
        """Cast keys to the column types of `df`, because equal values of different types hash differently."""
        return keys.select(
            *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
        )

    return reduce(
        operator.or_, map(may_be_among, map(align_key_types, key_sets), counts)
    )


def may_be_among(keys: DataFrame, count: int) -> Column:
    """Build a Bloom filter predicate on the columns of `keys` that matches all its `count` rows and few others."""
    if count > MAX_WORDS * MOST_KEYS_PER_WORD:
        return lit(True)
    num_words = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _word_index_and_mask(keys.columns, num_words)
    zero_words = keys.sparkSession.range(num_words).select(
        col("id").cast("int"), lit(0)
    )
    words = keys.select(word_index.alias("place"), mask.alias("part")).union(zero_words)
    words = words.groupBy("place").agg(bit_or("part").alias("part"))
    sorted_parts = sort_array(collect_list(struct("place", "part")))["part"]
    pages = (
        words.groupBy(floor(col("place") / WORDS_PER_PAGE))
        .agg(sorted_parts)
        .toDF("place", "part")
    )
    return (
        get(pages.agg(flatten(sorted_parts)).scalar(), word_index).bitwiseAND(mask)
        == mask
    )


def _word_index_and_mask(
    columns: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Derive the word index from the high 32 bits of a key's hash, and the mask from 6-bit chunks of the low 32."""
    key_hash = xxhash64(*columns)
    one = lit(1).cast("bigint")
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, shift) for shift in shifts),
    )
    return (shiftrightunsigned(key_hash, 32) % num_words).cast("int"), mask
