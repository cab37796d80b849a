"""Exact Jaccard similarity join over tokenized product names.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008) with extended prefixes (Wang, Li and Feng, 2012):
with words sorted by ascending frequency, two similar names must share k words in their prefixes.
These k-word signatures serve as join keys, with no false negatives. Long names made of common words
still produce many candidates, so a bitmap filter (Sandes, Teodoro and Melo, 2017) prunes dissimilar
pairs inside the join, before they are shuffled or held in memory.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelftide.functions import text
from shelftide.operators.rows import computed_once, repartition_small_table, union_all
from shelftide.operators.tiles import tiled_join
from shelftide.sources.scratch import materialize

# Short names use signatures of up to four words. Long names use two, as they have far more combinations.
SHORT_NAME_WORDS = 12
SHORT_SIGNATURE = 4
LONG_SIGNATURE = 2
# Each shared word of a name sets one bit in one of these 64-bit columns.
BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")

PRODUCTS_PER_TILE = 256


def tokenize_product_names(products: DataFrame) -> DataFrame:
    """Return the `id` and `words` of each product whose name contains at least one word."""
    return products.filter(text.has_content("name")).select(
        "id", text.words("name").alias("words")
    )


def distinct_names(tokenized: DataFrame) -> DataFrame:
    """Deduplicate by `words`, with the lowest product id as `name_id` and the row count as `products`."""
    return tokenized.groupBy("words").agg(
        F.min("id").alias("name_id"), F.count("*").alias("products")
    )


def find_similar_names(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the pairs (`a`, `b`) of distinct names whose Jaccard `similarity` meets the threshold."""
    if not 0.5 < threshold < 1:
        raise ValueError("The similarity threshold must lie between 0.5 and 1.")
    min_jaccard = Fraction(str(threshold))
    ranked = repartition_small_table(materialize(_with_rare_words_first(names)))
    length = size("words")
    short_width = min(SHORT_SIGNATURE, math.ceil(min_jaccard / (1 - min_jaccard)))

    def build_join_side(
        side: str, min_overlap: Fraction, needs_short_signature: Column
    ) -> DataFrame:
        signatures = union_all(
            [
                _with_signatures(
                    ranked.filter(needs_short_signature), min_overlap, short_width
                ),
                _with_signatures(
                    ranked.filter(length > SHORT_NAME_WORDS),
                    min_overlap,
                    LONG_SIGNATURE,
                ),
            ]
        )
        columns = (
            col(column).alias(f"{side}_{column}")
            for column in ("name_id", "unshared", *BITMAP_COLUMNS)
        )
        return signatures.select("signature", length.alias(f"{side}_length"), *columns)

    # The shorter name in a pair must share a larger fraction of its words, so it needs fewer signatures.
    shorter = build_join_side(
        "shorter", 2 * min_jaccard / (1 + min_jaccard), length <= SHORT_NAME_WORDS
    )
    longer = build_join_side(
        "longer", min_jaccard, _ceil_fraction(min_jaccard, length) <= SHORT_NAME_WORDS
    )
    length_diff = col("longer_length") - col("shorter_length")
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (col("shorter_name_id") < col("longer_name_id"))
    )
    length_filter = col("shorter_length") >= _ceil_fraction(
        min_jaccard, col("longer_length")
    )
    pairs = tiled_join(shorter, longer, "signature").filter(
        _passes_bitmap_filter(min_jaccard) & is_ordered & length_filter
    )
    pairs = repartition_small_table(
        materialize(
            pairs.selectExpr("shorter_name_id AS a", "longer_name_id AS b").distinct()
        )
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            names.selectExpr(f"name_id AS {side}", f"words AS words_{side}"), side
        )
    pairs = computed_once(pairs, common=size(array_intersect("words_a", "words_b")))
    overlap = col("common")
    union_size = size("words_a") + size("words_b") - overlap
    return pairs.filter(overlap >= _ceil_fraction(min_jaccard, union_size)).select(
        "a", "b", (overlap / union_size).alias("similarity")
    )


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Return the ceiling of `fraction * count`."""
    return ceil(count.cast("bigint") * fraction.numerator / fraction.denominator)


def _passes_bitmap_filter(min_jaccard: Fraction) -> Column:
    """Check whether a pair could meet `min_jaccard`.

    There are no false negatives, since each differing bit implies a word found in only one of the names.
    """

    def sum_sides(column: str) -> Column:
        return col(f"shorter_{column}").cast("double") + col(f"longer_{column}")

    hamming_distance = sum(
        bit_count(col(f"shorter_{column}").bitwiseXOR(col(f"longer_{column}")))
        for column in BITMAP_COLUMNS
    )
    # The epsilon prevents floating-point rounding from dropping pairs exactly at the threshold.
    return (
        hamming_distance + sum_sides("unshared")
        <= sum_sides("length") * float((1 - min_jaccard) / (1 + min_jaccard)) + 1e-6
    )


def _with_rare_words_first(names: DataFrame) -> DataFrame:
    """Add `shared` (words also found in other names, rarest first), their bitmap and the `unshared` word count."""
    tokens = names.select("name_id", explode("words").alias("word"))
    frequencies = materialize(tokens.groupBy("word").count().filter(col("count") > 1))
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    bit_index = pmod(F.hash("word"), lit(64 * len(BITMAP_COLUMNS)))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap = (
        bit_or(when(floor(bit_index / 64) == i, mask).otherwise(0)).alias(column)
        for i, column in enumerate(BITMAP_COLUMNS)
    )
    shared_words = (
        tokens.join(frequencies, "word")
        .groupBy("name_id")
        .agg(sorted_words.alias("shared"), *bitmap)
    )
    return names.join(shared_words, "name_id").withColumn(
        "unshared", size("words") - size("shared")
    )


def _with_signatures(ranked: DataFrame, min_overlap: Fraction, width: int) -> DataFrame:
    """Return one row per combination of `width` prefix words. `min_overlap` determines the prefix length."""
    prefix_length = greatest(
        size("shared") - _ceil_fraction(min_overlap, size("words")) + width, lit(0)
    )
    passthrough_columns = ("name_id", "words", "unshared", *BITMAP_COLUMNS)
    df = ranked.select(
        *passthrough_columns,
        F.slice("shared", 1, prefix_length).alias("rest"),
        lit(0).alias("signature"),
    )
    for _ in range(width):
        df = df.select("*", posexplode("rest").alias("index", "word")).select(
            *passthrough_columns,
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
            xxhash64("signature", "word").alias("signature"),
        )
    return df


def find_similar_products(products: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return every pair of products with similar names.

    Names are deduplicated before comparison and only exploded into product pairs at the end, in tiles
    that spread skewed names across the cluster. The output is quadratic in the number of duplicates;
    `find_similar_names` provides the same information without that expansion.
    """
    tokenized = tokenize_product_names(products)
    tile_count = ceil(col("products") / PRODUCTS_PER_TILE)
    names = materialize(distinct_names(tokenized).withColumn("tiles", tile_count))
    tiles = tokenized.join(names, "words").groupBy(
        "name_id", pmod(xxhash64("id"), "tiles").alias("tile")
    )
    tiles = materialize(tiles.agg(collect_list("id").alias("ids")))

    self_pairs = names.filter(col("products") > 1).selectExpr(
        "name_id AS a", "name_id AS b", "1.0D AS similarity"
    )
    name_pairs = union_all([find_similar_names(names, threshold), self_pairs])
    num_partitions = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = ["a", "b"]
    for side in ("a", "b"):
        partition_keys.append(f"tile_{side}")
        tile_members = tiles.selectExpr(
            f"name_id AS {side}", f"tile AS tile_{side}", f"ids AS ids_{side}"
        )
        name_pairs = name_pairs.join(tile_members, side).repartition(
            num_partitions, *partition_keys
        )
    product_pairs = name_pairs.withColumn("one", explode("ids_a")).withColumn(
        "other", explode("ids_b")
    )
    return product_pairs.filter(
        (col("a") != col("b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("product_id_a"),
        greatest("one", "other").alias("product_id_b"),
        "similarity",
    )
