"""A salted many-to-many join that distributes hot keys across the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelftide.sources.scratch import materialize

ROWS_PER_TILE = 512


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, which must be the only column the two sides share.

    Adaptive query execution detects skew by input size, so it misses keys where only the output is
    large. Instead, salt hot keys on both sides and join each pair of salt buckets (a tile) separately.
    """
    # An explicit partition count stops Spark from coalescing tiles because their input is small.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [key, "_row", "_column"]

    def count_salt_buckets(is_on_side: Column) -> Column:
        return least(ceil(count_if(is_on_side) / ROWS_PER_TILE), lit(num_partitions))

    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        count_salt_buckets(col("_left")).alias("_row"),
        count_salt_buckets(~col("_left")).alias("_column"),
    )
    hot_keys = materialize(bucket_counts.filter(col("_row") * col("_column") > 1))

    def salt_and_replicate(
        rows: DataFrame, salt_column: str, other_salt_column: str
    ) -> DataFrame:
        """Hash each row into a salt bucket and replicate it for every bucket on the other side."""
        with_counts = rows.join(hot_keys, key, "left").fillna(
            1, [salt_column, other_salt_column]
        )
        salted = with_counts.withColumn(
            salt_column, pmod(xxhash64(*rows.columns), col(salt_column))
        )
        replicated = salted.withColumn(
            other_salt_column, explode(sequence(lit(0), col(other_salt_column) - 1))
        )
        return replicated.repartition(num_partitions, *join_keys)

    return (
        salt_and_replicate(left, "_row", "_column")
        .join(salt_and_replicate(right, "_column", "_row"), join_keys)
        .drop("_row", "_column")
    )
