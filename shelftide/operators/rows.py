"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelftide.functions import ColumnOrName

NUM_ID_BUCKETS = 65_536
REPARTITION_FILE_THRESHOLD = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats nulls as equal."""
    return reduce(
        operator.and_, (left[name].eqNullSafe(right[name]) for name in key_columns)
    )


def first_per_key(
    rows: DataFrame, key_columns: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order_by`, nulls first. Partial aggregation shrinks hot keys before the shuffle."""
    return _pick_per_key(rows, key_columns, order_by, min_by)


def last_per_key(
    rows: DataFrame, key_columns: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by `order_by`; see `first_per_key`."""
    return _pick_per_key(rows, key_columns, order_by, max_by)


def _pick_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable,
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in key_columns))
    aggregated = rows.groupBy(*key_columns).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return aggregated.select(
        *(name if name in key_columns else f"_row.{name}" for name in rows.columns)
    )


def repartition_small_table(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition a table with few files so expensive per-row work uses all cores. Larger tables are not shuffled.

    If `key_columns` are given, a later `groupBy` on them reuses the same shuffle.
    """
    if len(rows.inputFiles()) > REPARTITION_FILE_THRESHOLD:
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *key_columns
    )


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, without letting downstream filters re-evaluate them.

    Predicate pushdown copies a projected expression into every pushed filter, but Spark cannot push
    a filter on a generator's output below the generator.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def flag_unknown_foreign_key(
    rows: DataFrame, fk_column: str, parents: DataFrame
) -> DataFrame:
    """Add `unknown_<fk_column>`, which is true where a non-null foreign key has no matching id in `parents`."""
    parent_ids = parents.select(col("id").alias("_parent"))
    joined = rows.join(parent_ids, col(fk_column) == col("_parent"), "left")
    is_unknown = col(fk_column).isNotNull() & col("_parent").isNull()
    return joined.withColumn(f"unknown_{fk_column}", is_unknown).drop("_parent")


def with_new_ids(
    rows: DataFrame, max_existing_id: int, key_columns: Sequence[str]
) -> DataFrame:
    """Assign a unique `id` above `max_existing_id` to each row without one. `key_columns` must form a unique key.

    Key hashes would collide across billions of rows, and a global row number would run in a single
    task. Instead, the hash only selects a bucket, and rows are numbered within each bucket. The ids
    are deterministic for a given input, so task retries are safe.
    """
    bucket = pmod(xxhash64(*key_columns), lit(NUM_ID_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_columns))
        .cast("bigint")
        - 1
    )
    new_id = index_in_bucket * NUM_ID_BUCKETS + bucket + (max_existing_id + 1)
    return rows.withColumn(
        "id", coalesce("id", new_id) if "id" in rows.columns else new_id
    )


def stored_id(max_existing_id: int) -> Column:
    """Return `id` for rows that existed when the table's highest id was `max_existing_id`, and null for newer rows."""
    return when(col("id") <= max_existing_id, col("id")).alias("stored_id")
