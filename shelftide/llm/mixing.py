"""Mix sources to target weights with exact budgets, using only DataFrame functions.

Each document gets a seeded hash. A source's documents are sampled in hash order until its budget is
used up, repeating for more epochs if the budget exceeds the source size. Hashes are uniform, so their
high bits split every source, however large, into even ranges. The running sum of sizes is then the total
of the earlier ranges plus a running sum within one range, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    split,
    struct,
    try_mod,
    when,
    xxhash64,
)

from shelftide.llm.frames import (
    join_results,
    hash_range,
    exclusive_running_sum,
    flatten_struct,
    unique_column_name,
)
from shelftide.sources.scratch import materialize

END_OF_WORD = r"(?<=\S)(?=\s)"
# Decimal sums do not depend on the order of addition, unlike sums of doubles.
WEIGHT_TYPE = "decimal(38,18)"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
) -> DataFrame:
    """Add each document's `source_size`, its source's `target`, and `taken`, the amount sampled from it.

    The total budget is `budget_ratio` times the size of all documents. It is split across sources by
    `weights`, a table of `source` and `weight`. Each target is capped at `max_epochs` times the source size,
    and the excess is redistributed to the other sources by weight. Per source, `taken` includes repeats and
    sums exactly to the rounded target, because the document that crosses the budget is truncated.

    A null source is treated like any other. Sources without a positive weight get no budget, and multiple
    weights for one source are summed to 18 decimal places. Null and negative sizes count as 0. Rows with equal
    or null ids are distinguished only by size; duplicate rows each count. The plan is deterministic for the same
    rows and `seed`. Empty input gives empty output. Existing columns with the output names are overwritten;
    all others are preserved.
    """
    size = greatest(col(size_col).cast("bigint"), lit(0))
    sample_hash = xxhash64(id_col, size, lit(seed))
    bucket_col = unique_column_name(docs, "cell")
    plan_col = unique_column_name(docs, "plan")
    docs = docs.withColumn(
        bucket_col,
        struct(
            col(source_col).alias("source"),
            hash_range(docs, sample_hash).alias("range"),
        ),
    )

    buckets = materialize(
        docs.groupBy(col(bucket_col).alias("key")).agg(F.sum(size).alias("size"))
    )
    sources = buckets.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_source_targets(sources, weights, budget_ratio, max_epochs)
    range_offset = exclusive_running_sum("size", ["key.source"], ["key.range"]).alias(
        "before"
    )
    buckets = buckets.select("key", range_offset).join(
        targets, col("key.source").eqNullSafe(col("source"))
    )
    buckets = materialize(
        buckets.select(
            "key", struct("source_size", "target", "budget", "before").alias(plan_col)
        )
    )

    source_size = col(plan_col)["source_size"]
    budget = col(plan_col)["budget"]
    remainder = coalesce(try_mod(budget, source_size), lit(0))
    full_epochs = F.round((budget - remainder) / greatest(source_size, lit(1))).cast(
        "bigint"
    )
    doc_offset = col(plan_col)["before"] + exclusive_running_sum(
        size, [bucket_col], [sample_hash, id_col, size]
    )
    taken = full_epochs * size + least(size, greatest(remainder - doc_offset, lit(0)))
    result = struct(
        source_size.alias("source_size"),
        col(plan_col)["target"].alias("target"),
        taken.alias("taken"),
    )
    return flatten_struct(
        join_results(docs, bucket_col, buckets)
        .withColumn(plan_col, result)
        .drop(bucket_col),
        plan_col,
    )


def apply_mix_plan(
    plan: DataFrame, text_col: str = "text", size_col: str = "size"
) -> DataFrame:
    """Expand a plan whose sizes are word counts into one row per sampled document and `epoch`.

    A partially sampled document is truncated to its word allowance, and `taken` becomes the word count
    of the row. Documents with nothing sampled, such as null and empty texts, are dropped.
    An existing `epoch` column is overwritten; all other columns are preserved.
    """
    taken, size = col("taken"), col(size_col)
    epochs = sequence(lit(0), ceil(taken / size).cast("int") - 1)
    exploded = plan.filter(taken > 0).withColumn("epoch", explode(epochs))
    exploded = exploded.withColumn("taken", least(size, taken - col("epoch") * size))
    text = col(text_col)
    return exploded.withColumn(
        text_col,
        when(taken < size, _first_words(text, taken.cast("int"))).otherwise(text),
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights by cycling through `pattern` over the sources in code point order, nulls last.

    Sources can have high cardinality, such as one per host. They are range-partitioned and sorted, and only
    the per-partition counts go through a single task.
    """
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .orderBy(col("source").asc_nulls_last())
    )
    position_cols = {
        "range": spark_partition_id(),
        "row": monotonically_increasing_id(),
    }
    sources = materialize(sources.withColumns(position_cols))
    ranges = sources.groupBy("range").agg(
        F.count("*").alias("rows"), F.min("row").alias("first")
    )
    offsets = ranges.select(
        "range",
        (exclusive_running_sum("rows", [], ["range"]) - col("first")).alias("shift"),
    )
    index = ((col("row") + col("shift")) % len(pattern)).cast("int")
    return sources.join(offsets, "range").select(
        "source", get(lit([*map(float, pattern)]), index).alias("weight")
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in proportion to the weights, up to each source's cap. Expects one row per source."""
    weights = weights.select(
        col("source").alias("weighted"), col("weight").cast(WEIGHT_TYPE)
    )
    weights = weights.groupBy("weighted").agg(F.sum("weight").alias("weight"))
    sources = materialize(
        sources.join(weights.filter("weight > 0"), expr("source <=> weighted"), "left")
    )
    share = col("weight").cast("double") * _solve_allocation_per_weight(
        sources, float(budget_ratio), float(max_epochs)
    )
    cap = col("source_size") * float(max_epochs)
    targets = sources.select(
        "source", "source_size", least(cap, coalesce(share, lit(0.0))).alias("target")
    )
    return targets.withColumn(
        "budget", least(F.round("target"), floor(cap)).cast("bigint")
    )


def _solve_allocation_per_weight(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> float:
    """Return the allocation per unit of weight after redistributing the excess from capped sources.

    Each iteration runs one aggregation and is a step of Newton's method. It halves either the excess or the
    weight of the uncapped sources, so few iterations are needed regardless of the number of sources.
    """
    size = col("source_size")
    weight = col("weight")
    allocation = 0.0
    while True:
        is_capped = weight.cast("double") * allocation >= size * max_epochs
        sums = (
            F.sum(value)
            for value in (size, when(is_capped, size), when(~is_capped, weight))
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        remaining_budget = budget_ratio * total_size - (
            max_epochs * capped_size if capped_size else 0
        )
        if not (
            uncapped_weight and remaining_budget / float(uncapped_weight) > allocation
        ):
            return allocation
        allocation = remaining_budget / float(uncapped_weight)


def _first_words(text: Column, count: Column) -> Column:
    return array_join(F.slice(split(text, lit(END_OF_WORD), count + 1), 1, count), "")
