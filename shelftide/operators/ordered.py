"""Window computations that stay parallel on skewed data.

A standard window sorts an entire group in one task. `OrderedGroups` detects skewed groups from a
bounded sample and range-partitions them into segments. Windows run per segment, and each segment
gets the state it needs from the others as one summary row. Results are exact regardless of the segment
boundaries. If no group is skewed, the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from shelftide.functions import ColumnOrName, column
from shelftide.operators.rows import null_safe_join_condition

# SPLIT_COLUMN identifies a split group (null for others). SEGMENT_COLUMN is the 0-based segment index in a group.
SPLIT_COLUMN = "_split"
SEGMENT_COLUMN = "_segment"

SEGMENT_ROWS_SETTING = "spark.shelftide.segmentRows"
SEGMENTS_PER_PARTITION = 4
MIN_SEGMENT_ROWS = 1_000
SAMPLES_PER_SEGMENT = 32
# Caps the size of the sample, segment boundaries and broadcast summaries, regardless of input size.
MAX_SEGMENTS = 50_000
SWEEP_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed from per-segment partial results.

    `over` evaluates it both over the rows of a segment and over a group's segment summaries;
    `summarize` aggregates a segment from its values and sort key; `combine` merges the
    within-segment result with the cross-segment result.
    """

    value: ColumnOrName
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: ColumnOrName) -> WindowAggregate:
    """Return the last non-null value before the current row. Wrap nullable columns in a struct to keep nulls."""
    return WindowAggregate(
        value,
        over=lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda values, order: max_by(values, when(values.isNotNull(), order)),
        combine=coalesce,
    )


def following(value: ColumnOrName) -> WindowAggregate:
    """Return the next row's value. The value must never be null; wrap nullable columns in a struct."""
    return WindowAggregate(
        value,
        over=lambda values, window: lead(values).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum over all preceding rows."""
    return WindowAggregate(
        value,
        over=lambda values, window: F.max(values).over(_preceding_rows(window)),
        summarize=lambda values, _: F.max(values),
        combine=greatest,
    )


def min_before(value: ColumnOrName) -> WindowAggregate:
    """Return the minimum over all preceding rows."""
    return WindowAggregate(
        value,
        over=lambda values, window: F.min(values).over(_preceding_rows(window)),
        summarize=lambda values, _: F.min(values),
        combine=least,
    )


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return WindowAggregate(
        value,
        over=lambda values, window: coalesce(
            F.sum(values).over(_preceding_rows(window)), lit(0)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda in_segment, cross_segment: in_segment
        + coalesce(cross_segment, lit(0)),
    )


def total(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        value,
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda in_segment, cross_segment: coalesce(cross_segment, in_segment),
    )


class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first.

    Only exact duplicates may tie on `order`. `lookback` is the number of preceding rows `with_frames` may
    use. The constructor counts and samples the rows. If they are expensive to compute, materialize them, or
    pass a cheaper DataFrame with a similar group distribution as `shaped_like`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        lookback: int = 0,
        shaped_like: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._order = [column(sort_col) for sort_col in order]
        self._sort_key = struct(
            *(sort_col.alias(f"term{i}") for i, sort_col in enumerate(self._order))
        )
        self._lookback = lookback
        self._segment_key = [*keys, SPLIT_COLUMN, SEGMENT_COLUMN]
        self._window = Window.partitionBy(*self._segment_key).orderBy(*self._order)
        boundaries, max_boundary_count, self._in_cut_group = self._find_cuts(
            rows if shaped_like is None else shaped_like
        )
        self.is_split = max_boundary_count > 0
        self.rows = rows.withColumn(SEGMENT_COLUMN, lit(0))
        if self.is_split:
            self.rows = self._assign_segments(self.rows, boundaries, max_boundary_count)
        else:
            self.rows = self.rows.withColumn(SPLIT_COLUMN, lit(None).cast("bigint"))

    def annotate(self, **aggregates: WindowAggregate) -> DataFrame:
        """Return the rows with one additional column per window aggregate."""
        return self.annotate_segments(**aggregates).drop(SPLIT_COLUMN, SEGMENT_COLUMN)

    def annotate_segments(self, **aggregates: WindowAggregate) -> DataFrame:
        """Like `annotate`, but keep SPLIT_COLUMN and SEGMENT_COLUMN in the result."""
        in_segment = {
            name: agg.over(column(agg.value), self._window)
            for name, agg in aggregates.items()
        }
        rows = self.rows.withColumns(in_segment)
        if not self.is_split:
            return rows
        combined = {
            name: agg.combine(col(name), col("_across")[name])
            for name, agg in aggregates.items()
        }
        joined = rows.join(
            broadcast(self._across(aggregates)), [SPLIT_COLUMN, SEGMENT_COLUMN], "left"
        )
        return joined.withColumns(combined).drop("_across")

    def narrowed_to(self, rows: DataFrame) -> OrderedGroups:
        """Reuse these segments for a subset of the `annotate_segments` output, avoiding another shuffle."""
        subset = copy(self)
        subset.rows = rows
        return subset

    def with_frames(
        self,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
        **aggregates: WindowAggregate,
    ) -> DataFrame:
        """Apply `compute` to add window columns whose frames span at most `lookback` preceding rows.

        Each segment is padded with that many overlap rows from the end of the previous one. Any aggregates
        are computed using the same sort.
        """
        rows = self.rows.withColumn("_borrowed", lit(False))
        if self.is_split:
            descending_window = Window.partitionBy(
                SPLIT_COLUMN, SEGMENT_COLUMN
            ).orderBy(*(sort_col.desc() for sort_col in self._order))
            overlap_rows = (
                self.rows.where(self._in_cut_group)
                .withColumn("_from_end", row_number().over(descending_window))
                .where(col("_from_end") <= self._lookback)
                .withColumns(
                    {SEGMENT_COLUMN: col(SEGMENT_COLUMN) + 1, "_borrowed": lit(True)}
                )
            )
            rows = rows.unionByName(overlap_rows.drop("_from_end"))
        windowed = (
            compute(rows, self._window).where(~col("_borrowed")).drop("_borrowed")
        )
        return (
            self.narrowed_to(windowed).annotate(**aggregates)
            if aggregates
            else windowed.drop(SPLIT_COLUMN, SEGMENT_COLUMN)
        )

    def _across(self, aggregates: Mapping[str, WindowAggregate]) -> DataFrame:
        """Compute cross-segment results for each segment of the split groups (at most about MAX_SEGMENTS rows)."""
        summaries = [
            agg.summarize(column(agg.value), self._sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
        segments = (
            self.rows.where(self._in_cut_group)
            .groupBy(SPLIT_COLUMN, SEGMENT_COLUMN)
            .agg(*summaries)
        )
        window = Window.partitionBy(SPLIT_COLUMN).orderBy(SEGMENT_COLUMN)
        cross_segment = struct(
            *(
                agg.over(col(name), window).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return segments.select(
            SPLIT_COLUMN, SEGMENT_COLUMN, cross_segment.alias("_across")
        )

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int, Column]:
        """Return the skewed groups' sorted boundaries, the maximum boundary count, and a predicate for their rows."""
        row_count = rows.count()
        # Split a global ordering even for small inputs, to avoid an unpartitioned window.
        min_rows = MIN_SEGMENT_ROWS if self._keys else 1
        segment_size = segment_rows(rows.sparkSession, row_count, min_rows)
        if row_count < 2 * segment_size:
            return None, 0, lit(False)
        fraction = min(1.0, SAMPLES_PER_SEGMENT / segment_size)
        stride = max(round(fraction * segment_size), self._lookback)
        boundary_points = F.filter(
            "_points", lambda _, index: (index > 0) & (index % stride == 0)
        )
        boundaries = (
            rows.select(*self._keys, self._sort_key.alias("_point"))
            .sample(fraction, seed=0)
            .groupBy(*self._keys)
            .agg(sort_array(collect_list("_point")).alias("_points"))
            .where(size("_points") >= 2 * stride)
            .select(
                *self._keys,
                monotonically_increasing_id().alias(SPLIT_COLUMN),
                boundary_points.alias("_cuts"),
            )
        )
        # Collect the boundaries to freeze them, so a recomputed task assigns each row to the same segment.
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return None, 0, lit(False)
        # Literal key values enable predicate pushdown, so passes over split groups skip other rows at scan time.
        in_split_group = col(SPLIT_COLUMN).isNotNull()
        for key in self._keys:
            if (
                isinstance(boundaries.schema[key].dataType, (IntegralType, StringType))
                and not collected[key].null_count
            ):
                in_split_group &= col(key).isin(collected[key].unique().to_pylist())
        return (
            rows.sparkSession.createDataFrame(collected, boundaries.schema),
            max(map(len, collected["_cuts"])),
            in_split_group,
        )

    def _assign_segments(
        self, rows: DataFrame, boundaries: DataFrame, max_boundary_count: int
    ) -> DataFrame:
        """Set each row's segment to the number of its group's boundaries at or before it, using binary search."""
        if self._keys:
            rows = rows.join(
                broadcast(boundaries),
                null_safe_join_condition(rows, boundaries, self._keys),
                "left",
            )
            rows = rows.drop(*(boundaries[key] for key in self._keys))
        else:
            rows = rows.withColumns(
                {
                    name: boundaries.select(name).scalar()
                    for name in (SPLIT_COLUMN, "_cuts")
                }
            )
        segment = col(SEGMENT_COLUMN)
        for power in reversed(range(max_boundary_count.bit_length())):
            boundary_reached = get("_cuts", segment + (2**power - 1)) <= self._sort_key
            rows = rows.withColumn(
                SEGMENT_COLUMN, segment + when(boundary_reached, 2**power).otherwise(0)
            )
        return rows.drop("_cuts")


def segment_rows(
    spark: SparkSession, row_count: int, min_rows: int = MIN_SEGMENT_ROWS
) -> int:
    """Return the target segment size for `row_count` rows. Groups smaller than twice this size are not split."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_size = max(min_rows, row_count // (num_partitions * SEGMENTS_PER_PARTITION))
    target_size = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(default_size)))
    return max(target_size, math.ceil(row_count / MAX_SEGMENTS))


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if there are no keys."""
    numbered = OrderedGroups(rows, keys, order).annotate(**{name: sum_before(lit(1))})
    return numbered.withColumn(name, col(name) + 1)


def sweep_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    inputs: Sequence[str],
    sweep: Callable[[int, Iterator[tuple]], Iterable[tuple]],
    outputs: str,
) -> DataFrame:
    """Stream each segment of `OrderedGroups.rows` through Python, for logic that window functions cannot express.

    `sweep` receives the segment index and the `inputs` columns of its rows in order, and yields tuples matching
    the `outputs` DDL schema. Rows are streamed in Arrow batches, so a segment does not have to fit in memory.
    """
    segment_key = [*keys, SPLIT_COLUMN, SEGMENT_COLUMN]
    key_length = len(segment_key)
    schema = StructType(
        [*rows.select(*segment_key).schema, *StructType.fromDDL(outputs)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = (
            key + result
            for key, group in groupby(input_rows, key=lambda row: row[:key_length])
            for result in sweep(key[-1], (row[key_length:] for row in group))
        )
        while chunk := list(islice(output_rows, SWEEP_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    sorted_rows = rows.repartition(*segment_key).sortWithinPartitions(
        *segment_key, *order
    )
    return sorted_rows.select(*segment_key, *inputs).mapInArrow(
        process_partition, schema
    )
