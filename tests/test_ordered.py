"""Tests for window functions over groups that are split into segments."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lead, lit

from shelftide.operators import ordered
from shelftide.operators.ordered import (
    SEGMENT_COLUMN,
    SEGMENT_ROWS_SETTING,
    SPLIT_COLUMN,
    OrderedGroups,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings


def reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0, a third have a null key and half have a null time."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 97 END AS key",
        "IF(id % 2 = 0, pmod(hash(id), 50), NULL) AS time",
        "IF(pmod(hash(id, 1), 40) = 0, pmod(hash(id, 2), 100), NULL) AS rare",
    )


@pytest.mark.parametrize("segment_rows", ["1", "70", "100000"])
def test_annotate_matches_native_windows_for_any_segment_size(spark, segment_rows):
    df = make_skewed_df(spark, 1_200)
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        actual = OrderedGroups(df, ["key"], ["time", "id"]).annotate(
            previous=ordered.previous("rare"),
            following=ordered.following("id"),
            highest=ordered.max_before("rare"),
            sum=ordered.sum_before("rare"),
            total=ordered.total("id"),
        )
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "previous": last("rare", ignorenulls=True).over(preceding_window),
            "following": lead("id").over(reference_window()),
            "highest": F.max("rare").over(preceding_window),
            "sum": coalesce(F.sum("rare").over(preceding_window), lit(0)),
            "total": F.sum("id").over(Window.partitionBy("key")),
        }
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("segment_rows", ["1", "70"])
def test_window_frames_span_segment_boundaries(spark, segment_rows):
    def with_moving_sum(df, window):
        return df.withColumn("sum", F.sum("id").over(window.rowsBetween(-40, 0)))

    df = make_skewed_df(spark, 1_200)
    with settings(spark, {SEGMENT_ROWS_SETTING: segment_rows}):
        groups = OrderedGroups(df, ["key"], ["time", "id"], lookback=40)
    assert groups.is_split
    assert_same_rows(
        collect_rows(groups.with_frames(with_moving_sum)),
        collect_rows(with_moving_sum(df, reference_window())),
    )


def test_only_oversized_groups_are_split_and_segment_size_is_bounded(spark):
    num_rows = 300_000
    groups = OrderedGroups(make_skewed_df(spark, num_rows), ["key"], ["time", "id"])
    segments = (
        groups.rows.groupBy("key", SPLIT_COLUMN, SEGMENT_COLUMN).count().collect()
    )
    assert {row.key for row in segments if row[SPLIT_COLUMN] is not None} == {0, None}
    assert max(row["count"] for row in segments) < num_rows / 12


def test_unskewed_groups_use_one_shuffle_and_no_join(spark):
    df = spark.range(50_000).selectExpr("id", "id % 500 AS key")
    plan = get_query_plan(
        OrderedGroups(df, ["key"], ["id"]).annotate(previous=ordered.previous("id"))
    )
    assert "Join" not in plan and plan.count("hashpartitioning") == 1


def test_global_row_number_avoids_single_partition(spark):
    numbered = ordered.with_row_number(spark.range(5_000), "position", [-col("id")])
    assert "SinglePartition" not in get_query_plan(numbered)
    assert numbered.filter(col("position") != 5_000 - col("id")).isEmpty()


def test_sweep_segments_preserves_row_order_across_arrow_batches(spark):
    def summarize_segment(_segment, rows):
        values = [value for (value,) in rows]
        yield values == sorted(values), len(values)

    groups = OrderedGroups(
        spark.range(100).selectExpr("id % 2 AS key", "hash(id) AS value"),
        ["key"],
        ["value"],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = ordered.sweep_segments(
            groups.rows,
            ["key"],
            ["value"],
            ["value"],
            summarize_segment,
            "sorted boolean, rows int",
        )
        assert [(row.sorted, row.rows) for row in result.collect()] == [
            (True, 50),
            (True, 50),
        ]
