"""Physical layout of stored tables: partitioning, bucketing, sort order and metadata encoded in folder names.

A table with a `dated_by` column is partitioned by month and sorted by day, so date filters prune both
partitions and row groups. A `bucketed_by` column hash-buckets each folder's rows into files. `shredded`
attributes are stored as separate columns and precede the key in the sort order, so filtering on one
avoids reading the documents and skips pages that contain only other values.
"""

from __future__ import annotations

import re
from calendar import monthrange
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_format,
    dayofmonth,
    expr,
    greatest,
    least,
    lit,
    shiftleft,
    trunc,
    year,
)

from shelftide.functions import stand_ins
from shelftide.functions.dates import day_of
from shelftide.schemas import NATURAL_KEYS, TableSchema
from shelftide.sources.buckets import MAX_BUCKETS, bucket_id, write_bucketed

MONTH_COLUMN = "month"
UNDATED_PARTITION = "none"
# Number of appended folders in the same month and tier that are compacted into one folder of the next tier.
# This keeps write amplification and folder count logarithmic in the number of appends.
COMPACTION_FAN_IN = 8
# Number of candidate Bloom filter sizes, halving from 1 MB. Parquet keeps the smallest that is accurate enough.
BLOOM_FILTER_SIZES = 10
# Bits left for the key in the 63-bit sort key after encoding the month (up to year 9999), bucket and day.
SORT_KEY_BITS = 27


def month_partition_value(time_column: str) -> Column:
    return coalesce(date_format(day_of(time_column), "yyyy-MM"), lit(UNDATED_PARTITION))


def get_folder_month(folder: str) -> str | None:
    """Return the folder's month partition value, or None if it may contain any month (e.g. a linked folder)."""
    match = re.search(rf"/{MONTH_COLUMN}=([^/]+)$", folder)
    return match and match[1]


def may_contain_months(folder: str, months: Collection[str]) -> bool:
    return get_folder_month(folder) in (None, *months)


def build_folder_tags(table: TableSchema, num_buckets: int) -> str:
    """Build the folder name tags that `buckets_of` and `is_shredded` read."""
    return (
        f"-buckets{num_buckets}" if table.bucketed_by else ""
    ) + _shredded_paths_tag(table)


def buckets_of(folder: str) -> int | None:
    """Return the bucket count a folder was written with, or None if it is not bucketed."""
    match = re.search(r"/\d{10}-\w{8}-buckets(\d+)", folder)
    return match and int(match[1])


def is_shredded(folder: str, table: TableSchema) -> bool:
    """Return whether a folder has columns for the table's current `shredded` attributes."""
    return _shredded_paths_tag(table) in folder


def _shredded_paths_tag(table: TableSchema) -> str:
    return (
        f"-paths{crc32(repr(sorted(table.shredded.items())).encode()):08x}"
        if table.shredded
        else ""
    )


def with_shredded_columns(df: DataFrame, table: TableSchema) -> DataFrame:
    """Extract each shredded attribute path into its own string column."""
    for name, path in table.shredded.items():
        df = df.withColumn(name, stand_ins.text_at("attributes", path))
    return df


def cluster_for_write(
    df: DataFrame,
    table_name: str,
    table: TableSchema,
    partition_by_month: bool,
    num_buckets: int,
    is_large: bool,
) -> DataFrame:
    """Cluster and sort rows for `write_clustered`. Rebalancing splits partitions skewed by a heavily polled product."""
    if not (table.dated_by or table.bucketed_by):
        return df
    df = with_shredded_columns(df, table)
    cluster_columns = []
    if partition_by_month:
        df = df.withColumn(MONTH_COLUMN, month_partition_value(table.dated_by))
        cluster_columns = [MONTH_COLUMN]
    if num_buckets > 1:
        df = df.withColumn("_bucket", bucket_id(table.bucketed_by, num_buckets))
        cluster_columns = [*cluster_columns, "_bucket"]
    # Small batches are already written by few tasks. Rebalance larger ones to avoid small files.
    df = df.hint("rebalance", *cluster_columns) if num_buckets > 1 or is_large else df
    sort_columns = cluster_columns
    if table.dated_by:
        # Precompute the day so the sort does not re-evaluate it for every comparison.
        df = df.withColumn("_day", day_of(table.dated_by))
        sort_columns = [*cluster_columns, "_day"]
    if partition_by_month and num_buckets > 1:
        df = df.withColumn("_place", _place(table.bucketed_by))
        sort_columns = ["_place", *sort_columns]
    df = df.sortWithinPartitions(
        *sort_columns, *table.shredded, *NATURAL_KEYS.get(table_name, table.key)
    )
    return df.drop("_bucket", "_day", "_place")


def _place(key_column: str) -> Column:
    """Pack month, bucket, day and key into one sort key, since sorting is fast only when the first column has few ties.

    Keys that do not fit in `SORT_KEY_BITS` are clamped, and the remaining sort columns break the ties.
    """
    month_index = coalesce(year("_day").cast("bigint") * 12 + F.month("_day"), lit(0))
    prefix = (month_index * MAX_BUCKETS + col("_bucket")) * 32 + coalesce(
        dayofmonth("_day"), lit(0)
    )
    return shiftleft(prefix, SORT_KEY_BITS).bitwiseOR(
        least(greatest(key_column, lit(0)), lit(2**SORT_KEY_BITS - 1))
    )


def write_clustered(
    df: DataFrame,
    table: TableSchema,
    partition_by_month: bool,
    num_buckets: int,
    path: str,
) -> None:
    """Write rows to a new folder, with a Parquet Bloom filter on each point lookup column."""
    writer = df.write.partitionBy(MONTH_COLUMN) if partition_by_month else df.write
    for column in table.looked_up_by:
        bloom_options = {
            "adaptive.enabled": True,
            f"enabled#{column}": True,
            f"candidates.number#{column}": BLOOM_FILTER_SIZES,
        }
        writer = writer.options(
            **{
                f"parquet.bloom.filter.{key}": value
                for key, value in bloom_options.items()
            }
        )
    if num_buckets > 1:
        write_bucketed(df.sparkSession, writer, table.bucketed_by, num_buckets, path)
    else:
        writer.parquet(path)


def collect_month_buckets(
    df: DataFrame, table: TableSchema, num_buckets: int
) -> set[tuple[str, int]]:
    """Collect the distinct (month, bucket ID) pairs for the given rows."""
    month_expr = (
        month_partition_value(table.dated_by)
        if table.dated_by
        else lit(UNDATED_PARTITION)
    )
    bucket_expr = (
        bucket_id(table.bucketed_by, num_buckets) if table.bucketed_by else lit(0)
    )
    return {
        (month, bucket)
        for month, buckets in df.groupBy(month_expr)
        .agg(collect_set(bucket_expr))
        .collect()
        for bucket in buckets
    }


def plan_next_compaction(folders: Iterable[str]) -> tuple[int, list[str]]:
    """Return the lowest tier that needs compaction and the folders to compact. Only appended folders have a tier."""
    folders_by_tier_month = defaultdict(list)
    for folder in folders:
        if match := re.search(rf"-tier(\d+)(/{MONTH_COLUMN}=[^/]+)?$", folder):
            folders_by_tier_month[int(match[1]), get_folder_month(folder)].append(
                folder
            )
    candidates = [
        (tier, folder)
        for (tier, _), group in folders_by_tier_month.items()
        if len(group) >= COMPACTION_FAN_IN
        for folder in group
    ]
    lowest_tier = min((tier for tier, _ in candidates), default=0)
    return lowest_tier, [folder for tier, folder in candidates if tier == lowest_tier]


@dataclass(frozen=True)
class MonthlyDateRanges:
    """The minimum and maximum date in each month partition. The undated partition has no date range."""

    spans: dict[str, tuple[str, str] | None]

    @staticmethod
    def of(df: DataFrame, time_column: str) -> MonthlyDateRanges:
        days_df = df.select(day_of(time_column).alias("day")).dropna()
        bounds_df = days_df.groupBy(trunc("day", "month")).agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
        ranges_df = bounds_df.select(
            month_partition_value("first"),
            *(col(bound).cast("string") for bound in ("first", "last")),
        )
        return MonthlyDateRanges(
            {month: (first, last) for month, first, last in ranges_df.collect()}
        )

    @staticmethod
    def whole(months: Iterable[str]) -> MonthlyDateRanges:
        def get_month_bounds(month: str) -> tuple[str, str]:
            return (
                f"{month}-01",
                f"{month}-{monthrange(*map(int, month.rsplit('-', 1)))[1]}",
            )

        return MonthlyDateRanges(
            {
                month: None if month == UNDATED_PARTITION else get_month_bounds(month)
                for month in months
            }
        )

    def opens(self, folder: str) -> bool:
        return may_contain_months(folder, self.spans)

    def cover(self, time_column: str, data_type: str) -> Column:
        """Build a filter for these date ranges on a `data_type` column that supports Parquet predicate pushdown."""
        range_template = f"{time_column} >= CAST(DATE '{{}}' AS {data_type}) AND {time_column} < CAST(DATE '{{}}' + 1 AS {data_type})"
        predicates = (
            range_template.format(*bounds) if bounds else f"{time_column} IS NULL"
            for bounds in self.spans.values()
        )
        return expr(" OR ".join(predicates) or "false")
