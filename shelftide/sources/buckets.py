"""Spark bucketing for store directories, so that a batch's cost scales with the keys it contains.

Rows with the same value in a table's `bucketed_by` column are stored in the same bucket. A lookup reads only
the buckets for its keys, and a join on that column shuffles only the other side. A small batch is written with
fewer buckets than its table, as few as one, to avoid creating thousands of small files.

Spark stores bucketing metadata in its catalog rather than in the files. A temporary external table is therefore
registered while a directory is written or a scan is planned; dropping it does not delete the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from os.path import commonprefix
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegralType

BUCKETS_SETTING = "spark.shelftide.buckets"
BUCKET_BYTES_SETTING = "spark.shelftide.bucketBytes"
BUCKET_BYTES = 32 << 20
# Bucket counts are powers of two, so a key's bucket ID at this count determines its ID at any smaller count.
MAX_BUCKETS = 2**14
# Up to this many keys are also pushed down as a Parquet filter to skip row groups and pages within files.
MAX_COLLECTED_KEYS = 200
ALL_FILES = "*"


def get_target_bucket_count(spark: SparkSession) -> int:
    """Return a new layout's bucket count: the configured value or default parallelism, floored to a power of two."""
    return _floor_power_of_two(
        int(spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism)))
    )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count for a batch from the size of its source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return _floor_power_of_two(
        size_bytes
        // int(df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
    )


def _floor_power_of_two(num_buckets: int) -> int:
    return min(1 << max(num_buckets.bit_length() - 1, 0), MAX_BUCKETS)


def bucket_id(column: str, num_buckets: int) -> Column:
    """Return an expression for the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(column), lit(num_buckets))


def build_bucket_glob(bucket_ids: Iterable[int], num_buckets: int) -> str:
    """Build a file glob for `bucket_ids`, which must come from a bucket count of at least `num_buckets`."""
    target_ids = sorted({bucket % num_buckets for bucket in bucket_ids})
    return (
        ALL_FILES
        if len(target_ids) == num_buckets
        else "*_{" + ",".join(f"{bucket:05d}" for bucket in target_ids) + "}.*"
    )


class BatchKeys:
    """A batch's keys in one column, used to prune reads. Collection to the driver is lazy and bounded."""

    def __init__(self, batch: DataFrame, column: str):
        self.column = column
        is_integral = isinstance(batch.schema[column].dataType, IntegralType)
        self.rows = batch.select(
            col(column).cast("bigint") if is_integral else column
        ).dropna()

    @cached_property
    def _ranges(self) -> pa.Table:
        keys_by_bucket = self.rows.groupBy(
            bucket_id(self.column, MAX_BUCKETS).alias("slot")
        )
        return keys_by_bucket.agg(
            F.min(self.column).alias("lowest"), F.max(self.column).alias("highest")
        ).toArrow()

    def files(self, num_buckets: int) -> str:
        return build_bucket_glob(self._ranges["slot"].to_pylist(), num_buckets)

    def cover(self) -> Column:
        """Return an IN predicate on the keys, or a literal true if there are too many or any share a bucket."""
        if (
            self._ranges.num_rows > MAX_COLLECTED_KEYS
            or self._ranges["lowest"] != self._ranges["highest"]
        ):
            return lit(True)
        return col(self.column).isin(self._ranges["lowest"].to_pylist())


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    column: str,
    num_buckets: int,
    path: str,
) -> None:
    """Write bucketed Parquet files to a new directory, with each file holding rows from a single bucket."""
    with _temporary_table(spark) as table_name:
        writer.bucketBy(num_buckets, column).saveAsTable(
            table_name, format="parquet", path=path
        )


def scan_bucketed(
    spark: SparkSession,
    schema_ddl: str,
    column: str,
    num_buckets: int,
    paths: Sequence[str],
    file_glob: str,
) -> DataFrame:
    """Read matching files from bucketed directories on a single file system, with one partition per bucket."""
    parent_dir = commonprefix(paths).rpartition("/")[0]
    path_glob = (
        parent_dir
        + "/{"
        + ",".join(path[len(parent_dir) + 1 :].replace(",", r"\,") for path in paths)
        + "}"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (pathGlobFilter {_quote_sql_string(file_glob)}) "
            f"CLUSTERED BY ({column}) INTO {num_buckets} BUCKETS LOCATION {_quote_sql_string(path_glob)}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelftide_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
