"""Readers that use a store's physical layout to prune by key or shredded attribute.

Data folders and linked tables return the same rows but fall back to a full scan.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, substring_index

from shelftide.operators.bloom import transform_matching_rows, bloom_prefilter
from shelftide.operators.rows import null_safe_join_condition, union_all
from shelftide.schemas import STORE_TABLES, TableSchema
from shelftide.sources.buckets import ALL_FILES, BatchKeys, scan_bucketed
from shelftide.sources.layout import buckets_of, is_shredded, with_shredded_columns
from shelftide.sources.tables import (
    EMPTY_LOCATION,
    TableLocation,
    TableProvider,
    empty_table,
    scan_parquet,
)


def read_shredded(tables: TableProvider, table_name: str) -> DataFrame:
    """Read a table with its shredded columns, parsing attributes only for folders that lack those columns."""
    return read_location(
        tables.spark,
        STORE_TABLES[table_name],
        tables.locate(table_name) or EMPTY_LOCATION,
    )


def read_pruned(
    tables: TableProvider,
    table_name: str,
    keys: BatchKeys,
    folder_filter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Read the rows matching `keys`, plus any that cannot be pruned. `folder_filter` selects the folders to scan."""
    table = STORE_TABLES[table_name]
    return read_location(
        tables.spark,
        table,
        tables.locate(table_name) or EMPTY_LOCATION,
        folder_filter,
        keys,
    ).select(*table.columns)


def read_matching(tables: TableProvider, table_name: str, keys: BatchKeys) -> DataFrame:
    """Read only the rows matching `keys`, using a bucketed join or Bloom prefilter to limit shuffling of stored rows."""
    df = read_pruned(tables, table_name, keys)
    table = STORE_TABLES[table_name]
    keys_df = keys.rows.distinct()
    num_buckets = max(
        (
            buckets_of(folder) or 1
            for folder in (tables.locate(table_name) or EMPTY_LOCATION)["folders"]
        ),
        default=1,
    )
    if (
        _uses_bucketed_join(table)
        and keys.column == table.bucketed_by
        and num_buckets > 1
    ):
        # Match the bucket count, or Spark would shuffle the table whenever it has fewer buckets than there are partitions.
        keys_df = keys_df.repartition(num_buckets, keys.column)
    else:
        df = bloom_prefilter(df, keys.rows)
    return df.join(keys_df, keys.column, "left_semi").select(*table.columns)


def read_location(
    spark: SparkSession,
    table: TableSchema,
    location: TableLocation,
    folder_filter: Callable[[str], bool] | None = None,
    keys: BatchKeys | None = None,
) -> DataFrame:
    """Read the folders that pass `folder_filter`, including shredded columns, and merge in all pending upserts."""
    df = _scan_folders(
        spark,
        table,
        [*filter(folder_filter, location["folders"])],
        location["retired"],
        keys,
    )
    if upsert_dfs := [
        _scan_folders(spark, table, [folder], [], keys)
        for folder in location["upserts"]
    ]:
        updates_df = (
            _get_latest_versions(upsert_dfs, table)
            if len(upsert_dfs) > 1
            else upsert_dfs[0]
        )
        df = _drop_superseded_rows(df, updates_df, table).unionByName(updates_df)
    is_bucketed = any(map(buckets_of, [*location["folders"], *location["upserts"]]))
    return df.filter(keys.cover()) if keys and is_bucketed else df


def _drop_superseded_rows(
    existing_df: DataFrame, updates_df: DataFrame, table: TableSchema
) -> DataFrame:
    """Drop rows that have a newer version in `updates_df`.

    For bucketed tables that do not use a bucketed join, only potential matches are shuffled.
    """

    def anti_join_updates(df: DataFrame) -> DataFrame:
        return df.join(
            updates_df, _key_join_condition(df, updates_df, table), "left_anti"
        )

    if table.bucketed_by and not _uses_bucketed_join(table):
        return transform_matching_rows(
            existing_df, anti_join_updates, updates_df.select(*table.key)
        )
    return anti_join_updates(existing_df)


def _get_latest_versions(
    batch_dfs: Sequence[DataFrame], table: TableSchema
) -> DataFrame:
    """Return the latest row for each key. Columns are aggregated separately so Spark can prune unused ones."""
    combined_df = union_all(
        batch_df.withColumn("_batch", lit(index))
        for index, batch_df in enumerate(batch_dfs)
    )
    key_columns = [
        name for name in table.columns if name in (table.bucketed_by, *table.key)
    ]
    latest_values = (
        max_by(name, "_batch").alias(name)
        for name in combined_df.columns
        if name not in key_columns
    )
    return combined_df.groupBy(*key_columns).agg(*latest_values).drop("_batch")


def _uses_bucketed_join(table: TableSchema) -> bool:
    """Return whether the table uses bucketed joins.

    A bucketed scan runs one task per bucket, which is unsuitable for dated tables, where one product can cause skew.
    """
    return bool(table.bucketed_by) and not table.dated_by


def _key_join_condition(
    existing_df: DataFrame, updates_df: DataFrame, table: TableSchema
) -> Column:
    if not _uses_bucketed_join(table):
        return null_safe_join_condition(existing_df, updates_df, table.key)
    # Additional equi-join keys would make Spark shuffle both sides; equivalent range predicates avoid that.
    range_conditions = (
        existing_df[name].between(updates_df[name], updates_df[name])
        for name in table.key
        if name != table.bucketed_by
    )
    return reduce(
        operator.and_,
        range_conditions,
        existing_df[table.bucketed_by] == updates_df[table.bucketed_by],
    )


def _scan_folders(
    spark: SparkSession,
    table: TableSchema,
    folders: Sequence[str],
    retired_files: Sequence[str],
    keys: BatchKeys | None,
) -> DataFrame:
    """Read the folders, using one scan for each group with the same layout and filesystem."""
    folders_by_layout = defaultdict(list)
    for folder in folders:
        folders_by_layout[
            buckets_of(folder), is_shredded(folder, table), urlsplit(folder)[:2]
        ].append(folder)
    shredded_schema = replace(
        table, columns={**table.columns, **dict.fromkeys(table.shredded, "string")}
    )
    scans = []
    for (num_buckets, has_shredded_columns, _), paths in folders_by_layout.items():
        read_schema = shredded_schema if has_shredded_columns else table
        if num_buckets:
            df = _scan_buckets(
                spark, read_schema, paths, num_buckets, retired_files, keys
            )
        else:
            df = scan_parquet(spark, read_schema, paths)
        scans.append(df if has_shredded_columns else with_shredded_columns(df, table))
    return union_all(scans or [empty_table(spark, shredded_schema)])


def _scan_buckets(
    spark: SparkSession,
    table: TableSchema,
    folders: Sequence[str],
    num_buckets: int,
    retired_files: Sequence[str],
    keys: BatchKeys | None,
) -> DataFrame:
    file_glob = (
        keys.files(num_buckets)
        if keys and keys.column == table.bucketed_by
        else ALL_FILES
    )
    if _uses_bucketed_join(table) and num_buckets > 1:
        df = scan_bucketed(
            spark, table.ddl, table.bucketed_by, num_buckets, folders, file_glob
        )
    else:
        df = spark.read.schema(table.ddl).parquet(*folders, pathGlobFilter=file_glob)
    if not retired_files:
        return df
    # Spark applies path filters during file listing, so retired files are never opened.
    retired_suffixes = ["/".join(path.split("/")[-2:]) for path in retired_files]
    return df.filter(
        ~substring_index("_metadata.file_path", "/", -2).isin(retired_suffixes)
    )
