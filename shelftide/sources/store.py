"""Writable tables stored as plain Parquet folders and tracked by versioned manifests.

    <root>/<table>/<version>-<token>/[month=<month>/]part-*.parquet
    <root>/_versions/<version>.json

Commits are atomic: data is written first and the manifest last, so a job that fails in between has no effect
and readers never see a partial write. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from copy import deepcopy
from dataclasses import dataclass
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, greatest, lit

from shelftide.operators.rows import union_all
from shelftide.schemas import (
    ARCHIVES,
    CORE_TABLES,
    STORE_TABLES,
    TableSchema,
    get_table_aliases,
    with_archive_tables,
)
from shelftide.session import map_concurrently
from shelftide.sources import layout
from shelftide.sources.buckets import (
    ALL_FILES,
    estimate_bucket_count,
    build_bucket_glob,
    get_target_bucket_count,
)
from shelftide.sources.filesystem import Folder
from shelftide.sources.layout import (
    MONTH_COLUMN,
    MonthlyDateRanges,
    buckets_of,
    may_contain_months,
    get_folder_month,
)
from shelftide.sources.reading import read_location
from shelftide.sources.tables import (
    EMPTY_LOCATION,
    DataFolder,
    TableLocation,
    TableProvider,
)

log = logging.getLogger(__name__)

# Upserts are merged on read. Once more than this many batches are pending, they are compacted into the table.
MAX_PENDING_UPSERTS = 8
ANY_MONTH = "*"


@dataclass(frozen=True)
class Write:
    """A pending write to one table: an append, an upsert by key, or a replacement of its contents.

    A partial replacement retains the folders in `besides`, excluding the files in `retires`, and affects only
    the given `months`. `Store.rewrite` and `Store.replace_months` compute these fields.
    """

    mode: Literal["append", "upsert", "replace"]
    table: str
    rows: DataFrame
    besides: Collection[str] = ()
    retires: Collection[str] = ()
    months: Collection[str] = (ANY_MONTH,)


@dataclass(frozen=True)
class WriteResult:
    """The output and metrics of a write to one table."""

    folders: list[str]
    rows: DataFrame
    count: int
    highest_id: int
    months: list[str]


class Store:
    """A snapshot of the tables under a root folder, taken on open and updated by this instance's commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._state = {
            "version": 0,
            "tables": {},
            "highest_ids": {},
            "notes": {},
            "revisions": {},
            "changes": {},
        }
        if latest_manifest := self._folder.last_name("_versions/*.json"):
            self._state |= json.loads(
                self._folder.read_text(f"_versions/{latest_manifest}")
            )

    @property
    def version(self) -> int:
        return self._state["version"]

    def table_names(self) -> list[str]:
        """Return the names of all written or linked tables."""
        return sorted(self._state["tables"])

    def found_as(self, name: str) -> str | None:
        """Return the name a table is stored under, which may be a legacy alias, or None if it is missing."""
        return next(
            (
                alias
                for alias in get_table_aliases(name)
                if alias in self._state["tables"]
            ),
            None,
        )

    def locate(self, name: str) -> TableLocation | None:
        """Return the URIs of a table's current Parquet data, for tools that read it directly."""
        if not self.found_as(name):
            return None
        return TableLocation(
            **{
                field: [*map(self._folder.locate, self._entry(name)[field])]
                for field in EMPTY_LOCATION
            }
        )

    def read(
        self, name: str, folder_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read a table. A declared table that was never written is empty.

        `folder_filter` selects folders by URI. Pending upserts are always read.
        """
        if name not in STORE_TABLES and not self.found_as(name):
            raise FileNotFoundError(f"No table {name} in {self.root}")
        return self._read_parts(name, folder_filter)

    def read_dates(self, name: str, date_ranges: MonthlyDateRanges) -> DataFrame:
        """Read the given date ranges of a month-partitioned table, pruning the other months' partitions."""
        table = STORE_TABLES[name]
        return self.read(name, date_ranges.opens).filter(
            date_ranges.cover(table.dated_by, table.columns[table.dated_by])
        )

    def revision(self, name: str) -> int:
        """Return the last version that modified a table's existing rows, ignoring appends and compaction."""
        return self._state["revisions"].get(name, 0)

    def changed_months(self, name: str, since: int) -> list[str] | None:
        """Return the month partitions written after version `since`, or None if all of them may have changed."""
        months = [
            month
            for month, version in self._state["changes"].get(name, {}).items()
            if version > since
        ]
        return None if ANY_MONTH in months else months

    def highest_id(self, name: str) -> int:
        """Return the high-water mark for assigning new ids. It is computed once, then maintained by commits."""
        max_ids = self._state["highest_ids"]
        if name not in max_ids:
            max_ids[name] = (
                union_all(map(self.read, with_archive_tables([name])))
                .agg(_max_id())
                .first()[0]
            )
        return max_ids[name]

    def note(self, key: str, default: Any = None) -> Any:
        """Return the metadata last committed under a key, such as a stream's latest batch id."""
        return self._state["notes"].get(key, default)

    def commit(
        self, *writes: Write, notes: Mapping[str, Any] | None = None
    ) -> dict[str, WriteResult]:
        """Atomically commit the writes and any small JSON metadata in `notes`; return each table's last result.

        Each table accepts one write, or an append and an upsert with disjoint keys.
        """
        for write in writes:
            # Cache the maximum id before rows are deleted, so that their ids are never reused.
            if (
                write.mode == "replace"
                and write.table in CORE_TABLES
                and self.found_as(write.table)
            ):
                self.highest_id(write.table)
        manifest = deepcopy(self._state)
        version = self.version + 1
        manifest["notes"].update(notes or {})
        results = list(
            zip(
                (write.table for write in writes),
                map_concurrently(self.spark, self._write_folder, writes),
            )
        )
        for write, (name, result) in zip(writes, results):
            stored_name = self.found_as(name)
            if (
                write.mode == "replace"
                or (stored_name or name) not in manifest["tables"]
            ):
                manifest["tables"][stored_name or name] = self._entry_after(
                    write, result
                )
            elif result.count:
                manifest["tables"][stored_name or name][
                    "upserts" if write.mode == "upsert" else "folders"
                ] += result.folders
            if write.mode != "append":
                manifest["revisions"][name] = version
            months = write.months if write.mode == "replace" else result.months
            manifest["changes"].setdefault(name, {}).update(
                dict.fromkeys(months, version)
            )
            if name in manifest["highest_ids"] or (
                not stored_name and name in CORE_TABLES.keys() - ARCHIVES
            ):
                manifest["highest_ids"][name] = max(
                    manifest["highest_ids"].get(name, 0), result.highest_id
                )
        self._publish(manifest)
        log.info(
            "Rows written to %s: %s",
            self.root,
            [(name, result.count) for name, result in results],
        )
        for name, _ in results:
            self._tidy(name)
        return dict(results)

    def rewrite(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Write:
        """Build a write that applies `transform`, which may update or delete only the rows in `affected_df`.

        For a partitioned or bucketed table, only months and buckets with affected rows or pending upserts are rewritten.
        """
        table = STORE_TABLES.get(name)
        entry = self._entry(name)
        if not any(
            get_folder_month(folder) or buckets_of(folder)
            for folder in entry["folders"]
        ):
            return Write("replace", name, transform(self.read(name)))
        num_buckets = max(buckets_of(folder) or 1 for folder in entry["folders"])
        changed_buckets = layout.collect_month_buckets(affected_df, table, num_buckets)
        upsert_buckets = layout.collect_month_buckets(
            self._read_parts(name, folders=[]), table, num_buckets
        )
        stale_paths = [
            path
            for folder in entry["folders"]
            for path in self._parts_in(changed_buckets | upsert_buckets, folder, entry)
        ]
        retained_folders = [
            folder for folder in entry["folders"] if folder not in stale_paths
        ]
        df = transform(self._read_parts(name, folders=stale_paths))
        return Write(
            "replace",
            name,
            df,
            retained_folders,
            retires=stale_paths,
            months={month for month, _ in changed_buckets},
        )

    def replace_months(
        self, name: str, months: Collection[str], rows: DataFrame
    ) -> Write:
        """Build a write that overwrites whole months. The table must be partitioned by month and never upserted."""
        retained_folders = [
            folder
            for folder in self._entry(name)["folders"]
            if not may_contain_months(folder, months)
        ]
        return Write("replace", name, rows, retained_folders, months=months)

    def compact(self, name: str) -> None:
        """Rewrite a whole table, applying the current bucket count and converting linked data to the store's layout."""
        df = self.read(name)
        if self.found_as(name):
            self._reorganize(Write("replace", name, df))

    def link(self, source: TableProvider, names: Iterable[str] = CORE_TABLES) -> Store:
        """Shallow-clone missing tables from a data folder or store, without copying or modifying the source data."""
        manifest = deepcopy(self._state)
        for name in with_archive_tables(
            name for name in names if not self.found_as(name)
        ):
            if location := source.locate(name):
                manifest["tables"][name], manifest["changes"][name] = location, {
                    ANY_MONTH: self.version + 1
                }
        self._publish(manifest)
        return self

    def _entry(self, name: str) -> dict:
        return EMPTY_LOCATION | self._state["tables"].get(self.found_as(name), {})

    def _entry_after(self, write: Write, result: WriteResult) -> dict:
        retired_paths = [*self._entry(write.table)["retired"], *write.retires]
        return dict(
            columns=dict(result.rows.dtypes),
            folders=[*write.besides, *result.folders],
            upserts=(
                []
                if write.mode == "replace"
                else [*self._entry(write.table)["upserts"]]
            ),
            retired=[
                file
                for file in retired_paths
                if file.rpartition("/")[0] in write.besides
            ],
        )

    def _read_parts(
        self,
        name: str,
        folder_filter: Callable[[str], bool] | None = None,
        **overrides: list[str],
    ) -> DataFrame:
        """Read a table, optionally overriding the `folders` or `upserts` listed in the manifest."""
        table = STORE_TABLES.get(name) or TableSchema(self._entry(name)["columns"])
        override_uris = {
            field: [*map(self._folder.locate, paths)]
            for field, paths in overrides.items()
        }
        df = read_location(
            self.spark,
            table,
            (self.locate(name) or EMPTY_LOCATION) | override_uris,
            folder_filter,
        )
        return df.drop(*table.shredded) if table.shredded else df

    def _parts_in(
        self, month_buckets: Collection[tuple[str, int]], folder: str, entry: dict
    ) -> list[str]:
        """Return a folder's active files in the given (month, bucket) pairs, or the folder itself if all match."""
        folder_month = get_folder_month(folder)
        if not (
            bucket_ids := [
                bucket_id
                for month, bucket_id in month_buckets
                if folder_month in (None, month)
            ]
        ):
            return []
        if (
            pattern := build_bucket_glob(bucket_ids, buckets_of(folder) or 1)
        ) == ALL_FILES:
            return [folder]
        retired_files = {
            file for file in entry["retired"] if file.startswith(f"{folder}/")
        }
        files = sorted(
            {f"{folder}/{name}" for name in self._folder.names(f"{folder}/{pattern}")}
            - retired_files
        )
        return (
            [folder]
            if len(retired_files) + len(files)
            == self._folder.count(f"{folder}/*.parquet")
            else files
        )

    def _tidy(self, name: str) -> None:
        """Compact pending upserts and appends as needed to limit a table's folder count."""
        if len(self._entry(name)["upserts"]) > MAX_PENDING_UPSERTS:
            self._reorganize(
                self.rewrite(name, self.read(name).limit(0), lambda df: df)
            )
        tier, folders_to_compact = layout.plan_next_compaction(
            self._entry(name)["folders"]
        )
        if folders_to_compact:
            df = self._read_parts(name, folders=folders_to_compact, upserts=[])
            retained_folders = [
                folder
                for folder in self._entry(name)["folders"]
                if folder not in folders_to_compact
            ]
            self._reorganize(
                Write("append", name, df.hint("rebalance"), retained_folders), tier + 1
            )
            self._tidy(name)

    def _reorganize(self, write: Write, tier: int = 0) -> None:
        """Rewrite existing rows into new folders, retaining the folders in `write.besides`."""
        manifest = deepcopy(self._state)
        manifest["tables"][self.found_as(write.table)] = self._entry_after(
            write, self._write_folder(write, tier)
        )
        self._publish(manifest)

    def _buckets_for(self, write: Write) -> int:
        """Choose at least as many buckets as the retained folders so they are read together, except for small batches."""
        retained_folders = (
            write.besides
            if write.mode == "replace"
            else self._entry(write.table)["folders"]
        )
        max_buckets = max(
            [
                get_target_bucket_count(self.spark),
                *filter(None, map(buckets_of, retained_folders)),
            ]
        )
        return (
            max_buckets
            if write.mode == "replace"
            else min(max_buckets, estimate_bucket_count(write.rows))
        )

    def _write_folder(self, write: Write, tier: int = 0) -> WriteResult:
        df = write.rows
        table = STORE_TABLES.get(write.table, TableSchema({}))
        if table.columns:
            df = df.selectExpr(
                *(
                    f"CAST({name} AS {dtype}) AS {name}"
                    for name, dtype in table.columns.items()
                )
            )
        schema = df.schema
        partition_by_month = bool(table.dated_by) and write.mode != "upsert"
        num_buckets = self._buckets_for(write) if table.bucketed_by else 1
        folder = f"{write.table}/{self.version + 1:010d}-{uuid4().hex[:8]}{layout.build_folder_tags(table, num_buckets)}"
        folder += f"-tier{tier}" if write.mode == "append" else ""
        uri = self._folder.locate(folder)
        metrics = Observation()
        month = table.dated_by and (
            MONTH_COLUMN
            if partition_by_month
            else layout.month_partition_value(table.dated_by)
        )
        df = layout.cluster_for_write(
            df,
            write.table,
            table,
            partition_by_month,
            num_buckets,
            write.mode == "replace" or tier > 0,
        ).observe(
            metrics,
            F.count("*").alias("count"),
            (_max_id() if write.table in CORE_TABLES else lit(0)).alias("highest_id"),
            (collect_set(month) if table.dated_by else array()).alias("months"),
        )
        layout.write_clustered(df, table, partition_by_month, num_buckets, uri)
        folders = (
            [
                f"{folder}/{name}"
                for name in self._folder.names(f"{folder}/{MONTH_COLUMN}=*")
            ]
            if partition_by_month
            else [folder]
        )
        return WriteResult(
            folders,
            self.spark.read.schema(schema).parquet(uri).select(*schema.names),
            **metrics.get,
        )

    def _publish(self, manifest: dict) -> None:
        manifest["version"] += 1
        self._folder.publish_text(
            f"_versions/{manifest['version']:010d}.json", json.dumps(manifest, indent=1)
        )
        self._state = manifest


def _max_id() -> Column:
    return greatest(F.max("id"), lit(0))


def open_tables(spark: SparkSession, path: str) -> TableProvider:
    """Open a path as a store if it has a manifest folder, or as a plain data folder otherwise."""
    return (
        Store(spark, path)
        if Folder(spark, path).exists("_versions")
        else DataFolder(spark, path)
    )
