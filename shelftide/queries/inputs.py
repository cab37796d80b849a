"""Helpers that read input tables and create scratch stores for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftide.plans.transfer import import_tables
from shelftide.schemas import CORE_TABLES, with_archive_tables
from shelftide.sources.scratch import create_scratch_folder
from shelftide.sources.store import Store, open_tables

# Default as-of date, which reports use as the current date.
AS_OF = date(2024, 3, 31)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder or store."""
    return open_tables(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot of a data folder or store."""
    tables = open_tables(spark, data_dir)
    return [tables.read(name) for name in names]


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch folder."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Create a store in the shared scratch folder, linked to the given tables (all core tables by default)."""
    return create_empty_store(spark).link(
        open_tables(spark, data_dir), tables or CORE_TABLES
    )


def create_partitioned_store(spark: SparkSession, data_dir: str, *tables: str) -> Store:
    """Copy the given tables to a new scratch store, partitioned by month and bucket, and link the other core tables."""
    source = open_tables(spark, data_dir)
    store = create_empty_store(spark)
    import_tables(
        store,
        {
            name: source.read(name)
            for name in with_archive_tables(tables)
            if source.locate(name)
        },
    )
    return store.link(source)
