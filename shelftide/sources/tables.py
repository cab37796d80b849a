"""Read tables from a data folder, which stores each one as `<name>.parquet`."""

from __future__ import annotations

from typing import Protocol, TypedDict

from pyspark.sql import DataFrame, SparkSession

from shelftide.schemas import CORE_TABLES, INPUT_TABLES, TableSchema, get_table_aliases
from shelftide.sources.filesystem import Folder


class TableLocation(TypedDict):
    """A table's base folders, its upsert folders (oldest first), and the retired files to exclude from reads."""

    folders: list[str]
    upserts: list[str]
    retired: list[str]


EMPTY_LOCATION = TableLocation(folders=[], upserts=[], retired=[])


class TableProvider(Protocol):
    """Interface for reading tables by name, implemented by data folders and stores."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read a table."""

    def locate(self, name: str) -> TableLocation | None:
        """Return the URIs of a table's Parquet data, or None if the table is missing."""


def empty_table(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


def scan_parquet(
    spark: SparkSession, schema: TableSchema, paths: list[str]
) -> DataFrame:
    """Read Parquet files or folders, returning an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema.ddl).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


class DataFolder:
    """Read-only tables with declared schemas.

    A core table may be stored under a legacy alias, and reads as empty if it is missing. Any other
    missing input table raises an error, as does a missing folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path).require()

    def locate(self, name: str) -> TableLocation | None:
        for alias in get_table_aliases(name):
            if self._folder.exists(f"{alias}.parquet"):
                return TableLocation(
                    folders=[self._folder.locate(f"{alias}.parquet")],
                    upserts=[],
                    retired=[],
                )
        return None

    def read(self, name: str) -> DataFrame:
        if location := self.locate(name):
            return scan_parquet(self.spark, INPUT_TABLES[name], location["folders"])
        if name in CORE_TABLES:
            return empty_table(self.spark, CORE_TABLES[name])
        raise FileNotFoundError(f"No table {name} in {self._folder.uri}")


def read_landed_files(
    spark: SparkSession, path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all files under a path using an input table's schema. Supports Parquet, ORC and JSON Lines."""
    reader = spark.read.format(file_format).schema(INPUT_TABLES[table_name].ddl)
    return reader.options(recursiveFileLookup=True, mode="FAILFAST").load(
        Folder(spark, path).require().uri
    )
