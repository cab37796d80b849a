"""Helpers for building small test corpora. All words, addresses and numbers in them are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "id",
    "node",
    "count",
    "range",
    "group",
    "others",
    "_key0",
    "_RESULTS0",
    "_measures0",
    "_cell0",
    "a.b",
)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Create a documents DataFrame from tuples of leading column values, or from texts with their index as doc_id."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ],
    )


def run_corpus_sql(data_dir: Path, query: str) -> list[dict]:
    """Run a DuckDB SQL query against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' temporary columns and the given output columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *output_columns)),
    )


def colliding_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def words(chance: Random, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    return [
        "".join(chance.choices(letters, k=chance.randint(3, 8))) for _ in range(count)
    ]


def prose(chance: Random, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(words(chance, count, letters))
