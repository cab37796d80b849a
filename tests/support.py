"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelftide.schemas import INPUT_TABLES, MONEY, PERCENT, TIME

Row = dict
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(10, 2),
    PERCENT: pa.decimal128(18, 2),
}


def day(number: float) -> datetime:
    """Return the timestamp `number` days after the start of March 2024."""
    return datetime(2024, 3, 1) + timedelta(days=number)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. The first key column defaults to the row number, other columns to null."""
    table_spec = INPUT_TABLES[name]
    decimal_columns = [
        column
        for column, dtype in table_spec.columns.items()
        if dtype in (MONEY, PERCENT)
    ]
    records = [
        {table_spec.key[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    for row in records:
        row.update(
            {
                column: Decimal(str(row[column]))
                for column in decimal_columns
                if row.get(column) is not None
            }
        )
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in table_spec.columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name].ddl)


def make_price_series(
    prices: Iterable, product_id: int = 1, competitor_id: int = 1, **columns: Iterable
) -> list[Row]:
    """Build daily, in-stock observations for one price series, with per-row overrides from `columns`."""
    rows = [
        dict(
            product_id=product_id,
            competitor_id=competitor_id,
            price=price,
            in_stock=True,
            scraped_at=day(day_offset),
        )
        for day_offset, price in enumerate(prices)
    ]
    for column, values in columns.items():
        for row, value in zip(rows, values, strict=True):
            row[column] = value
    return rows


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_data_folder(folder: str) -> dict[str, list[Row]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def run_sql(folder: str, statement: str) -> list[Row]:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_scans(df: DataFrame) -> list[str]:
    """Run a query and return the location of each file scan that feeds a shuffle or broadcast exchange."""

    def find_scans(node, under_exchange: bool) -> list[str]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [node.relation().location().rootPaths().toString()] * under_exchange
        if node_type == "AdaptiveSparkPlanExec":
            return find_scans(node.executedPlan(), under_exchange)
        if node_type.endswith("QueryStageExec"):
            return find_scans(node.plan(), under_exchange)
        children, under_exchange = (
            node.children(),
            under_exchange or "Exchange" in node_type,
        )
        return [
            path
            for i in range(children.size())
            for path in find_scans(children.apply(i), under_exchange)
        ]

    df.collect()
    return find_scans(df._jdf.queryExecution().executedPlan(), False)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def get_scanned_buckets(df: DataFrame, name: str) -> set[str]:
    """Return the bucket IDs of the named table that appear in the query's input files."""
    return {
        re.search(r"_(\d{5})\.", path)[1]
        for path in df.inputFiles()
        if f"/{name}/" in path
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def collect_values(df: DataFrame, *columns: str, by: str | list[str]) -> list:
    """Collect values sorted on `by`, as scalars for one column or tuples for several."""
    rows = [tuple(row) for row in df.orderBy(by).select(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(actual: list[Row], expected: list[Row]) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""

    def sort_key(row: Row) -> tuple:
        exact_values = [
            repr(value)
            for value in row.values()
            if not isinstance(value, (float, Decimal))
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, (float, Decimal))
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
