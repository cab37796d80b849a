"""Built-in queries: functions that take a SparkSession and a data folder (or store) and return a DataFrame.

Other arguments default to the team's standard settings. Queries that write initialize their own
store from the data folder and never modify the source. `sql/` contains an equivalent DuckDB
statement for each query that can be expressed in SQL, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "feeds",
    "maintenance",
    "operations",
    "history",
    "attributes",
    "dashboard",
    "market",
    "streams",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_duckdb_sql(name: str) -> str:
    """Return a query's DuckDB SQL, recursively replacing each `@other` line with the statement it names."""
    lines = (
        (resources.files(__name__) / "sql" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return "\n".join(
        get_duckdb_sql(line.strip()[1:]) if line.strip().startswith("@") else line
        for line in lines
    )


def queries_with_sql() -> list[str]:
    """Return the names of the queries that have a DuckDB SQL equivalent."""
    return [
        name
        for name in all_queries()
        if (resources.files(__name__) / "sql" / f"{name}.sql").is_file()
    ]
