"""Ad-hoc Spark SQL over the stored tables and their views."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from operator import methodcaller
from typing import Any

from pyspark.sql import DataFrame

from shelftide.analytics import history, lookups
from shelftide.schemas import CORE_TABLES
from shelftide.sources.reading import read_shredded
from shelftide.sources.tables import TableProvider

VIEWS: Mapping[str, Callable[[TableProvider], DataFrame]] = {
    "latest_prices": lambda tables: lookups.latest_prices(tables.read("price_history")),
    "price_changes": lambda tables: history.price_changes(tables.read("price_history")),
    "product_summary": lambda tables: lookups.product_summary(
        *map(tables.read, ["products", "categories", "price_history"])
    ),
}
RELATIONS = {
    **{name: methodcaller("read", name) for name in CORE_TABLES},
    "products": lambda tables: read_shredded(tables, "products"),
    **VIEWS,
    **{f"v_{name}": build for name, build in VIEWS.items()},
}


def run_statement(
    tables: TableProvider,
    statement: str,
    values: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a parameterized query. Values are bound to `:name` or `?` markers, never interpolated.

    The query may reference the core tables and the `VIEWS`, the latter optionally prefixed with `v_`. It
    runs as the parenthesized body of a WITH clause, so write statements fail to parse and no views are
    left in the session. `products` has an extra `brand` column derived from its attributes.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    referenced_relations = {
        name: build(tables) for name, build in RELATIONS.items() if name in tokens
    }
    query = "(\n" + statement.strip().rstrip(";") + "\n)"
    if referenced_relations:
        # With DataFrames as arguments, spark.sql treats the text as a format string.
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_relations
        )
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    bind_params = dict(values) if isinstance(values, Mapping) else list(values or ())
    return tables.spark.sql(query, args=bind_params or None, **referenced_relations)
