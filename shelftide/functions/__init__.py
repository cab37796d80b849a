"""Column expressions for text, money, dates and JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_reason(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to true, or null if none does."""
    return coalesce(*(when(condition, reason) for reason, condition in checks.items()))
