"""Surrogate key assignment for rows that a job adds to the core tables."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from shelftide.operators.dimensions import get_or_create
from shelftide.operators.rows import with_new_ids
from shelftide.schemas import NATURAL_KEYS
from shelftide.sources.store import Store, Write


def resolve_ids(store: Store, table: str, df: DataFrame, order_by: str) -> DataFrame:
    """Return the first row per natural key (name or sku), with its existing or new `id` and an `is_new` flag."""
    (key,) = NATURAL_KEYS[table]
    return get_or_create(store.read(table), df, key, order_by, store.highest_id(table))


def prepare_write_with_ids(
    store: Store, mode: Literal["append", "upsert"], table: str, df: DataFrame
) -> Write:
    """Build a write, assigning a new `id` to each row that lacks one."""
    return Write(
        mode, table, with_new_ids(df, store.highest_id(table), NATURAL_KEYS[table])
    )
