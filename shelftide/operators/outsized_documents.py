"""Validate, serialize and merge the rare JSON documents that exceed Spark's variant depth or precision limits.

This fallback runs in Python, and only when a table contains such a document.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, left, lit, make_valid_utf8, when

from shelftide.functions import ColumnOrName, documents
from shelftide.functions.json_trees import dump, load
from shelftide.operators.ordered import SEGMENT_COLUMN, OrderedGroups, sweep_segments


def canonical_attributes(rows: DataFrame) -> Column:
    """Return `attributes` as canonical JSON, like `documents.canonical` but with no depth limit."""
    return _with_oversized_fallback(
        rows, documents.canonical("attributes"), lambda text: text
    )


def has_valid_attributes(rows: DataFrame) -> Column:
    """Return a column that is true where `attributes` is valid JSON of any depth."""
    return _with_oversized_fallback(
        rows, documents.parse("attributes").isNotNull(), lambda text: text.isNotNull()
    )


def has_object_attributes(rows: DataFrame) -> Column:
    """Return a column that is true where `attributes` is a JSON object of any depth."""
    is_object = documents.parse("attributes", documents.OBJECT).isNotNull()
    return _with_oversized_fallback(
        rows, is_object, lambda text: left(text, lit(1)).eqNullSafe("{")
    )


def has_oversized_attributes(rows: DataFrame) -> bool:
    """Return whether any row's `attributes` exceeds Spark's parser limits."""
    return not rows.filter(documents.exceeds_parser_limits("attributes")).isEmpty()


def transform_json(
    text: ColumnOrName, transform: Callable = lambda document: document, *args: Column
) -> Column:
    """Return `transform(document, *args)` as canonical JSON, or null if the input is null or invalid."""

    def transform_row(raw_json: str | None, *values: Any) -> str | None:
        try:
            document = load(raw_json or "")
        except ValueError:
            return None
        return dump(transform(document, *values), canonical=True)

    def transform_batch(*columns):
        return pa.array(
            [*map(transform_row, *(column.to_pylist() for column in columns))],
            pa.string(),
        )

    return arrow_udf(transform_batch, "string")(make_valid_utf8(text), *args)


def apply_merge_patch(text: ColumnOrName, patch: Mapping[str, Any]) -> Column:
    """Apply a patch like `documents.merge_patch`, but with no depth limit, and return canonical JSON."""
    parsed_patch = load(json.dumps(patch))
    return transform_json(text, lambda document: _apply_patch(document, parsed_patch))


def _with_oversized_fallback(
    rows: DataFrame, native_expr: Column, from_canonical: Callable[[Column], Column]
) -> Column:
    if not has_oversized_attributes(rows):
        return native_expr
    is_oversized = documents.exceeds_parser_limits("attributes")
    return when(
        is_oversized,
        from_canonical(transform_json(when(is_oversized, col("attributes")))),
    ).otherwise(native_expr)


def fold_overlays(versions: DataFrame) -> DataFrame:
    """Shallow-merge versions sequentially, as the Python fallback for `overlay_documents`."""
    return _fold_versions(versions, _overlay_segment)


def fold_patches(versions: DataFrame) -> DataFrame:
    """Apply merge patches sequentially, as the Python fallback for `patch_documents`."""
    return _fold_versions(versions, _patch_segment)


def _fold_versions(
    versions: DataFrame, fold_segment: Callable[[int, Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Fold each SKU's versions in arrival order. Skewed SKUs are folded per segment, then across segments."""
    versions = versions.select(
        "sku", "arrival", make_valid_utf8("attributes").alias("attributes")
    )
    groups = OrderedGroups(versions, ["sku"], ["arrival"])

    def fold_each_segment(rows: DataFrame) -> DataFrame:
        output_schema = "arrival bigint, attributes string"
        return sweep_segments(
            rows, ["sku"], ["arrival"], ["attributes"], fold_segment, output_schema
        )

    folded = fold_each_segment(groups.rows)
    return (
        fold_each_segment(folded.withColumn(SEGMENT_COLUMN, lit(0)))
        if groups.is_split
        else folded
    ).select("sku", "attributes")


def _overlay_segment(segment: int, rows: Iterator[tuple]) -> list[tuple[int, str]]:
    merged = {}
    for (text,) in rows:
        if isinstance(version := _parse_json(text), dict):
            merged |= version
    return [(segment, dump(merged))]


def _patch_segment(segment: int, rows: Iterator[tuple]) -> list[tuple[int, str | None]]:
    """Reduce the first segment to a document, or a later segment to an equivalent pair of patches:
    one that deletes every path the segment overwrites, and one that writes the final values.
    """
    versions = (_parse_json(text) for (text,) in rows)
    if segment == 0:
        return [(0, _serialize_json(reduce(_apply_patch, versions)))]
    delete_patch: Any = {}
    write_patch: Any = {}
    for patch in versions:
        delete_patch = _accumulate_deletions(delete_patch, patch)
        write_patch = _apply_patch(write_patch, patch)
    return [
        (2 * segment, _serialize_json(delete_patch)),
        (2 * segment + 1, _serialize_json(write_patch)),
    ]


def _apply_patch(target: Any, patch: Any) -> Any:
    root = {"": target}
    stack = [(root, "", patch)]
    while stack:
        parent, key, value = stack.pop()
        if value is None:
            parent.pop(key, None)
        elif not isinstance(value, dict):
            parent[key] = value
        else:
            if not isinstance(parent.get(key), dict):
                parent[key] = {}
            stack += ((parent[key], *member) for member in value.items())
    return root.get("")


def _accumulate_deletions(delete_patch: dict | None, patch: Any) -> dict | None:
    root = {"": delete_patch}
    stack = [(root, "", patch)]
    while stack:
        parent, key, value = stack.pop()
        if isinstance(value, dict) and parent.setdefault(key, {}) is not None:
            stack += ((parent[key], *member) for member in value.items())
        else:
            parent[key] = None
    return root[""]


def _parse_json(text: str | None) -> Any:
    """Parse a JSON string, returning None if it is null or invalid."""
    try:
        return load(text or "")
    except ValueError:
        return None


def _serialize_json(document: Any) -> str | None:
    return None if document is None else dump(document)
