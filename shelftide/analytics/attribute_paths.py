"""Search and profile arbitrarily nested JSON attributes.

Column expressions cannot recurse, so each document is flattened into paths and values in Python.
Spark does the matching and counting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftide.functions.json_trees import Number, load, replace_lone_surrogates
from shelftide.operators.rows import repartition_small_table

_PLAIN_KEY = re.compile("[A-Za-z0-9_]+")
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    Number: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _walk_json(text: str, number_elements: bool) -> Iterator[tuple[str, Any]]:
    """Yield `(path, value)` for every node of a JSON document, including containers and the root.

    Invalid JSON yields nothing. It is validated in Python because Spark's parser also rejects deeply nested JSON.
    """
    try:
        stack = [("$", load(text))]
    except ValueError:
        return
    while stack:
        path, value = stack.pop()
        yield path, value
        if isinstance(value, dict):
            stack += (
                (
                    (
                        f"{path}.{key}"
                        if _PLAIN_KEY.fullmatch(key)
                        else f'{path}."{replace_lone_surrogates(key)}"'
                    ),
                    child,
                )
                for key, child in value.items()
            )
        elif isinstance(value, list):
            stack += (
                (f"{path}[{i if number_elements else '*'}]", child)
                for i, child in enumerate(value)
            )


def search_values(products: DataFrame, pattern: str) -> DataFrame:
    """Return products with a string attribute matching a LIKE pattern, each with its minimum matching `path`.

    `%` matches any sequence of characters and `_` matches one character; all other characters are literal.
    """
    # Prefilter: a document without escapes can only match if it contains the pattern's longest literal.
    longest_literal = max(re.split("[%_]", pattern), key=len)
    candidates = products.filter(
        col("attributes").contains(longest_literal) | col("attributes").contains("\\")
    )
    schema = pa.schema(
        {
            "id": pa.int64(),
            "name": pa.string(),
            "path": pa.string(),
            "text": pa.string(),
        }
    )

    def extract_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                {
                    "id": product["id"],
                    "name": product["name"],
                    "path": path,
                    "text": text,
                }
                for product in batch.to_pylist()
                for path, value in _walk_json(
                    product["attributes"], number_elements=True
                )
                if type(value) is str
                and longest_literal in (text := replace_lone_surrogates(value))
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    values = repartition_small_table(candidates.select("id", "name", "attributes"))
    values = values.mapInArrow(
        extract_strings, "id bigint, name string, path string, text string"
    )
    matches = values.filter(col("text").like(pattern.replace("\\", "\\\\")))
    return matches.groupBy("id", "name").agg(F.min("path").alias("path"))


def path_profile(products: DataFrame) -> DataFrame:
    """Profile the observed attribute schema, counting values and products per JSON path and type."""
    count_cols = ["value_count", "product_count"]

    def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts, product_counts = Counter(), Counter()
            for text in batch["attributes"].to_pylist():
                keys = [
                    (path, _JSON_TYPES[type(value)])
                    for path, value in _walk_json(text, number_elements=False)
                ]
                value_counts.update(keys)
                product_counts.update(set(keys))
            if value_counts:
                rows = (
                    (*key, count, product_counts[key])
                    for key, count in value_counts.items()
                )
                yield pa.record_batch(
                    list(zip(*rows)), names=["attr_path", "json_type", *count_cols]
                )

    per_batch = repartition_small_table(products.select("attributes").dropna())
    per_batch = per_batch.mapInArrow(
        count_paths,
        "attr_path string, json_type string, value_count bigint, product_count bigint",
    )
    return per_batch.groupBy("attr_path", "json_type").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
