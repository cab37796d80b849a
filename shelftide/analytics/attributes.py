"""Queries over the product catalog and its schemaless JSON attributes.

Null or invalid JSON documents have no attributes and produce no rows. Valid ones may be nested to any depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
)

from shelftide.analytics.lookups import with_category
from shelftide.functions import documents
from shelftide.functions.stand_ins import parse, restore_placeholders
from shelftide.operators.ordered import with_row_number
from shelftide.operators.rows import computed_once, repartition_small_table
from shelftide.sources.scratch import materialize

NAMES_PER_PAGE = 1_000


def _with_attribute_value(products: DataFrame, path: str = "$") -> DataFrame:
    """Add a variant column `value` with the attribute at `path`, parsing each document only once.

    Any text extracted from it must be passed through `restore_placeholders`.
    """
    document = parse("attributes")
    return computed_once(
        repartition_small_table(products),
        value=document if path == "$" else documents.at_path(document, path),
    )


def _scalar_text(col_name: str, path: str) -> Column:
    return restore_placeholders(
        documents.as_scalar_text(documents.at_path(col_name, path))
    )


def color_arrays(products: DataFrame, path: str = "$.colors") -> DataFrame:
    """Return products that have a colors array, with the array serialized as JSON."""
    arrays = _with_attribute_value(products, path).filter(
        col("value").try_cast(documents.ARRAY).isNotNull()
    )
    return arrays.select(
        "id",
        "name",
        restore_placeholders(documents.to_text("value")).alias("colors_array"),
    )


def products_containing(products: DataFrame, path: str, search_value: str) -> DataFrame:
    """Return products whose attribute at `path` is the given string or an array containing it."""
    is_match = documents.contains_string(
        restore_placeholders(to_json("value")), search_value
    )
    return _with_attribute_value(products, path).filter(is_match).select("id", "name")


def specs(products: DataFrame) -> DataFrame:
    """Explode each product's technical specifications into one row per entry."""
    entries = posexplode(col("value").try_cast(documents.ARRAY)).alias(
        "position", "spec"
    )
    exploded = _with_attribute_value(products, "$.specs").select("id", "name", entries)
    return exploded.select(
        col("id").alias("product_id"),
        "position",
        col("name").alias("product_name"),
        _scalar_text("spec", "$.name").alias("spec_name"),
        _scalar_text("spec", "$.value").alias("spec_value"),
    )


def typed_attributes(products: DataFrame) -> DataFrame:
    """Extract four common attributes as typed columns. Values that cannot be cast become null."""

    def extract_numeric(key: str, data_type: str) -> Column:
        return documents.as_numeric(documents.at_path("value", f"$.{key}"), data_type)

    valid = _with_attribute_value(products).filter(col("value").isNotNull())
    return valid.select(
        "id",
        "name",
        _scalar_text("value", "$.brand").alias("brand"),
        extract_numeric("weight_g", "decimal(10,2)").alias("weight_g"),
        extract_numeric("rating_score", "decimal(3,1)").alias("rating_score"),
        extract_numeric("review_count", "decimal(10,0)")
        .try_cast("int")
        .alias("review_count"),
    )


def products_by_attribute(
    products: DataFrame, lookups: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per product and matching `(path, value)` lookup, comparing as text in a single scan."""
    lookup_structs = (
        struct(
            lit(path).alias("attr_path"),
            restore_placeholders(
                documents.as_text(documents.at_path("value", path))
            ).alias("attr_value"),
            lit(search_value).alias("wanted"),
        )
        for path, search_value in lookups
    )
    exploded = _with_attribute_value(products).select(
        "id", "sku", "name", inline(array(*lookup_structs))
    )
    return exploded.filter(col("attr_value") == col("wanted")).select(
        "attr_path", "id", "sku", "name", "attr_value"
    )


def attribute_keys(products: DataFrame) -> DataFrame:
    """Return the sorted top-level keys of each non-empty document, or null if it is not a JSON object."""
    keys = sort_array(map_keys(col("value").try_cast(documents.OBJECT)))
    non_empty = _with_attribute_value(products).filter(documents.length("value") > 0)
    return non_empty.select("id", keys.alias("available_attribute_keys"))


def attribute_rich_products(products: DataFrame, count_threshold: int = 3) -> DataFrame:
    """Return products with more than `count_threshold` top-level attributes."""
    counts = computed_once(
        _with_attribute_value(products), attribute_count=documents.length("value")
    )
    return counts.filter(col("attribute_count") > count_threshold).select(
        "id", "name", "attribute_count"
    )


def category_name_pages(
    products: DataFrame, categories: DataFrame, page_size: int = NAMES_PER_PAGE
) -> DataFrame:
    """Paginate each category's sorted product names. Pages hold up to `page_size` names and are numbered from 1."""
    categorized = with_category(
        products.select("id", "name", "category_id"), categories
    )
    categorized = materialize(
        categorized.filter(col("category").isNotNull()).drop("category_id")
    )
    numbered = with_row_number(
        categorized, "position", ["name", "id"], keys=["category"]
    )
    page = ceil(col("position") / page_size).alias("page")
    pages = numbered.groupBy(col("category").alias("category_name"), page)
    return pages.agg(sort_array(collect_list("name")).alias("names"))


def category_product_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Collect each category's product names into a single sorted array.

    The sort is distributed, but each resulting array must fit in one row. For categories with
    many millions of products, use `category_name_pages` instead.
    """
    names = flatten(sort_array(collect_list(struct("page", "names")))["names"])
    return (
        category_name_pages(products, categories)
        .groupBy("category_name")
        .agg(
            F.sum(size("names")).alias("product_count"),
            names.alias("all_products_in_category"),
        )
    )
