"""Queries on the product catalog and its JSON attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftide.analytics import attribute_paths, attributes
from shelftide.plans.lookups import find_by_attribute
from shelftide.queries.inputs import create_partitioned_store, read_table, read_tables
from shelftide.sources.reading import read_shredded
from shelftide.sources.store import open_tables

SAVED_LOOKUPS = (("$.brand", "Velmora"), ("$.origin.plant.line", "3"))


def product_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all products with the brand shredded into a column, and return those with a non-null brand."""
    products = read_shredded(
        create_partitioned_store(spark, data_dir, "products"), "products"
    )
    return products.filter(col("brand").isNotNull()).select(
        "id", "name", "category_id", "brand"
    )


def product_color_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colors array of each product that has one."""
    return attributes.color_arrays(read_table(spark, data_dir, "products"))


def products_with_color(
    spark: SparkSession, data_dir: str, color: str = "Red"
) -> DataFrame:
    """Return the products offered in the given color."""
    return attributes.products_containing(
        read_table(spark, data_dir, "products"), "$.colors", color
    )


def product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and technical specification."""
    return attributes.specs(read_table(spark, data_dir, "products"))


def product_typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's brand, weight, rating and review count as typed columns."""
    return attributes.typed_attributes(read_table(spark, data_dir, "products"))


def products_by_attribute(
    spark: SparkSession,
    data_dir: str,
    lookups: Sequence[tuple[str, str]] = SAVED_LOOKUPS,
) -> DataFrame:
    """For each (path, value) lookup, return the products whose attribute at that JSON path equals the value."""
    return find_by_attribute(open_tables(spark, data_dir), lookups)


def attribute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level attribute keys of each product."""
    return attributes.attribute_keys(read_table(spark, data_dir, "products"))


def attribute_rich_products(
    spark: SparkSession, data_dir: str, threshold: int = 3
) -> DataFrame:
    """Return the products with more than `threshold` attributes."""
    return attributes.attribute_rich_products(
        read_table(spark, data_dir, "products"), threshold
    )


def attribute_value_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "Apple",
    path_column: str = "path_to_apple",
) -> DataFrame:
    """Return the products with a string attribute matching a LIKE pattern at any depth, and the matching path."""
    matches = attribute_paths.search_values(
        read_table(spark, data_dir, "products"), pattern
    )
    return matches.withColumnRenamed("path", path_column)


def attribute_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values and products for each JSON path and type in the attributes."""
    return attribute_paths.path_profile(read_table(spark, data_dir, "products"))


def category_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each category's product names into one sorted list."""
    return attributes.category_product_names(
        *read_tables(spark, data_dir, "products", "categories")
    )


def category_name_pages(
    spark: SparkSession, data_dir: str, page_size: int = attributes.NAMES_PER_PAGE
) -> DataFrame:
    """Paginate each category's sorted product names, so rows stay small regardless of catalog size."""
    return attributes.category_name_pages(
        *read_tables(spark, data_dir, "products", "categories"), page_size
    )
