"""Group listings by the barcodes and manufacturer codes in their attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from shelftide.functions import documents
from shelftide.operators.graphs import connected_components, build_star_edges
from shelftide.operators.rows import computed_once, repartition_small_table
from shelftide.sources.scratch import materialize

CODE_ATTRIBUTES = ("barcode", "sku_original")


def with_attribute_map(products: DataFrame) -> DataFrame:
    """Add `members`, a map of the top-level attributes, or null if `attributes` is not a valid object."""
    return computed_once(
        repartition_small_table(products),
        members=documents.parse("attributes", documents.OBJECT),
    )


def product_codes() -> dict[str, Column]:
    """Extract product codes from `members`. Placeholders containing only zeros and spaces become null."""
    codes = {
        name: documents.as_string(col("members")[name]) for name in CODE_ATTRIBUTES
    }
    return {name: when(code.rlike("[^0 ]"), code) for name, code in codes.items()}


def assign_blocks(products: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return one row per product id (`node`) and non-null blocking key. Different key types never collide."""
    blocks = (
        struct(lit(key_type).alias("kind"), key.alias("key"))
        for key_type, key in keys.items()
    )
    block_members = products.select(
        col("id").alias("node"), explode(array(*blocks)).alias("block")
    )
    return block_members.filter(col("block.key").isNotNull())


def group_products(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each product with the lowest id and size of its connected component over the edges (`a`, `b`)."""
    groups = products.selectExpr("id AS node").join(
        connected_components(edges.select("a", "b")), "node", "left"
    )
    return groups.select(
        col("node").alias("product_id"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def group_products_by_code(products: DataFrame) -> DataFrame:
    """Group products connected, directly or transitively, by a shared barcode or manufacturer code."""
    block_members = materialize(
        assign_blocks(with_attribute_map(products), product_codes())
    )
    return group_products(products, build_star_edges(block_members))
