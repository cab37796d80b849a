"""Upsert into the product table, with the same result as applying the updates sequentially."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from shelftide.functions import documents, first_reason
from shelftide.operators.attribute_merges import overlay_documents, patch_documents
from shelftide.operators.outsized_documents import (
    has_oversized_attributes,
    has_object_attributes,
    transform_json,
    apply_merge_patch,
)
from shelftide.operators.rows import (
    computed_once,
    flag_unknown_foreign_key,
    repartition_small_table,
    union_all,
)

SCALAR_COLUMNS = ("name", "category_id", "source_competitor_id")


@dataclass(frozen=True)
class UpsertRule:
    """Defines which columns an update overwrites on an existing product and how attributes are merged."""

    overwrite: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]


UPSERT_RULES = {
    "shallow": UpsertRule(
        ("name", "category_id", "source_competitor_id"), overlay_documents
    ),
    "patch": UpsertRule(("name", "source_competitor_id"), patch_documents),
    "bulk": UpsertRule(("name",), patch_documents),
}


def validate_product_updates(
    updates: DataFrame, categories: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Deduplicate updates by `ingest_seq` and set `reason` on those that violate a table constraint."""
    flagged = flag_unknown_foreign_key(
        updates.dropDuplicates(["ingest_seq"]), "category_id", categories
    )
    flagged = flag_unknown_foreign_key(flagged, "source_competitor_id", competitors)
    reason = first_reason(
        no_sku=col("sku").isNull(),
        no_name=col("name").isNull(),
        unknown_category=col("unknown_category_id"),
        unknown_competitor=col("unknown_source_competitor_id"),
        attributes_not_object=col("attributes").isNotNull()
        & ~has_object_attributes(updates),
    )
    return flagged.select(*updates.columns, reason.alias("reason"))


def merge_product_updates(
    existing: DataFrame, updates: DataFrame, rule: UpsertRule, order_column: str
) -> DataFrame:
    """Return the upserted row for each updated SKU. New products have a null `id`.

    `existing` holds the stored products for those SKUs. A stored row is the earliest version of its SKU;
    without one, the first update is the earliest version and is inserted as is. Preserved columns come
    from the earliest version and overwritten columns from the latest.
    """
    incoming = updates.select(
        "sku",
        *SCALAR_COLUMNS,
        "attributes",
        col("received_at").alias("first_seen_at"),
        col("received_at").alias("updated_at"),
        col(order_column).alias("arrival"),
    )
    # Wrap `arrival` in a struct so the stored row's null value sorts first instead of being ignored.
    versions = union_all([existing, incoming]).withColumn(
        "arrival", struct("arrival", "id")
    )
    overwrite_columns = (*rule.overwrite, "updated_at")
    scalar_values = (
        repartition_small_table(versions, "sku")
        .groupBy("sku")
        .agg(
            *(
                (max_by if name in overwrite_columns else min_by)(
                    name, "arrival"
                ).alias(name)
                for name in ("id", *SCALAR_COLUMNS, "first_seen_at", "updated_at")
            ),
            ((count("*") == 1) & (count("attributes") == 0)).alias("_inserted_null"),
        )
    )
    merged = scalar_values.join(rule.merge(versions), "sku")
    merged = merged.withColumn(
        "attributes", when(~col("_inserted_null"), col("attributes"))
    )
    return merged.select(*existing.columns)


def patch_products(
    products: DataFrame, patch: Mapping[str, Any], now: Column
) -> DataFrame:
    """Merge-patch and return the products with valid attributes, setting `updated_at` only on changed rows."""
    is_oversized = documents.exceeds_parser_limits("attributes")
    parsed = computed_once(
        repartition_small_table(products),
        _old=when(~is_oversized, documents.parse("attributes")),
    )
    patched_json = documents.to_text(documents.merge_patch("_old", patch))
    patched = computed_once(
        parsed.filter("_old IS NOT NULL").drop("attributes"), attributes=patched_json
    )
    patched = patched.withColumn("_old", documents.to_text("_old"))
    if has_oversized_attributes(products):
        fallback_columns = {
            "_old": transform_json("attributes"),
            "attributes": apply_merge_patch("attributes", patch),
        }
        patched = patched.unionByName(
            products.filter(is_oversized)
            .withColumns(fallback_columns)
            .filter("_old IS NOT NULL")
        )
    is_changed = col("attributes") != col("_old")
    return patched.withColumn(
        "updated_at", when(is_changed, now).otherwise(col("updated_at"))
    ).drop("_old")
