"""Field-level change detection for product updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_entries,
    struct,
    transform,
)

from shelftide.functions import documents
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.products import SCALAR_COLUMNS
from shelftide.operators.rows import repartition_small_table, union_all
from shelftide.sources.scratch import materialize


def detect_field_changes(existing_products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and changed field, using shallow upsert semantics.

    `existing_products` holds the stored products whose SKUs appear in `updates`. A shallow upsert never removes
    a field, so the old value comes from the last version containing it, and no document has to be rebuilt.
    """
    versions = union_all([existing_products, updates]).select(
        "sku", "ingest_seq", "received_at", *SCALAR_COLUMNS, "attributes"
    )
    # Stored products have a null `ingest_seq`, so they sort before their updates.
    versions = OrderedGroups(versions, ["sku"], ["ingest_seq"]).annotate(
        earlier=previous(lit(True))
    )
    field_values = repartition_small_table(versions).select(
        "ingest_seq",
        "sku",
        col("received_at").alias("changed_at"),
        col("earlier").isNull().alias("is_insert"),
        inline(_fields()).alias("field", "new_value"),
    )
    field_history = OrderedGroups(
        materialize(field_values), ["sku", "field"], ["ingest_seq"]
    )
    with_old_values = field_history.annotate(
        old=previous(struct("new_value"))
    ).withColumn("old_value", col("old.new_value"))
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    return with_old_values.filter(col("ingest_seq").isNotNull() & is_changed).drop(
        "old"
    )


def _fields() -> Column:
    """Build an array of (name, text) structs, one for each field present in a version."""

    def build_field(name: Column, text: Column) -> Column:
        return struct(name.alias("name"), text.alias("text"))

    def build_attribute_field(member: Column) -> Column:
        return build_field(
            concat(lit("attributes."), member.key), documents.to_text(member.value)
        )

    scalar_fields = array(
        *(build_field(lit(name), col(name).cast("string")) for name in SCALAR_COLUMNS)
    )
    members = coalesce(
        documents.parse("attributes", documents.OBJECT), documents.to_variant_map({})
    )
    return concat(scalar_fields, transform(map_entries(members), build_attribute_field))
