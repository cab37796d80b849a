"""Adapters that parse landed feed payloads into product records.

To support another feed format, define a `FeedAdapter` and pass
`{**ADAPTERS, "its feed_format": adapter}` to any function that accepts adapters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_concat,
    posexplode_outer,
    size,
    to_json,
    to_variant_object,
    transform_values,
    when,
)

from shelftide.functions import documents, first_reason
from shelftide.functions.stand_ins import parse_deep, restore_placeholders
from shelftide.operators.cleaning import RECORD_FIELDS
from shelftide.operators.rows import computed_once, repartition_small_table, union_all
from shelftide.schemas import DEFAULT_CURRENCY

UNREADABLE_PAYLOAD = "unreadable_payload"
# Sentinel position for a row that refers to an entire payload or file rather than a single item.
WHOLE_DOCUMENT_POSITION = -1

# Lowercase availability statuses that count as in stock in rich feeds.
IN_STOCK_STATUSES = ("in stock", "low stock")

# Attributes copied unchanged from feed objects: attribute name -> (source key, default if missing).
FLAT_RATING_FIELDS = {"rating_score": ("rate", 0), "rating_count": ("count", 0)}
RICH_ITEM_FIELDS = {
    "brand": ("brand", ""),
    "sku_original": ("sku", ""),
    "weight_g": ("weight", 0),
    "warranty_info": ("warrantyInformation", ""),
    "shipping_info": ("shippingInformation", ""),
    "availability_status": ("availabilityStatus", ""),
    "return_policy": ("returnPolicy", ""),
    "minimum_order_qty": ("minimumOrderQuantity", 1),
    "tags": ("tags", []),
    "rating_score": ("rating", 0),
    "discount_pct": ("discountPercentage", 0),
    "thumbnail": ("thumbnail", ""),
    "images": ("images", []),
}
RICH_META_FIELDS = {"barcode": ("barcode", ""), "qr_code": ("qrCode", "")}
RICH_DIMENSION_FIELDS = {
    "width": ("width", 0),
    "height": ("height", 0),
    "depth": ("depth", 0),
}


def member(item: Column, key: str, default: Any) -> Column:
    """Return the value for `key`, or `default` if the key is missing. Explicit nulls are preserved."""
    return coalesce(item[key], documents.variant_literal(default))


def extract_mapped_fields(
    item: Column, field_mapping: Mapping[str, tuple[str, Any]]
) -> Column:
    """Extract and rename multiple fields into a map. If the item is not an object, all fields take their defaults.

    A single loop over the mapping keeps the generated code small enough for the JVM to compile.
    """
    source_keys = documents.variant_literal(
        {name: key for name, (key, _) in field_mapping.items()}
    ).cast("map<string,string>")
    defaults = documents.variant_literal(
        {name: default for name, (_, default) in field_mapping.items()}
    ).cast(documents.OBJECT)

    def extract_fields(fields: Column) -> Column:
        return transform_values(
            defaults, lambda name, default: coalesce(fields[source_keys[name]], default)
        )

    return documents.bind_once(item.try_cast(documents.OBJECT), extract_fields)


def extract_string_field(item: Column, key: str, default: str = "") -> Column:
    """Return the string for `key`, `default` if the key is missing, or null if the value is not a string."""
    return documents.as_string(member(item, key, default))


def check_id_title_price(item: Column) -> Column:
    """Return the item's rejection reason, or null if it can be parsed. Values are validated during cleaning."""
    return first_reason(
        not_object=item.isNull(),
        bad_id=documents.as_identifier(item["id"]).isNull(),
        no_title=item["title"].isNull(),
        bad_price=documents.as_numeric(item["price"], "double").isNull(),
    )


@dataclass(frozen=True)
class FeedAdapter:
    """Column expressions for parsing one feed format.

    `items` parses the body into an array of variants, or null if it is unreadable. `fields` extracts
    the record fields from an item (a map of variants) and may also reference payload columns.
    `check` returns an item's rejection reason; it receives null for items that are not objects.
    """

    items: Callable[[Column], Column]
    fields: Callable[[Column], Mapping[str, Column]]
    check: Callable[[Column], Column] = check_id_title_price


def _extract_common_fields(item: Column) -> dict[str, Column]:
    return {
        "source_id": documents.as_identifier(item["id"]),
        "name": documents.as_string(item["title"]),
        "price": documents.as_numeric(item["price"], "double"),
        "category": extract_string_field(item, "category", "uncategorized"),
        "description": extract_string_field(item, "description"),
    }


def _parse_flat_items(body: Column) -> Column:
    return parse_deep(body, documents.ARRAY)


def _extract_flat_fields(item: Column) -> dict[str, Column]:
    fields = {
        **_extract_common_fields(item),
        "image_url": extract_string_field(item, "image"),
    }
    string_attributes = {
        "description": fields["description"],
        "image_url": fields["image_url"],
        "source_api": col("host"),
    }
    attributes = map_concat(
        documents.to_variant_map(string_attributes),
        extract_mapped_fields(item["rating"], FLAT_RATING_FIELDS),
    )
    return {**fields, "attributes": attributes}


def _parse_rich_items(body: Column) -> Column:
    def extract_products(page: Column) -> Column:
        return when(
            page.isNotNull(), member(page, "products", []).try_cast(documents.ARRAY)
        )

    return documents.bind_once(parse_deep(body, documents.OBJECT), extract_products)


def _extract_rich_fields(item: Column) -> dict[str, Column]:
    derived_attributes = {
        "dimensions": to_variant_object(
            extract_mapped_fields(item["dimensions"], RICH_DIMENSION_FIELDS)
        ),
        "review_count": coalesce(
            array_size(item["reviews"].try_cast(documents.ARRAY)), lit(0)
        ),
        "source_api": col("host"),
    }
    mapped_attributes = [
        extract_mapped_fields(item, RICH_ITEM_FIELDS),
        extract_mapped_fields(item["meta"], RICH_META_FIELDS),
    ]
    availability = lower(item["availabilityStatus"].cast("string"))
    return {
        **_extract_common_fields(item),
        "in_stock": coalesce(availability.isin(*IN_STOCK_STATUSES), lit(True)),
        "image_url": extract_string_field(item, "thumbnail"),
        "attributes": map_concat(
            *mapped_attributes, documents.to_variant_map(derived_attributes)
        ),
    }


# A flat feed is a top-level array of simple items. A rich feed is a page with nested items under "products".
ADAPTERS: Mapping[str, FeedAdapter] = {
    "flat": FeedAdapter(_parse_flat_items, _extract_flat_fields),
    "rich": FeedAdapter(_parse_rich_items, _extract_rich_fields),
}


def default_fields() -> dict[str, Column]:
    """Return default values for the optional record fields that an adapter does not supply."""
    return {
        "currency": lit(DEFAULT_CURRENCY),
        "category": lit(""),
        "in_stock": lit(True),
        "description": lit(""),
        "image_url": lit(""),
        "attributes": documents.to_variant_map({}),
    }


def base_url() -> Column:
    """Build the shop's base URL from the payload's `host` column."""
    return concat(lit("https://"), "host").alias("base_url")


def explode_feed_items(
    payloads_df: DataFrame, feed_format: str, adapter: FeedAdapter
) -> DataFrame:
    """Deduplicate the payloads of one format and explode them into one row per `element`, with its fields in `item`.

    An unreadable payload produces one row with a null `position`; only those rows retain `body`.
    """
    deduplicated_df = repartition_small_table(
        payloads_df.filter(col("feed_format") == feed_format), "payload_id"
    ).dropDuplicates(["payload_id"])
    parsed_df = computed_once(deduplicated_df, _items=adapter.items(col("body")))
    is_unreadable = col("_items").isNull()
    elements_df = (
        parsed_df.filter(is_unreadable | (size("_items") > 0))
        .withColumn("body", when(is_unreadable, col("body")))
        .select(
            *payloads_df.columns,
            posexplode_outer("_items").alias("position", "element"),
        )
    )
    return computed_once(elements_df, item=col("element").try_cast(documents.OBJECT))


def parse_feed_records(
    payloads_df: DataFrame, adapters: Mapping[str, FeedAdapter] = ADAPTERS
) -> DataFrame:
    """Parse feeds into one row per item or unreadable payload, skipping formats without an adapter.

    Rejected rows have a non-null `reason` and the raw item or body in `content`. Very deeply nested `attributes`
    contain placeholders, which are restored during cleaning.
    """
    return union_all(
        _parse_records_for_format(payloads_df, feed_format, adapter)
        for feed_format, adapter in adapters.items()
    )


def _parse_records_for_format(
    payloads_df: DataFrame, feed_format: str, adapter: FeedAdapter
) -> DataFrame:
    item = col("item")
    fields = {**default_fields(), **adapter.fields(item)}
    reason = when(col("position").isNull(), UNREADABLE_PAYLOAD).otherwise(
        adapter.check(item)
    )
    items_df = explode_feed_items(payloads_df, feed_format, adapter).withColumn(
        "reason", reason
    )
    return items_df.select(
        lit(feed_format).alias("origin"),
        col("payload_id").alias("origin_id"),
        coalesce("position", lit(WHOLE_DOCUMENT_POSITION)).alias("position"),
        "batch_id",
        "source",
        base_url(),
        col("fetched_at").alias("scraped_at"),
        *(fields[name].alias(name) for name in RECORD_FIELDS),
        "reason",
        when(
            col("reason").isNotNull(),
            coalesce(restore_placeholders(to_json("element")), "body"),
        ).alias("content"),
    )
