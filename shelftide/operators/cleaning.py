"""Validation and normalisation of product records, shared by all origins."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    map_concat,
    map_filter,
    struct,
    to_json,
    when,
)

from shelftide.functions import documents, first_reason, money, text
from shelftide.functions.stand_ins import restore_placeholders
from shelftide.operators.outsized_documents import transform_json
from shelftide.operators.rows import computed_once
from shelftide.schemas import DEFAULT_CURRENCY

# Record lineage: the input type, its payload, file or sequence number, and the record's position within it.
PROVENANCE_COLUMNS = (
    "origin",
    "origin_id",
    "position",
    "source",
    "base_url",
    "scraped_at",
)
RECORD_FIELDS = (
    "source_id",
    "name",
    "price",
    "currency",
    "category",
    "in_stock",
    "description",
    "image_url",
    "attributes",
)
CLEAN_FIELDS = (
    "sku",
    "name",
    "price",
    "currency",
    "category",
    "in_stock",
    "attributes",
)
# Optional adapter column: the attributes as JSON text if a variant cannot store them losslessly, otherwise null.
OVERSIZED_ATTRIBUTES_COLUMN = "outsized_attributes"
# Exclude the four separator characters that Python treats as whitespace but Unicode does not.
_BLANK = re.compile(r"[^\S\x1c-\x1f]*")


def prune_attributes(attributes: Column, description: Column) -> Column:
    """Drop top-level nulls, blank strings and empty arrays, and set `description_length` if there is a description.

    Zero, false and empty objects are meaningful values and are preserved.
    """
    has_description = coalesce(description != "", lit(False))

    def should_keep(key: Column, value: Column) -> Column:
        is_non_empty_array = array_size(value.try_cast(documents.ARRAY)) > 0
        has_value = coalesce(is_non_empty_array, text.has_content(value.cast("string")))
        return has_value & ~(has_description & (key == "description_length"))

    empty_map = documents.to_variant_map({})
    length_map = documents.to_variant_map({"description_length": length(description)})
    pruned = map_filter(coalesce(attributes, empty_map), should_keep)
    return map_concat(pruned, when(has_description, length_map).otherwise(empty_map))


def _prune_document(document: Any, description_length: int | None) -> dict:
    """Apply the `prune_attributes` rules to an oversized document in Python."""

    def is_empty(value: Any) -> bool:
        return (
            bool(_BLANK.fullmatch(value))
            if isinstance(value, str)
            else value in (None, [])
        )

    members = document.items() if isinstance(document, dict) else ()
    pruned = {key: value for key, value in members if not is_empty(value)}
    return (
        pruned | {"description_length": description_length}
        if description_length
        else pruned
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Clean records from any adapter and flag the invalid ones.

    Each input row produces one output row, so a single pass feeds both the load and the quarantine.
    Invalid rows have a `reason` and their raw `content`; `is_record` is false for rows the adapter
    already rejected. A price of 0 is valid.
    """
    reason = first_reason(
        no_source_id=col("source_id").isNull(),
        blank_name=~text.has_content("name"),
        no_price=col("price").isNull(),
        negative_price=col("price") < 0,
        price_out_of_range=col("_price").isNull(),
    )
    validated = computed_once(records, _price=money.clean_price("price"))
    validated = validated.withColumns(
        {"is_record": col("reason").isNull(), "reason": coalesce("reason", reason)}
    )
    attributes = restore_placeholders(
        documents.members_to_text(
            prune_attributes(col("attributes"), col("description"))
        )
    )
    fields = [
        name
        for name in (*RECORD_FIELDS, OVERSIZED_ATTRIBUTES_COLUMN)
        if name in records.columns
    ]
    if OVERSIZED_ATTRIBUTES_COLUMN in fields:
        attributes = coalesce(
            transform_json(
                OVERSIZED_ATTRIBUTES_COLUMN, _prune_document, length("description")
            ),
            attributes,
        )
    raw_content = coalesce(
        "content",
        when(col("is_record"), restore_placeholders(to_json(struct(*fields)))),
    )
    return validated.select(
        *(
            name
            for name in records.columns
            if name not in (*fields, "reason", "content")
        ),
        text.sku("source", "source_id").alias("sku"),
        text.normalize_name("name").alias("name"),
        col("_price").alias("price"),
        when(col("currency") != "", col("currency"))
        .otherwise(DEFAULT_CURRENCY)
        .alias("currency"),
        text.normalize_category("category").alias("category"),
        coalesce("in_stock", lit(True)).alias("in_stock"),
        attributes.alias("attributes"),
        "is_record",
        "reason",
        when(col("reason").isNotNull(), raw_content).alias("content"),
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(col("reason").isNull()).select(
        *PROVENANCE_COLUMNS, *CLEAN_FIELDS
    )


def cleaning_counts(validated: DataFrame) -> DataFrame:
    """Count the records read, skipped and kept for each source."""
    is_skipped = col("reason").isNotNull()
    return (
        validated.filter("is_record")
        .groupBy("source")
        .agg(
            count("*").alias("records_read"),
            count_if(is_skipped).alias("records_skipped"),
            count_if(~is_skipped).alias("records_kept"),
        )
    )
