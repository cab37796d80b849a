"""Validate, deduplicate and merge updates to the price history, keyed by product, competitor and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, when

from shelftide.functions import first_reason
from shelftide.operators.bloom import bloom_prefilter
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.rows import first_per_key, flag_unknown_foreign_key, union_all
from shelftide.operators.series import get_history_context
from shelftide.schemas import DEFAULT_CURRENCY, OBSERVATION_KEY, SERIES_KEY
from shelftide.sources.scratch import materialize


def filter_complete_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null key column or price, and fill in defaults for `currency` and `in_stock`."""
    return updates.dropna(subset=[*OBSERVATION_KEY, "price"]).fillna(
        {"currency": DEFAULT_CURRENCY, "in_stock": True}
    )


def validate_price_updates(
    updates: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Deduplicate updates by `ingest_seq` and set `reason` on those that violate a table constraint."""
    flagged = flag_unknown_foreign_key(
        updates.dropDuplicates(["ingest_seq"]), "product_id", products
    )
    flagged = flag_unknown_foreign_key(flagged, "competitor_id", competitors)
    reason = first_reason(
        no_product=col("product_id").isNull(),
        no_competitor=col("competitor_id").isNull(),
        no_price=col("price").isNull(),
        no_time=col("scraped_at").isNull(),
        unknown_product=col("unknown_product_id"),
        unknown_competitor=col("unknown_competitor_id"),
    )
    return flagged.select(*updates.columns, reason.alias("reason"))


def get_valid_updates(validated: DataFrame) -> DataFrame:
    """Return the updates that passed validation, with defaults filled in."""
    return filter_complete_updates(
        validated.filter(col("reason").isNull()).drop("reason")
    )


def _find_existing_rows(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the stored rows whose key matches an update.

    The updates are on the broadcastable side of the semi join, so a small batch never shuffles
    the stored table. For a large batch, a Bloom filter limits the shuffle to candidate matches.
    """
    keys = updates.select(*OBSERVATION_KEY)
    return bloom_prefilter(history, keys).join(
        keys.distinct(), list(OBSERVATION_KEY), "left_semi"
    )


def deduplicate_new_updates(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the first update for each key that is not already stored."""
    deduplicated = first_per_key(updates, OBSERVATION_KEY, ["ingest_seq"])
    return deduplicated.join(
        _find_existing_rows(history, updates), list(OBSERVATION_KEY), "left_anti"
    )


def merge_price_updates(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Return the upserted row for each updated key, with the last price and stock status and the first currency.

    An existing row counts as first and supplies `id` and `is_archived`, which are null for new keys.
    `is_corrected` is true when the updates change the data already stored for the key.
    """
    merged = updates.groupBy(*OBSERVATION_KEY).agg(
        max_by("price", "ingest_seq").alias("price"),
        min_by("currency", "ingest_seq").alias("currency"),
        max_by("in_stock", "ingest_seq").alias("in_stock"),
    )
    existing = _find_existing_rows(history, updates).groupBy(*OBSERVATION_KEY)
    old_value_columns = {f"_{name}": name for name in ("price", "currency", "in_stock")}
    existing_columns = {"id": "id", "is_archived": "is_archived", **old_value_columns}
    first_values = (
        min_by(source, "id").alias(name) for name, source in existing_columns.items()
    )
    existing = existing.agg(*first_values, count("*").alias("_rows"))
    currency = when(col("id").isNull(), col("currency")).otherwise(col("_currency"))
    is_corrected = expr(
        "id IS NOT NULL AND NOT (_rows = 1 AND price <=> _price AND in_stock <=> _in_stock)"
    )
    merged = merged.join(existing, list(OBSERVATION_KEY), "left")
    return merged.withColumns(
        {"currency": currency, "is_corrected": is_corrected}
    ).drop(*old_value_columns, "_rows")


def get_new_rows_with_previous(
    batch: DataFrame, history: DataFrame, order: str
) -> DataFrame:
    """Return the first row for each key that is not already stored, with a `previous` struct.

    `previous` holds the price and stock status of the preceding observation, whether stored or in this batch.
    """
    # Stored rows have a null `order` and nulls sort first, so they take precedence during deduplication.
    candidates = union_all([get_history_context(history, batch), batch])
    timeline = materialize(first_per_key(candidates, OBSERVATION_KEY, [order]))
    series = OrderedGroups(timeline, SERIES_KEY, ["scraped_at"])
    return series.annotate(previous=previous(struct("price", "in_stock"))).filter(
        col(order).isNotNull()
    )
