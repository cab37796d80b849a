"""Lookups and upserts for dimension tables keyed by exact name, such as competitors and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when

from shelftide.operators.rows import first_per_key, with_new_ids


def get_or_create(
    existing: DataFrame, incoming: DataFrame, key: str, order_by: str, max_id: int
) -> DataFrame:
    """Return the first incoming row per non-null key, with its existing or new `id` and an `is_new` flag."""
    incoming = incoming.filter(col(key).isNotNull())
    matched = existing.join(incoming.select(key).distinct(), key, "left_semi")
    existing_ids = matched.groupBy(key).agg(F.min("id").alias("id"))
    resolved = first_per_key(incoming, [key], [order_by]).join(
        existing_ids, key, "left"
    )
    return with_new_ids(
        resolved.withColumn("is_new", col("id").isNull()), max_id, [key]
    )


def merge_competitor_updates(competitors: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the upserted row for each competitor in `requests`. New competitors have a null `id`.

    The latest request sets the URL, even to null. Existing competitors keep their id and creation time.
    """
    updates = (
        requests.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            max_by("base_url", "request_id").alias("base_url"),
            min_by("requested_at", "request_id").alias("requested_at"),
        )
    )
    merged = updates.join(competitors.drop("base_url"), "name", "left")
    created_at = when(col("id").isNull(), col("requested_at")).otherwise(
        col("created_at")
    )
    return merged.withColumn("created_at", created_at)
