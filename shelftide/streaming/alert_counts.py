"""Live alert counters for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftide.analytics.lookups import with_category
from shelftide.functions.dates import day_of
from shelftide.operators.rows import union_all
from shelftide.sources.store import Store, Write
from shelftide.streaming.runner import StreamJob


def _merge_counters(counts_df: DataFrame, group_column: str) -> DataFrame:
    return counts_df.groupBy("alert_date", group_column, "alert_type").agg(
        F.sum("alert_count").alias("alert_count"),
        F.min("lowest_pct").alias("lowest_pct"),
        F.max("highest_pct").alias("highest_pct"),
    )


def alert_counts_job() -> StreamJob:
    """Maintain alert counts and min/max percentage changes per day, category and type in `alert_counts`.

    Alerts are pre-aggregated by product before the category lookup, so products with many alerts
    do not skew the join. The table is small and is rewritten with each batch.
    """

    def process_batch(store: Store, alerts_df: DataFrame) -> list[Write]:
        increments_df = alerts_df.select(
            day_of("created_at").alias("alert_date"),
            "product_id",
            "alert_type",
            lit(1).alias("alert_count"),
            *(col("pct_change").alias(name) for name in ("lowest_pct", "highest_pct")),
        )
        products_df = with_category(store.read("products"), store.read("categories"))
        category_lookup_df = products_df.selectExpr(
            "id AS product_id", "category AS category_name"
        )
        batch_counts_df = _merge_counters(increments_df, "product_id").join(
            category_lookup_df, "product_id", "left"
        )
        counts_df = _merge_counters(
            union_all([store.read("alert_counts"), batch_counts_df]), "category_name"
        )
        return [Write("replace", "alert_counts", counts_df)]

    return StreamJob("alert_counts", "price_alerts", process_batch)
