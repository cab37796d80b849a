"""Jobs for a long-lived store: loads after archiving, lookups, rollups, notifications and production migration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelftide.analytics.lookups import with_competitor, with_product
from shelftide.operators.products import UPSERT_RULES
from shelftide.operators.rows import union_all
from shelftide.plans import maintenance
from shelftide.plans.archive import ARCHIVE_TABLE, archive_history
from shelftide.plans.deletion import apply_deletes
from shelftide.plans.loading import load_records
from shelftide.plans.lookups import brand_coverage, look_up_products
from shelftide.plans.migration import migrate
from shelftide.plans.notifications import OUTBOX_TABLE, fill_outbox
from shelftide.plans.rollups import MONTHLY_PRICES, diff_rollups
from shelftide.queries.inputs import (
    create_empty_store,
    create_partitioned_store,
    read_table,
    read_tables,
    create_scratch_store,
)
from shelftide.schemas import SERIES_KEY
from shelftide.session import map_concurrently
from shelftide.sources.records import parse_custom_records
from shelftide.sources.scratch import scratch_scope
from shelftide.sources.store import open_tables

WATCHED_SKU = "QUI-1006"
WATCHED_BRANDS = ("Velmora", "Arvanto")
FIRST_CUTOFF = datetime(2024, 3, 1)
SECOND_CUTOFF = datetime(2024, 4, 8)


def archived_store_load(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = FIRST_CUTOFF,
    second_cutoff: datetime = SECOND_CUTOFF,
) -> DataFrame:
    """Archive, insert prices, archive again, upsert prices and load records; aggregate history and archive per series."""
    store = create_scratch_store(spark, data_dir)
    updates, records = read_tables(spark, data_dir, "price_updates", "scraped_records")
    initial_max_price_id, initial_max_alert_id = map(
        store.highest_id, ["price_history", "price_alerts"]
    )
    with scratch_scope():
        archive_history(store, first_cutoff)
        maintenance.insert_prices(store, updates)
        max_id_after_insert = store.highest_id("price_history")
        archive_history(store, second_cutoff)
        maintenance.upsert_prices(store, updates)
        max_id_after_upsert = store.highest_id("price_history")
        load_records(store, parse_custom_records(records))

    new_alerts = (
        store.read("price_alerts")
        .filter(col("id") > initial_max_alert_id)
        .select(*SERIES_KEY, "alert_type")
    )
    series = union_all(
        [store.read("price_history"), store.read(ARCHIVE_TABLE), new_alerts]
    ).groupBy(*SERIES_KEY)
    metrics = {
        "observation_count": count("id"),
        "price_sum": F.sum("price"),
        "in_stock_count": count_if("in_stock"),
        "inserted_rows": count_if(
            col("id").between(initial_max_price_id + 1, max_id_after_insert)
        ),
        "recorded_rows": count_if(col("id") > max_id_after_upsert),
        "alerts_generated": count("alert_type"),
    }
    series = series.agg(*(metric.alias(name) for name, metric in metrics.items()))
    enriched = with_competitor(
        with_product(series, store.read("products"), "sku"),
        store.read("competitors"),
        "inner",
    )
    sum_exprs = (
        F.sum(name).cast(series.schema[name].dataType).alias(name) for name in metrics
    )
    return enriched.groupBy("sku", "competitor_name").agg(*sum_exprs)


def store_product_lookup(
    spark: SparkSession, data_dir: str, sku: str = WATCHED_SKU
) -> DataFrame:
    """Append new prices, then look up one SKU, all updated SKUs, and all products referenced by admin requests."""
    store = create_partitioned_store(
        spark, data_dir, "products", "price_history", "price_alerts"
    )
    maintenance.insert_prices(store, read_table(spark, data_dir, "price_updates"))
    lookup_keys = {
        "one": spark.range(1).select(lit(sku).alias("sku")),
        "skus": read_table(spark, data_dir, "product_updates").select("sku"),
        "ids": read_table(spark, data_dir, "admin_requests").selectExpr(
            "product_id AS id"
        ),
    }
    results = map_concurrently(
        spark, lambda keys: look_up_products(store, keys), lookup_keys.values()
    )
    return union_all(
        df.select(lit(name).alias("lookup"), "*")
        for name, df in zip(lookup_keys, results)
    )


def brand_coverage_report(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = WATCHED_BRANDS
) -> DataFrame:
    """Patch products, then report each competitor's coverage, availability and cheapest offers for `brands`."""
    store = create_partitioned_store(spark, data_dir, "products")
    maintenance.upsert_products(
        store, read_table(spark, data_dir, "product_updates"), UPSERT_RULES["patch"]
    )
    return brand_coverage(store, brands)


def monthly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly price rollup after upserts and deletes and return the changes per group."""
    store = create_partitioned_store(spark, data_dir, "price_history")
    initial_rollup = MONTHLY_PRICES.refresh(store, store)
    maintenance.upsert_prices(store, read_table(spark, data_dir, "price_updates"))
    MONTHLY_PRICES.refresh(store, store)
    requests = read_table(spark, data_dir, "admin_requests")
    apply_deletes(
        store, requests, parents=["products", "competitors"], actions=["cascade"]
    )
    return diff_rollups(initial_rollup, MONTHLY_PRICES.refresh(store, store))


def production_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the core tables to the production schema and return each row's new ID or rejection reason."""
    return migrate(open_tables(spark, data_dir), create_empty_store(spark))


def alert_notifications(
    spark: SparkSession, data_dir: str, quiet_hours: float = 24
) -> DataFrame:
    """Group stored alerts into notifications using a quiet period and return the outbox."""
    store = create_scratch_store(spark, data_dir, "price_alerts")
    fill_outbox(store, timedelta(hours=quiet_hours))
    return store.read(OUTBOX_TABLE)
