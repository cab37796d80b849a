"""Upserts, deletes and audits, each run against an isolated store seeded from the data directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from shelftide.analytics.statements import run_statement
from shelftide.operators.outsized_documents import canonical_attributes
from shelftide.operators.products import UPSERT_RULES
from shelftide.operators.rows import repartition_small_table, stored_id, union_all
from shelftide.operators.series import with_last_stored_price
from shelftide.plans import maintenance
from shelftide.plans.archive import archive_history, archive_report
from shelftide.plans.audit import audit_constraints
from shelftide.plans.deletion import apply_deletes
from shelftide.queries.inputs import read_table, create_scratch_store
from shelftide.schemas import OBSERVATION_KEY
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.reading import read_pruned
from shelftide.sources.store import open_tables

WARRANTY_PATCH = {"warranty": "2 years"}
ARCHIVE_BEFORE = datetime(2024, 1, 1)
PRODUCTS_BY_BRAND = "SELECT category_id, brand, count(*) AS product_count FROM products GROUP BY category_id, brand"


def last_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming observation with the last stored price and stock status that precede it."""
    updates = read_table(spark, data_dir, "price_updates").select(
        "ingest_seq", *OBSERVATION_KEY, "price"
    )
    history = read_pruned(
        open_tables(spark, data_dir), "price_history", BatchKeys(updates, "product_id")
    )
    return with_last_stored_price(updates.distinct(), history)


def competitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new competitors, update the URL of existing ones, and return the resulting table."""
    store = create_scratch_store(spark, data_dir, "competitors")
    initial_max_id = store.highest_id("competitors")
    maintenance.upsert_competitors(store, read_table(spark, data_dir, "admin_requests"))
    return store.read("competitors").select(
        "name", stored_id(initial_max_id), "base_url", "created_at"
    )


def dimension_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing competitors and categories and return the union of both dimension tables."""
    dimensions = {"competitors": "competitor", "categories": "category"}
    store = create_scratch_store(spark, data_dir, *dimensions)
    initial_max_ids = {table: store.highest_id(table) for table in dimensions}
    maintenance.register_dimensions(
        store, read_table(spark, data_dir, "admin_requests")
    )
    return union_all(
        store.read(table).select(
            "*", lit(label).alias("dimension"), stored_id(initial_max_ids[table])
        )
        for table, label in dimensions.items()
    ).select("dimension", "name", "stored_id", "base_url")


def _upsert_products(spark: SparkSession, data_dir: str, rule_name: str) -> DataFrame:
    store = create_scratch_store(
        spark, data_dir, "products", "categories", "competitors"
    )
    initial_max_id = store.highest_id("products")
    maintenance.upsert_products(
        store, read_table(spark, data_dir, "product_updates"), UPSERT_RULES[rule_name]
    )
    products = store.read("products")
    return repartition_small_table(products).select(
        "sku",
        stored_id(initial_max_id),
        "name",
        "category_id",
        canonical_attributes(products).alias("attributes"),
        "source_competitor_id",
        "first_seen_at",
        "updated_at",
    )


def product_upsert_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products with the shallow attribute merge used by loads and return all products."""
    return _upsert_products(spark, data_dir, "shallow")


def product_upsert_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products with recursive attribute patches, preserving categories, and return all products."""
    return _upsert_products(spark, data_dir, "patch")


def product_upsert_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products with recursive patches, preserving categories and sources, and return all products."""
    return _upsert_products(spark, data_dir, "bulk")


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products with the same rules as a load and return a log of every changed value."""
    store = create_scratch_store(
        spark, data_dir, "products", "categories", "competitors"
    )
    return maintenance.upsert_products_with_log(
        store, read_table(spark, data_dir, "product_updates")
    ).rows


def live_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category and brand with the same SQL statement before and after patching them."""
    store = create_scratch_store(
        spark, data_dir, "products", "categories", "competitors"
    )
    before = run_statement(store, PRODUCTS_BY_BRAND).withColumnRenamed(
        "product_count", "products_before"
    )
    maintenance.upsert_products(
        store, read_table(spark, data_dir, "product_updates"), UPSERT_RULES["patch"]
    )
    after = run_statement(store, PRODUCTS_BY_BRAND).withColumnRenamed(
        "product_count", "products_after"
    )
    count_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("products_before", "products_after")
    )
    return union_all([before, after]).groupBy("category_id", "brand").agg(*count_exprs)


def price_history_archive(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive observations older than `cutoff` and summarize retained and archived rows per series."""
    store = create_scratch_store(spark, data_dir, "price_history")
    archive_history(store, cutoff)
    return archive_report(store)


def price_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming observations, keeping only the first row per key, and return the inserted rows."""
    store = create_scratch_store(
        spark, data_dir, "price_history", "products", "competitors"
    )
    write_result = maintenance.insert_prices(
        store, read_table(spark, data_dir, "price_updates")
    )
    return write_result.rows.select(
        *OBSERVATION_KEY, "ingest_seq", "price", "currency", "in_stock"
    )


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new observations into the price history and return the affected rows."""
    store = create_scratch_store(
        spark, data_dir, "price_history", "products", "competitors"
    )
    write_result = maintenance.upsert_prices(
        store, read_table(spark, data_dir, "price_updates")
    )
    return write_result.rows.selectExpr(
        *OBSERVATION_KEY, "id AS stored_id", "price", "currency", "in_stock"
    )


def attributes_merge_patch(
    spark: SparkSession,
    data_dir: str,
    patch: Mapping[str, Any] = WARRANTY_PATCH,
    condition: Column | str = "category = 'Audio Gear'",
) -> DataFrame:
    """Patch the attributes of products matching `condition` and return all products."""
    store = create_scratch_store(spark, data_dir, "products", "categories")
    patched = maintenance.patch_attributes(store, patch, condition).rows.select(
        "id", lit(True).alias("patched")
    )
    products = (
        store.read("products").join(patched, "id", "left").fillna({"patched": False})
    )
    return repartition_small_table(products).select(
        "id", "sku", "patched", canonical_attributes(products).alias("attributes")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine stored and incoming rows that violate a schema constraint."""
    incoming_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("product_updates", "price_updates")
    }
    return audit_constraints(create_scratch_store(spark, data_dir), incoming_tables)


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products and competitors, cascading to prices and alerts, and list the deleted rows."""
    store = create_scratch_store(
        spark, data_dir, "products", "competitors", "price_history", "price_alerts"
    )
    requests = read_table(spark, data_dir, "admin_requests")
    return apply_deletes(
        store, requests, parents=["products", "competitors"], actions=["cascade"]
    ).removed


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete categories and competitors and list the foreign keys set to null in products and scrape runs."""
    store = create_scratch_store(
        spark, data_dir, "categories", "competitors", "products", "scrape_runs"
    )
    requests = read_table(spark, data_dir, "admin_requests")
    return apply_deletes(
        store, requests, parents=["categories", "competitors"], actions=["set_null"]
    ).cleared
