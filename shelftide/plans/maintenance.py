"""Jobs that apply batches of changes to the stored tables, each in a single commit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelftide.analytics.lookups import with_category
from shelftide.functions import dates
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, detect_alerts
from shelftide.operators.changes import detect_field_changes
from shelftide.operators.dimensions import merge_competitor_updates
from shelftide.operators.prices import (
    deduplicate_new_updates,
    validate_price_updates,
    merge_price_updates,
    get_valid_updates,
)
from shelftide.operators.products import (
    UPSERT_RULES,
    UpsertRule,
    patch_products,
    validate_product_updates,
    merge_product_updates,
)
from shelftide.operators.rows import union_all
from shelftide.plans.archive import ARCHIVE_TABLE
from shelftide.plans.ids import prepare_write_with_ids, resolve_ids
from shelftide.schemas import ALERT_KEY, TIME
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.layout import MonthlyDateRanges
from shelftide.sources.quarantine import quarantine_updates
from shelftide.sources.reading import read_matching, read_pruned
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write, WriteResult


def _filter_by_request_type(requests: DataFrame, request_type: str) -> DataFrame:
    return requests.filter(col("request_type") == request_type)


def register_dimensions(store: Store, requests: DataFrame) -> None:
    """Insert new competitors and categories from add requests. Existing rows are left unchanged."""
    writes = []
    for table, request_type in {
        "competitors": "add_competitor",
        "categories": "add_category",
    }.items():
        add_requests = _filter_by_request_type(
            requests, request_type
        ).withColumnRenamed("requested_at", "created_at")
        writes.append(
            Write(
                "append",
                table,
                resolve_ids(store, table, add_requests, "request_id").filter("is_new"),
            )
        )
    store.commit(*writes)


def upsert_competitors(store: Store, requests: DataFrame) -> WriteResult:
    """Apply upsert requests, inserting new competitors and overwriting the URL of existing ones."""
    changed = merge_competitor_updates(
        store.read("competitors"),
        _filter_by_request_type(requests, "upsert_competitor"),
    )
    return store.commit(
        prepare_write_with_ids(store, "upsert", "competitors", changed)
    )["competitors"]


def upsert_products(store: Store, updates: DataFrame, rule: UpsertRule) -> WriteResult:
    """Apply product updates in arrival order and quarantine those that fail validation."""
    with scratch_scope():
        existing_products, valid_updates, quarantine_write = _validate_products(
            store, updates
        )
        changed = merge_product_updates(
            existing_products, valid_updates, rule, "ingest_seq"
        )
        return store.commit(
            prepare_write_with_ids(store, "upsert", "products", changed),
            quarantine_write,
        )["products"]


def upsert_products_with_log(store: Store, updates: DataFrame) -> WriteResult:
    """Upsert with the shallow rule, log each field change to `product_changes`, and return those changes.

    Each applied update gets a receipt in the same commit, so a replayed update is neither applied nor logged.
    """
    pending = updates.join(store.read("update_receipts"), "ingest_seq", "left_anti")
    with scratch_scope():
        existing_products, valid_updates, quarantine_write = _validate_products(
            store, pending
        )
        changed = merge_product_updates(
            existing_products, valid_updates, UPSERT_RULES["shallow"], "ingest_seq"
        )
        change_log = Write(
            "append",
            "product_changes",
            detect_field_changes(existing_products, valid_updates),
        )
        receipts = Write("append", "update_receipts", valid_updates)
        return store.commit(
            prepare_write_with_ids(store, "upsert", "products", changed),
            change_log,
            receipts,
            quarantine_write,
        )[change_log.table]


def _validate_products(
    store: Store, updates: DataFrame
) -> tuple[DataFrame, DataFrame, Write]:
    """Return the existing products matched by valid updates, those updates, and a quarantine write for the rest."""
    validated = materialize(
        validate_product_updates(
            updates, store.read("categories"), store.read("competitors")
        )
    )
    valid_updates = validated.filter(col("reason").isNull())
    existing_products = materialize(
        read_matching(store, "products", BatchKeys(valid_updates, "sku"))
    )
    return (
        existing_products,
        valid_updates,
        quarantine_updates("product_updates", validated),
    )


def patch_attributes(
    store: Store, patch: Mapping[str, Any], condition: Column | str
) -> WriteResult:
    """Apply a merge patch to the products matching `condition`, which may also reference `category`."""
    matching_products = with_category(
        store.read("products"), store.read("categories")
    ).filter(condition)
    return store.commit(
        Write(
            "upsert", "products", patch_products(matching_products, patch, dates.now())
        )
    )["products"]


def insert_prices(store: Store, updates: DataFrame) -> WriteResult:
    """Append observations to the price history. On a key conflict in the history or archive, keep the first row.

    The returned rows are the updates that were appended.
    """
    valid_updates, quarantine_write = _validate_prices(store, updates)
    new_updates = materialize(
        deduplicate_new_updates(
            valid_updates, read_history_for_updates(store, valid_updates)
        )
    )
    results = store.commit(
        prepare_write_with_ids(store, "append", "price_history", new_updates),
        quarantine_write,
    )
    return replace(results["price_history"], rows=new_updates)


def upsert_prices(store: Store, updates: DataFrame) -> WriteResult:
    """Upsert observations into the price history. On a key conflict, update the price and stock status.

    Archived rows are updated in the archive. The returned rows have their existing `id`, or null for new keys.
    New keys are appended and unchanged rows are skipped, so only actual corrections are merged on read.
    """
    valid_updates, quarantine_write = _validate_prices(store, updates)
    merged = materialize(
        merge_price_updates(
            valid_updates, read_history_for_updates(store, valid_updates)
        )
    )
    writes = [
        prepare_write_with_ids(
            store, "append", "price_history", merged.filter("id IS NULL")
        ),
        Write(
            "upsert", "price_history", merged.filter("is_corrected AND NOT is_archived")
        ),
    ]
    if store.found_as(ARCHIVE_TABLE):
        writes.append(
            Write(
                "upsert", ARCHIVE_TABLE, merged.filter("is_corrected AND is_archived")
            )
        )
    return replace(
        store.commit(*writes, quarantine_write)["price_history"],
        rows=merged,
        count=merged.count(),
    )


def read_history_for_updates(store: Store, updates: DataFrame) -> DataFrame:
    """Read the observations that could share a key with an update, with an `is_archived` flag.

    Reads are pruned to the updated products' buckets, and a very late row adds only its own day to the scan.
    """
    date_ranges = MonthlyDateRanges.of(updates, "scraped_at")
    product_keys = BatchKeys(updates, "product_id")
    history = union_all(
        read_pruned(store, name, product_keys, date_ranges.opens).withColumn(
            "is_archived", lit(name == ARCHIVE_TABLE)
        )
        for name in ("price_history", ARCHIVE_TABLE)
    )
    return history.filter(date_ranges.cover("scraped_at", TIME))


def _validate_prices(store: Store, updates: DataFrame) -> tuple[DataFrame, Write]:
    """Return the valid updates and a quarantine write for the rest."""
    products = read_pruned(
        store, "products", BatchKeys(updates.selectExpr("product_id AS id"), "id")
    )
    validated = materialize(
        validate_price_updates(updates, products, store.read("competitors"))
    )
    return get_valid_updates(validated), quarantine_updates("price_updates", validated)


def backfill_alerts(
    store: Store, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> WriteResult:
    """Detect alerts over the full price history and append those not yet stored."""
    detected = detect_alerts(store.read("price_history"), thresholds)
    missing = detected.join(store.read("price_alerts"), list(ALERT_KEY), "left_anti")
    return store.commit(
        prepare_write_with_ids(store, "append", "price_alerts", missing)
    )["price_alerts"]
