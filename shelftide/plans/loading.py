"""Load product records into the core tables. Shared by feed, catalog and streaming ingestion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shelftide.functions import dates
from shelftide.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_alert_rows,
    classify_changes,
)
from shelftide.operators.cleaning import (
    get_valid_records,
    cleaning_counts,
    validate_records,
)
from shelftide.operators.dimensions import get_or_create
from shelftide.operators.prices import get_new_rows_with_previous
from shelftide.operators.products import UPSERT_RULES, merge_product_updates
from shelftide.plans.closing import read_history_for_batch
from shelftide.plans.ids import prepare_write_with_ids, resolve_ids
from shelftide.schemas import OBSERVATION_KEY
from shelftide.session import run_concurrently
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.catalogs import (
    CATALOG_RECEIPTS,
    parse_catalog_records,
    read_catalog_folder,
)
from shelftide.sources.quarantine import quarantine_records
from shelftide.sources.reading import read_matching
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Write


@dataclass(frozen=True)
class PreparedLoad:
    """Uncommitted writes for a batch of records, plus the new observations and the alerts they trigger."""

    writes: list[Write]
    recorded: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The observations written by a load, and its per-source counts."""

    recorded: DataFrame
    report: DataFrame


def lookup_base_url(base_urls: Mapping[str, str]) -> Column:
    """Look up the base URL for a row's `source`, defaulting to an empty string."""
    url_cases = (
        when(col("source") == source, url) for source, url in base_urls.items()
    )
    return coalesce(*url_cases, lit("")).alias("base_url")


def prepare_load(
    store: Store,
    valid_records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    competitor_rows: DataFrame | None = None,
) -> PreparedLoad:
    """Build the writes for valid records, with the same result as loading them sequentially.

    Missing competitors, categories and products are created. A record overwrites its product's
    name, category and source, and shallow-merges its attributes. Its price is recorded unless one
    exists for that product, competitor and timestamp, and only recorded prices trigger alerts, so
    reloading the same records adds nothing. A backfilled price does not revise earlier alerts.
    `competitor_rows` may be a superset of the valid records; its sources also become competitors.

    Existing products are looked up once. Product and price reads are pruned to the records' buckets.
    """
    arrival_columns = {
        "arrival": struct("origin_id", "source", "position"),
        "received_at": dates.now(),
    }
    records = valid_records.withColumns(arrival_columns)
    competitor_rows = (
        records
        if competitor_rows is None
        else competitor_rows.withColumns(arrival_columns)
    )
    competitor_rows = competitor_rows.selectExpr(
        "source AS name", "base_url", "received_at AS created_at", "arrival"
    )
    category_rows = records.selectExpr("category AS name", "arrival")
    competitors, categories, (existing_products, sku_ids) = run_concurrently(
        store.spark,
        lambda: materialize(
            resolve_ids(store, "competitors", competitor_rows, "arrival")
        ),
        lambda: materialize(resolve_ids(store, "categories", category_rows, "arrival")),
        lambda: _resolve_products(store, records.select("sku", "arrival")),
    )
    records = records.join(
        competitors.selectExpr("name AS source", "id AS competitor_id"), "source"
    )
    updates = records.join(
        categories.selectExpr("name AS category", "id AS category_id"), "category"
    )
    updates = updates.withColumnRenamed("competitor_id", "source_competitor_id")
    observations = records.join(
        sku_ids.selectExpr("sku", "id AS product_id"), "sku"
    ).select(
        *OBSERVATION_KEY,
        "price",
        "currency",
        "in_stock",
        "sku",
        "source",
        "origin_id",
        "arrival",
    )
    # Price processing is a chain of short Spark jobs, leaving capacity to merge attributes concurrently.
    products, new_observations = run_concurrently(
        store.spark,
        lambda: materialize(
            merge_product_updates(
                existing_products, updates, UPSERT_RULES["shallow"], "arrival"
            )
        ),
        lambda: _classify_new_prices(store, observations, thresholds),
    )
    writes = [
        Write("append", "competitors", competitors.filter("is_new")),
        Write("append", "categories", categories.filter("is_new")),
        Write(
            "upsert",
            "products",
            products.drop("id").join(sku_ids.select("sku", "id"), "sku"),
        ),
        prepare_write_with_ids(store, "append", "price_history", new_observations),
        prepare_write_with_ids(
            store, "append", "price_alerts", build_alert_rows(new_observations)
        ),
    ]
    return PreparedLoad(writes, new_observations)


def _resolve_products(
    store: Store, incoming_skus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing products matching the incoming skus, and each sku's existing or new `id`."""
    existing_products = materialize(
        read_matching(store, "products", BatchKeys(incoming_skus, "sku"))
    )
    sku_ids = materialize(
        get_or_create(
            existing_products,
            incoming_skus,
            "sku",
            "arrival",
            store.highest_id("products"),
        )
    )
    return existing_products.join(sku_ids, "id", "left_semi"), sku_ids


def _classify_new_prices(
    store: Store, observations: DataFrame, thresholds: Thresholds
) -> DataFrame:
    new_observations = get_new_rows_with_previous(
        observations, read_history_for_batch(store, observations), "arrival"
    )
    return materialize(classify_changes(new_observations, thresholds))


def load_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count the prices and alerts in recorded observations."""
    alert_count = count("price_alert") + count("stock_alert")
    return [
        count("price").alias("prices_recorded"),
        alert_count.alias("alerts_generated"),
    ]


def load_records(
    store: Store,
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    all_sources: bool = False,
    receipts: Sequence[Write] = (),
) -> LoadResult:
    """Clean and load records from any adapter in a single commit, together with any `receipts` for them.

    Invalid records are quarantined and counted in `errors` without blocking the rest. Per-source
    counts are also written to the `last_load_report` table. With `all_sources`, a competitor is
    created even for a source with no valid records.
    """
    validated = materialize(validate_records(records))
    load = prepare_load(
        store,
        get_valid_records(validated),
        thresholds,
        validated.filter("is_record") if all_sources else None,
    )
    counts = cleaning_counts(validated).selectExpr(
        "source",
        "records_read",
        "records_skipped AS errors",
        "records_kept AS products_loaded",
    )
    report = counts.join(
        load.recorded.groupBy("source").agg(*load_count_aggregates()), "source", "left"
    ).fillna(0)
    store.commit(
        *load.writes,
        quarantine_records(validated),
        Write("replace", "last_load_report", report),
        *receipts,
    )
    return LoadResult(load.recorded, store.read("last_load_report"))


def load_catalog_folder(
    store: Store,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    base_urls: Mapping[str, str] | None = None,
) -> LoadResult:
    """Load the unprocessed catalog files in a folder. Nothing is fetched, so no runs are logged.

    Catalogs contain no base URLs; new competitors get theirs from `base_urls`.
    """
    files = read_catalog_folder(store, folder)
    records = parse_catalog_records(files)
    if base_urls is not None:
        records = records.withColumn("base_url", lookup_base_url(base_urls))
    receipts = [Write("append", CATALOG_RECEIPTS, files)]
    return load_records(store, records, thresholds, all_sources=True, receipts=receipts)


def stage_records(store: Store, records: DataFrame) -> DataFrame:
    """Clean and stage records without loading them, and return the `staged_records` table.

    Rejected records are quarantined, and `staging_report` counts kept and skipped records per source.
    """
    validated = materialize(validate_records(records))
    store.commit(
        Write("replace", "staged_records", get_valid_records(validated)),
        Write("replace", "staging_report", cleaning_counts(validated)),
        quarantine_records(validated),
    )
    return store.read("staged_records")
