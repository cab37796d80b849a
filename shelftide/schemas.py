"""Explicit schemas for all tables. No schema is ever inferred.

Timestamps are timezone-naive UTC, JSON is stored as strings, and string comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

MONEY = "decimal(10,2)"
PERCENT = "decimal(18,2)"
TIME = "timestamp_ntz"

# A series is the price history of one product at one competitor.
SERIES_KEY = ("product_id", "competitor_id")
OBSERVATION_KEY = (*SERIES_KEY, "scraped_at")
ALERT_KEY = (*SERIES_KEY, "created_at", "alert_type")

DEFAULT_CURRENCY = "USD"
DEFAULT_CATEGORY = "Uncategorized"

# The values allowed in price_alerts.alert_type and scrape_runs.status.
ALERT_TYPES = ("price_drop", "price_increase", "back_in_stock", "out_of_stock")
RUN_STATUSES = ("running", "completed", "failed")

# Product attributes that are also stored as columns, mapped to their JSON paths.
SHREDDED_ATTRIBUTES = {"brand": "$.brand"}


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, primary key, and legacy name in older installations.

    A store partitions the table by the month of `dated_by` and buckets it by the hash of `bucketed_by`.
    Upserts must not change either column. Data files get Bloom filters on the `looked_up_by` columns, and
    every write extracts the `shredded` attributes into columns.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    former_name: str | None = None
    dated_by: str | None = None
    bucketed_by: str | None = None
    looked_up_by: tuple[str, ...] = ()
    shredded: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a parent table's ID, with its ON DELETE action."""

    table: str
    column: str
    parent: str
    on_delete: Literal["cascade", "set_null"]


_OBSERVATION_COLUMNS = dict(
    product_id="bigint",
    competitor_id="bigint",
    price=MONEY,
    currency="string",
    in_stock="boolean",
    scraped_at=TIME,
)
_PRODUCT_COLUMNS = dict(
    sku="string",
    name="string",
    category_id="bigint",
    attributes="string",
    source_competitor_id="bigint",
)

CORE_TABLES = {
    "competitors": TableSchema(
        dict(id="bigint", name="string", base_url="string", created_at=TIME)
    ),
    "categories": TableSchema(dict(id="bigint", name="string")),
    "products": TableSchema(
        dict(id="bigint", **_PRODUCT_COLUMNS, first_seen_at=TIME, updated_at=TIME),
        bucketed_by="sku",
        looked_up_by=("id", "sku"),
        shredded=SHREDDED_ATTRIBUTES,
    ),
    "price_history": TableSchema(
        dict(id="bigint", **_OBSERVATION_COLUMNS),
        dated_by="scraped_at",
        bucketed_by="product_id",
    ),
    "price_alerts": TableSchema(
        dict(
            id="bigint",
            product_id="bigint",
            alert_type="string",
            old_price=MONEY,
            new_price=MONEY,
            pct_change=PERCENT,
            created_at=TIME,
        ),
        former_name="alerts",
        dated_by="created_at",
        bucketed_by="product_id",
    ),
    "scrape_runs": TableSchema(
        dict(
            id="bigint",
            competitor_id="bigint",
            started_at=TIME,
            completed_at=TIME,
            products_scraped="bigint",
            status="string",
            error_message="string",
        ),
        former_name="scraper_runs",
    ),
}

# Staging tables. Each key is a sequence number in arrival order; rows with the same key are duplicates.
INCOMING_TABLES = {
    "feed_payloads": TableSchema(
        dict(
            payload_id="bigint",
            batch_id="bigint",
            source="string",
            feed_format="string",
            host="string",
            page_no="int",
            fetched_at=TIME,
            body="string",
        ),
        key=("payload_id",),
    ),
    "catalog_files": TableSchema(
        dict(file_id="bigint", file_name="string", loaded_at=TIME, body="string"),
        key=("file_id",),
    ),
    "scraped_records": TableSchema(
        dict(
            ingest_seq="bigint",
            source="string",
            base_url="string",
            scraped_at=TIME,
            source_id="string",
            name="string",
            price="double",
            currency="string",
            category="string",
            in_stock="boolean",
            description="string",
            image_url="string",
            attributes="string",
        ),
        key=("ingest_seq",),
    ),
    "product_updates": TableSchema(
        dict(ingest_seq="bigint", **_PRODUCT_COLUMNS, received_at=TIME),
        key=("ingest_seq",),
    ),
    "price_updates": TableSchema(
        dict(ingest_seq="bigint", **_OBSERVATION_COLUMNS, received_at=TIME),
        key=("ingest_seq",),
    ),
    "admin_requests": TableSchema(
        dict(
            request_id="bigint",
            request_type="string",
            name="string",
            base_url="string",
            product_id="bigint",
            competitor_id="bigint",
            category_id="bigint",
            requested_at=TIME,
        ),
        key=("request_id",),
    ),
}

# State and derived tables that batch and streaming jobs maintain alongside the core tables.
WORKING_TABLES = {
    "quarantine": TableSchema(
        dict(
            origin="string",
            origin_id="bigint",
            source="string",
            position="int",
            reason="string",
            content="string",
        ),
        key=("origin", "origin_id", "source", "position", "reason"),
    ),
    "feed_runs": TableSchema(dict(id="bigint", batch_id="bigint", source="string")),
    "payload_receipts": TableSchema(
        dict(
            payload_id="bigint",
            batch_id="bigint",
            source="string",
            run_id="bigint",
            unreadable="boolean",
            failed_by="bigint",
            products_loaded="bigint",
            prices_recorded="bigint",
            alerts_generated="bigint",
        ),
        key=("payload_id",),
    ),
    "landed_files": TableSchema(
        dict(file_id="bigint", path="string", modified_at=TIME), key=("file_id",)
    ),
    "catalog_receipts": TableSchema(
        dict(modified_at=TIME, path="string"), key=("modified_at", "path")
    ),
    "load_summaries": TableSchema(
        dict(
            load_no="int",
            is_total="boolean",
            source="string",
            base_url="string",
            sources_processed="bigint",
            products_loaded="bigint",
            prices_recorded="bigint",
            alerts_generated="bigint",
            errors="bigint",
            mode="string",
            elapsed_seconds="double",
        ),
        key=("load_no", "source"),
    ),
    "price_archive": CORE_TABLES["price_history"],
    "update_receipts": TableSchema(dict(ingest_seq="bigint"), key=("ingest_seq",)),
    "product_changes": TableSchema(
        dict(
            ingest_seq="bigint",
            field="string",
            sku="string",
            changed_at=TIME,
            is_insert="boolean",
            old_value="string",
            new_value="string",
        ),
        key=("ingest_seq", "field"),
        dated_by="changed_at",
    ),
    "unique_prices": TableSchema(
        dict(ingest_seq="bigint", **_OBSERVATION_COLUMNS),
        key=OBSERVATION_KEY,
        dated_by="scraped_at",
    ),
    "closing_prices": TableSchema(
        dict(
            product_id="bigint",
            competitor_id="bigint",
            scraped_at=TIME,
            price=MONEY,
            in_stock="boolean",
        ),
        key=SERIES_KEY,
        bucketed_by="product_id",
    ),
    "monthly_prices": TableSchema(
        dict(
            product_id="bigint",
            competitor_id="bigint",
            month_start="date",
            observation_count="bigint",
            price_sum="decimal(20,2)",
            lowest_price=MONEY,
            highest_price=MONEY,
            closing_price=MONEY,
        ),
        key=(*SERIES_KEY, "month_start"),
        dated_by="month_start",
    ),
    "price_levels": TableSchema(
        dict(
            product_id="bigint",
            competitor_id="bigint",
            month_start="date",
            price=MONEY,
            in_stock="boolean",
            observation_count="bigint",
            scraped_at=TIME,
            id="bigint",
        ),
        key=(*SERIES_KEY, "month_start", "price", "in_stock"),
        dated_by="month_start",
    ),
    "alert_outbox": TableSchema(
        dict(
            alert_id="bigint",
            product_id="bigint",
            alert_type="string",
            created_at=TIME,
            alert_count="bigint",
            last_alert_at=TIME,
            last_price=MONEY,
        ),
        key=("alert_id",),
    ),
    "current_prices": TableSchema(
        _OBSERVATION_COLUMNS, key=SERIES_KEY, bucketed_by="product_id"
    ),
    "stock_out_streaks": TableSchema(
        dict(
            product_id="bigint",
            competitor_id="bigint",
            status_started_at=TIME,
            status_ended_at=TIME,
            consecutive_events="bigint",
            restocked_at=TIME,
        ),
        key=(*SERIES_KEY, "status_started_at"),
    ),
    "daily_price_keys": TableSchema(
        dict(product_id="bigint", competitor_id="bigint", scraped_at=TIME),
        key=OBSERVATION_KEY,
        dated_by="scraped_at",
    ),
    "daily_prices": TableSchema(
        dict(
            product_id="bigint",
            scrape_date="date",
            observation_count="bigint",
            price_sum="decimal(30,2)",
            avg_price="double",
            lowest_price=MONEY,
            highest_price=MONEY,
        ),
        key=("product_id", "scrape_date"),
        dated_by="scrape_date",
    ),
    "alert_counts": TableSchema(
        dict(
            alert_date="date",
            category_name="string",
            alert_type="string",
            alert_count="bigint",
            lowest_pct=PERCENT,
            highest_pct=PERCENT,
        ),
        key=("alert_date", "category_name", "alert_type"),
    ),
}

INPUT_TABLES = {**CORE_TABLES, **INCOMING_TABLES}

# Alerts generated by Shelftide also have a competitor_id; it is null for imported alerts.
_ALERTS_SCHEMA = CORE_TABLES["price_alerts"]
STORE_TABLES = {
    **CORE_TABLES,
    "price_alerts": replace(
        _ALERTS_SCHEMA, columns={**_ALERTS_SCHEMA.columns, "competitor_id": "bigint"}
    ),
    **WORKING_TABLES,
}

# Maps a table to its archive table. The keys and IDs of archived rows remain reserved.
ARCHIVES = {"price_history": "price_archive"}

NATURAL_KEYS = {
    "competitors": ("name",),
    "categories": ("name",),
    "products": ("sku",),
    "price_history": OBSERVATION_KEY,
    "price_alerts": ALERT_KEY,
}

FOREIGN_KEYS = (
    ForeignKey("products", "category_id", "categories", "set_null"),
    ForeignKey("products", "source_competitor_id", "competitors", "set_null"),
    ForeignKey("price_history", "product_id", "products", "cascade"),
    ForeignKey("price_history", "competitor_id", "competitors", "cascade"),
    ForeignKey("price_alerts", "product_id", "products", "cascade"),
    ForeignKey("price_alerts", "competitor_id", "competitors", "set_null"),
    ForeignKey("scrape_runs", "competitor_id", "competitors", "set_null"),
)


def get_table_aliases(table: str) -> list[str]:
    """Return the table's current name, followed by its legacy name if it has one."""
    former_name = CORE_TABLES[table].former_name if table in CORE_TABLES else None
    return [table, former_name] if former_name else [table]


def with_archive_tables(tables: Iterable[str]) -> list[str]:
    """Return the table names, each followed by its archive table if it has one."""
    return [name for table in tables for name in (table, ARCHIVES.get(table)) if name]
