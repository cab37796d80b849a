"""Queries for dashboard panels, filters and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelftide.analytics import aggregates, dashboard, lookups
from shelftide.analytics.lookups import Selection
from shelftide.analytics.statements import run_statement
from shelftide.operators.rows import union_all
from shelftide.plans.publishing import refresh_dashboard, refresh_filtered_panels
from shelftide.queries.inputs import AS_OF, create_empty_store, read_table, read_tables
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.reading import read_pruned
from shelftide.sources.store import open_tables

SAVED_SELECTION = Selection(
    categories=("Audio Gear", "Kitchen Tools", "Café Supplies"),
    competitors=("Norvexa", "Brimlow Mart", "Ølvanta"),
)
SAVED_SEARCH = "steel (headphones|kettle)|^sév|[0-9]-pack"
EXPLORER_SEARCH = "steel|bamboo|^sév"
SAVED_PRODUCT = "Velmora Quiet Steel Headphones QX-700"

# Shared schema for the overview of the filtered panels, and each panel's column mapping to it.
OVERVIEW_SCHEMA = dict(
    label="string",
    position="bigint",
    product_id="bigint",
    price="double",
    item_count="bigint",
)
OVERVIEW_SOURCES = {
    "product_price_series": (
        "competitor_name",
        "point_no",
        "product_id",
        "price",
        "NULL",
    ),
    "price_histogram": ("NULL", "bin", "NULL", "bin_start", "observation_count"),
    "category_distribution": ("category", "position", "NULL", "NULL", "product_count"),
    "competitor_comparison": (
        "competitor_name",
        "position",
        "product_id",
        "price",
        "NULL",
    ),
    "product_explorer": ("name", "NULL", "id", "NULL", "NULL"),
}

OFFERS_BY_CATEGORY = """
SELECT offers.category_name,
       competitors.name AS competitor_name,
       count(*) AS offer_count,
       min(offers.current_best_price) AS lowest_price,
       max(offers.current_best_price) AS highest_price
FROM product_summary AS offers
JOIN competitors ON competitors.id = offers.competitor_id
WHERE offers.in_stock
  AND offers.current_best_price >= :min_price
  AND offers.category_name IN (:category, :other_category)
GROUP BY offers.category_name, competitors.name
"""
OFFER_FILTERS = {
    "min_price": Decimal("20.00"),
    "category": "Audio Gear",
    "other_category": "Children'S Footwear",
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the dashboard panels and return the filtered and unfiltered headline KPIs."""
    selections = {"all": Selection(), "chosen": selection}
    return refresh_dashboard(
        open_tables(spark, data_dir), create_empty_store(spark), selections, as_of
    )


def dashboard_filtered_panels(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    product_name: str = SAVED_PRODUCT,
    pattern: str = EXPLORER_SEARCH,
) -> DataFrame:
    """Publish a selection's trend, histogram, category, comparison and explorer panels, and return their union."""
    panels = refresh_filtered_panels(
        open_tables(spark, data_dir),
        create_empty_store(spark),
        selection,
        product_name,
        pattern,
    )
    return union_all(
        panels[panel].select(
            lit(panel).alias("panel"),
            *(
                F.expr(expr).cast(dtype).alias(column)
                for expr, (column, dtype) in zip(exprs, OVERVIEW_SCHEMA.items())
            ),
        )
        for panel, exprs in OVERVIEW_SOURCES.items()
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the category, competitor and product filters."""
    tables = read_tables(
        spark, data_dir, "products", "categories", "price_history", "competitors"
    )
    return dashboard.filter_options(*tables)


def filtered_prices(
    spark: SparkSession, data_dir: str, selection: Selection = SAVED_SELECTION
) -> DataFrame:
    """Return the observations for the selected categories and competitors, enriched with their names."""
    tables = read_tables(
        spark, data_dir, "price_history", "products", "categories", "competitors"
    )
    return lookups.filtered_prices(*tables, selection)


def product_search(
    spark: SparkSession, data_dir: str, pattern: str = SAVED_SEARCH
) -> DataFrame:
    """Return the products whose name matches a case-insensitive regular expression."""
    return lookups.search_products(
        *read_tables(spark, data_dir, "products", "categories"), pattern
    )


def product_explorer(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SAVED_SELECTION,
    pattern: str = EXPLORER_SEARCH,
) -> DataFrame:
    """Return all columns for the products in the selected categories whose name matches `pattern`."""
    return lookups.explore_products(
        *read_tables(spark, data_dir, "products", "categories"), pattern, selection
    )


def product_price_series(
    spark: SparkSession, data_dir: str, product_name: str = SAVED_PRODUCT
) -> DataFrame:
    """Return one product's full price history per competitor, numbered chronologically."""
    tables = open_tables(spark, data_dir)
    products = tables.read("products")
    prices = read_pruned(
        tables,
        "price_history",
        BatchKeys(lookups.find_product_by_name(products, product_name), "product_id"),
    )
    return lookups.product_price_series(
        products, prices, tables.read("competitors"), product_name
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's product count and share of the catalog, largest first."""
    return dashboard.category_distribution(
        *read_tables(spark, data_dir, "products", "categories")
    )


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Count all observations in equal-width price bins."""
    return dashboard.price_histogram(read_table(spark, data_dir, "price_history"), bins)


def competitor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's last known price and stock status per competitor, cheapest first."""
    tables = read_tables(spark, data_dir, "price_history", "products", "competitors")
    return dashboard.competitor_comparison(*tables)


def alerts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored alerts, numbered from newest to oldest."""
    return dashboard.alerts_feed(read_table(spark, data_dir, "price_alerts"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged scrape runs, numbered from newest to oldest."""
    return dashboard.run_history(read_table(spark, data_dir, "scrape_runs"))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price metrics by category, by competitor, by both and overall."""
    tables = read_tables(
        spark, data_dir, "price_history", "products", "categories", "competitors"
    )
    return aggregates.kpi_cube(*tables)


def parameterized_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = OFFERS_BY_CATEGORY,
    params: Mapping[str, Any] | Sequence[Any] = OFFER_FILTERS,
) -> DataFrame:
    """Run a read-only SQL statement with bound parameters against the tables and views."""
    return run_statement(open_tables(spark, data_dir), statement, params)
