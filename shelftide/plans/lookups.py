"""Selective product and brand lookups that use the store's layout for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from shelftide.analytics import attributes
from shelftide.functions.money import mean_price
from shelftide.operators.bloom import bloom_prefilter
from shelftide.operators.rows import union_all
from shelftide.operators.series import TIME_ORDER, filter_dated, get_latest_observations
from shelftide.schemas import SERIES_KEY, SHREDDED_ATTRIBUTES
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.reading import read_matching, read_pruned, read_shredded
from shelftide.sources.scratch import materialize
from shelftide.sources.tables import TableProvider


def look_up_products(tables: TableProvider, requests: DataFrame) -> DataFrame:
    """Return the latest price per competitor and an alert summary for each requested product.

    `requests` must have a single column, `sku` or `id`. Nulls and duplicates are dropped. A product with no
    timestamped prices yields one row, as does a request that matches no product.
    """
    (key_column,) = requests.columns
    lookup_keys = materialize(requests.dropna().distinct())
    request_column = col(key_column).cast("string").alias("request")
    products = read_matching(tables, "products", BatchKeys(lookup_keys, key_column))
    products = materialize(
        products.select(request_column, col("id").alias("product_id"), "name")
    )
    prices, alerts = _prefilter_by_products(
        tables, products, "price_history", "price_alerts"
    )
    latest_observation = F.max(struct(*TIME_ORDER, "price", "in_stock")).alias("last")
    prices = (
        filter_dated(prices)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("observations"), latest_observation)
    )
    latest_alert_id = F.max(struct("created_at", "id"))["id"].alias("last_alert_id")
    alerts = alerts.groupBy("product_id").agg(
        count("*").alias("alerts"), latest_alert_id
    )
    results = products.join(alerts, "product_id", "left").join(
        prices, "product_id", "left"
    )
    results = results.selectExpr(
        "request",
        *SERIES_KEY,
        "name",
        "coalesce(observations, 0) AS observation_count",
        *(
            f"last.{name} AS last_{name}"
            for name in ("price", "in_stock", "scraped_at")
        ),
        "coalesce(alerts, 0) AS alert_count",
        "last_alert_id",
    )
    return lookup_keys.select(request_column).join(results, "request", "left")


def find_by_attribute(
    tables: TableProvider, lookups: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find products as `products_by_attribute` does, but filter shredded paths by column to avoid parsing JSON."""
    columns_by_path = {path: name for name, path in SHREDDED_ATTRIBUTES.items()}
    matches = [
        read_shredded(tables, "products")
        .select(
            lit(path).alias("attr_path"),
            "id",
            "sku",
            "name",
            col(columns_by_path[path]).alias("attr_value"),
        )
        .filter(col("attr_value") == value)
        for path, value in lookups
        if path in columns_by_path
    ]
    if unshredded_lookups := [
        (path, value) for path, value in lookups if path not in columns_by_path
    ]:
        matches.append(
            attributes.products_by_attribute(
                tables.read("products"), unshredded_lookups
            )
        )
    return union_all(matches)


def brand_products(tables: TableProvider, brands: Sequence[str]) -> DataFrame:
    """Return `product_id`, `brand` and `category_id` for products of the given brands (exact match)."""
    products = read_shredded(tables, "products").filter(col("brand").isin(*brands))
    return products.selectExpr("id AS product_id", "brand", "category_id")


def brand_coverage(tables: TableProvider, brands: Sequence[str]) -> DataFrame:
    """Count the products each competitor carries, offers and prices lowest, per brand and category.

    A product is carried if it has any timestamped observation, and offered if the latest is in stock at a price above 0.
    """
    products = materialize(brand_products(tables, brands))
    (prices,) = _prefilter_by_products(tables, products, "price_history")
    offer_price = when(col("in_stock") & (col("price") > 0), col("price"))
    latest_prices = get_latest_observations(prices, "price", "in_stock").join(
        products, "product_id"
    )
    # Each product now has one row per competitor, regardless of how often it was polled.
    latest_prices = latest_prices.withColumn(
        "is_cheapest",
        offer_price == F.min(offer_price).over(Window.partitionBy("product_id")),
    )
    brand_category = struct("brand", "category_id").alias("section")
    coverage = latest_prices.groupBy(brand_category, "competitor_id").agg(
        count("*").alias("carried_products"),
        count(offer_price).alias("offer_count"),
        count_if("is_cheapest").alias("cheapest_count"),
        mean_price(F.sum(offer_price), count(offer_price)).alias("avg_offer_price"),
    )
    product_counts = products.groupBy(brand_category).agg(
        count("*").alias("brand_products")
    )
    metric_columns = coverage.columns[2:]
    return coverage.join(product_counts, "section").select(
        "section.*", "competitor_id", "brand_products", *metric_columns
    )


def _prefilter_by_products(
    tables: TableProvider, products: DataFrame, *names: str
) -> list[DataFrame]:
    """Read the named tables, pruned and Bloom-filtered to the given products.

    False positives may remain. Aggregating before the exact join reduces skew from hot products.
    """
    keys = BatchKeys(products, "product_id")
    return [
        bloom_prefilter(read_pruned(tables, name, keys), keys.rows) for name in names
    ]
