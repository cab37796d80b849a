"""Views, filters and searches that join dimension tables to resolve ids to names.

No join hints are used. Spark broadcasts a table only if it is small enough, and otherwise splits the
skewed partitions of frequently scraped products.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftide.operators.ordered import with_row_number
from shelftide.operators.series import (
    filter_dated,
    get_latest_values,
    latest_value_aggregates,
)
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize

# Sentinel option that disables a filter.
ALL = "All"


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each product's `category` name, or null if it has none."""
    category_names = categories.selectExpr("id AS category_id", "name AS category")
    return products.join(category_names, "category_id", "left")


def with_competitor(
    df: DataFrame, competitors: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `competitor_name` to each row. An inner join drops rows with no matching competitor."""
    competitor_names = competitors.selectExpr(
        "id AS competitor_id", "name AS competitor_name"
    )
    return df.join(competitor_names, "competitor_id", how)


def with_product(df: DataFrame, products: DataFrame, *exprs: str) -> DataFrame:
    """Join product columns, given as SQL expressions. Rows with no matching product are dropped."""
    return df.join(products.selectExpr("id AS product_id", *exprs), "product_id")


@dataclass(frozen=True)
class Selection:
    """Category and competitor name filters. A list containing `ALL` matches everything, an empty list nothing."""

    categories: Sequence[str] = (ALL,)
    competitors: Sequence[str] = (ALL,)

    def products(self, products: DataFrame, categories: DataFrame) -> DataFrame:
        """Filter products to the selected categories."""
        return _filter_by_parent_names(
            products, "category_id", categories, self.categories
        )

    def prices(self, prices: DataFrame, competitors: DataFrame) -> DataFrame:
        """Filter observations to the selected competitors."""
        return _filter_by_parent_names(
            prices, "competitor_id", competitors, self.competitors
        )


def _matches_selection(col_name: str, names: Sequence[str]) -> Column:
    return lit(True) if ALL in names else col(col_name).isin(*names)


def _filter_by_parent_names(
    df: DataFrame, foreign_key: str, parents: DataFrame, names: Sequence[str]
) -> DataFrame:
    if ALL in names:
        return df
    selected_keys = parents.filter(_matches_selection("name", names)).select(
        col("id").alias(foreign_key)
    )
    return df.join(selected_keys, foreign_key, "left_semi")


def filtered_prices(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    competitors: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Return observations matching `selection`, with product, category and competitor names."""
    selected_products = with_category(products, categories).filter(
        _matches_selection("category", selection.categories)
    )
    observations = with_competitor(prices, competitors).filter(
        _matches_selection("competitor_name", selection.competitors)
    )
    return with_product(
        observations, selected_products, "sku", "name AS product_name", "category"
    ).select(
        "id",
        "product_id",
        "sku",
        "product_name",
        "category",
        "competitor_name",
        "price",
        "currency",
        "in_stock",
        "scraped_at",
    )


def search_products(
    products: DataFrame, categories: DataFrame, pattern: str
) -> DataFrame:
    """Return products whose name contains a case-insensitive match for a Java regular expression."""
    return explore_products(products, categories, pattern).select(
        "id", "sku", "name", "category"
    )


def explore_products(
    products: DataFrame,
    categories: DataFrame,
    pattern: str,
    selection: Selection = Selection(),
) -> DataFrame:
    """Search the selected products by name as in `search_products`, returning all columns plus `category`."""
    matches = selection.products(products, categories).filter(
        col("name").rlike(f"(?iU){pattern}")
    )
    return with_category(matches, categories).select(*products.columns, "category")


def find_product_by_name(products: DataFrame, name: str) -> DataFrame:
    """Return one row with the lowest `product_id` for the given name, which is null if nothing matches."""
    return products.filter(col("name") == name).agg(F.min("id").alias("product_id"))


def product_price_series(
    products: DataFrame, prices: DataFrame, competitors: DataFrame, name: str
) -> DataFrame:
    """Return the named product's trend chart points per competitor. Duplicate names resolve to the lowest id."""
    product_id = find_product_by_name(products, name).scalar()
    points = with_competitor(
        prices.filter(col("product_id") == product_id), competitors, "inner"
    )
    points = materialize(
        points.select("competitor_name", "product_id", "scraped_at", "price", "id")
    )
    nulls_last_order = [col("scraped_at").isNull(), "scraped_at", "id"]
    numbered = with_row_number(
        points, "point_no", nulls_last_order, keys=["competitor_name"]
    )
    return numbered.select(
        "competitor_name", "point_no", "product_id", "scraped_at", "price"
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest observation per product and competitor, ignoring rows with a null timestamp."""
    # Aggregating a string column requires a sort. Group by currency first so only a few rows per series are sorted.
    per_currency = (
        filter_dated(prices)
        .groupBy(*SERIES_KEY, "currency")
        .agg(*latest_value_aggregates("price", "in_stock", "scraped_at"))
    )
    return get_latest_values(
        per_currency, "price", "currency", "in_stock", "scraped_at"
    )


def product_summary(
    products: DataFrame, categories: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return every product with its latest price per competitor, or one row with null offer columns if it has none.

    Despite its name, `current_best_price` is that competitor's price, not the minimum across competitors.
    """
    catalog = with_category(products, categories).withColumnRenamed("id", "product_id")
    offers = get_latest_values(prices, "price", "in_stock", "scraped_at")
    return catalog.join(offers, "product_id", "left").selectExpr(
        "product_id",
        "competitor_id",
        "sku",
        "name AS product_name",
        "category AS category_name",
        "price AS current_best_price",
        "in_stock",
        "scraped_at AS last_updated",
    )
