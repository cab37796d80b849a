"""Queries that match listings across sources and model categories, prices and stock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftide.matching import articles, codes, names
from shelftide.models import forecasts, listings, segments
from shelftide.queries.inputs import read_table, read_tables

# Models are trained on data before these cutoffs and score the remaining data.
LISTINGS_CUTOFF = datetime(2024, 1, 1)
OBSERVATIONS_CUTOFF = datetime(2024, 3, 1)


def similar_product_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of listings with near-duplicate names."""
    return names.find_similar_products(
        read_table(spark, data_dir, "products"), threshold
    )


def product_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings connected by shared barcodes or manufacturer part numbers."""
    return codes.group_products_by_code(read_table(spark, data_dir, "products"))


def article_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to an article using a combination of names, attributes and prices."""
    return articles.match_articles(
        *read_tables(spark, data_dir, "products", "price_history")
    )


def category_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = LISTINGS_CUTOFF
) -> DataFrame:
    """Predict a category for each new or uncategorized product."""
    return listings.predict_categories(
        *read_tables(spark, data_dir, "products", "categories"), cutoff
    )


def fair_price_estimate(
    spark: SparkSession, data_dir: str, cutoff: datetime = LISTINGS_CUTOFF
) -> DataFrame:
    """Estimate the typical price of each new or unpriced product."""
    return listings.estimate_fair_prices(
        *read_tables(spark, data_dir, "products", "price_history"), cutoff
    )


def next_price_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = OBSERVATIONS_CUTOFF
) -> DataFrame:
    """Return the predicted and actual price for each observation since the cutoff."""
    return forecasts.forecast_prices(
        read_table(spark, data_dir, "price_history"), cutoff
    )


def stock_out_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = OBSERVATIONS_CUTOFF
) -> DataFrame:
    """Return the predicted stock-out probability and actual outcome for each observation since the cutoff."""
    return forecasts.stock_out_risk(
        read_table(spark, data_dir, "price_history"), cutoff
    )


def price_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series into five segments by price change frequency, price change magnitude and stock-out rate."""
    return segments.cluster_series_by_behavior(
        read_table(spark, data_dir, "price_history")
    )
