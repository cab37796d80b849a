"""Competitor comparisons and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelftide.analytics import market, monitoring, spells
from shelftide.operators.prices import (
    deduplicate_new_updates,
    validate_price_updates,
    get_valid_updates,
)
from shelftide.plans.publishing import publish_article_prices
from shelftide.queries.inputs import create_empty_store, read_table, read_tables
from shelftide.sources.scratch import materialize
from shelftide.sources.store import open_tables

STALE_BEFORE = datetime(2024, 3, 25)


def current_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cheapest current in-stock offer and its price gap to the next best offer."""
    return market.current_best_offer(read_table(spark, data_dir, "price_history"))


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each competitor's daily price index relative to the market."""
    return market.competitor_price_index(read_table(spark, data_dir, "price_history"))


def article_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each competitor's current price per article, matching SKUs across sources."""
    return publish_article_prices(
        open_tables(spark, data_dir), create_empty_store(spark)
    )


def competitor_assortment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare competitor pairs by shared products, products only the rival carries, and relative prices."""
    return market.assortment_overlap(read_table(spark, data_dir, "price_history"))


def category_price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like-for-like, week-over-week price change per category."""
    return market.category_inflation(
        *read_tables(spark, data_dir, "price_history", "products")
    )


def undercut_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events where a competitor cuts a product's price below that of all other competitors."""
    return market.undercut_events(read_table(spark, data_dir, "price_history"))


def price_leader_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score competitors on leading price cuts that others follow."""
    return market.price_leader_scores(
        *read_tables(spark, data_dir, "price_history", "competitors")
    )


def availability_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time out of stock per competitor and category."""
    return spells.availability_share(
        *read_tables(spark, data_dir, "price_history", "products")
    )


def source_health(
    spark: SparkSession, data_dir: str, stale_before: datetime = STALE_BEFORE
) -> DataFrame:
    """Report scrape reliability and the number of stale prices per competitor."""
    tables = read_tables(spark, data_dir, "competitors", "scrape_runs", "price_history")
    return monitoring.source_health(*tables, stale_before)


def late_price_alert_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that are incorrect or missing once the incoming observations are backfilled."""
    history = read_table(spark, data_dir, "price_history")
    validated = validate_price_updates(
        *read_tables(spark, data_dir, "price_updates", "products", "competitors")
    )
    return monitoring.alert_revisions(
        history,
        deduplicate_new_updates(get_valid_updates(materialize(validated)), history),
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Return prices far enough from their product's median to be likely scraping errors."""
    return monitoring.price_outliers(
        read_table(spark, data_dir, "price_history"), factor
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price alerts that alternative thresholds would have triggered."""
    return monitoring.alert_threshold_backtest(
        read_table(spark, data_dir, "price_history")
    )
