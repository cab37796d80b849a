"""Reports on the price history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftide.analytics import aggregates, history, listings, lookups, recovery, spells
from shelftide.operators.alerts import classify_history
from shelftide.plans.publishing import publish_reports
from shelftide.queries.inputs import AS_OF, create_empty_store, read_table, read_tables
from shelftide.schemas import OBSERVATION_KEY
from shelftide.sources.store import open_tables


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the previous price in its series and the price difference."""
    return history.price_changes(read_table(spark, data_dir, "price_history"))


def classified_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped observation with its price delta, percent change and the alerts it would trigger."""
    return classify_history(read_table(spark, data_dir, "price_history")).select(
        *OBSERVATION_KEY,
        "old_price",
        "price",
        "delta",
        "pct_change",
        "price_alert",
        "stock_alert",
    )


def next_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the next price in its series."""
    return history.next_price(read_table(spark, data_dir, "price_history"))


def competitor_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the competitors for each product by latest price, cheapest first."""
    return history.competitor_price_rank(read_table(spark, data_dir, "price_history"))


def top_price_drops(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest price drops between consecutive observations."""
    return history.top_price_drops(price_changes(spark, data_dir), top)


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation its exact price quartile within its product's category."""
    return history.price_quartiles(
        *read_tables(spark, data_dir, "price_history", "products")
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartile boundaries per category."""
    return aggregates.approx_price_quartiles(
        *read_tables(spark, data_dir, "price_history", "products")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct product counts per competitor, per month and overall."""
    return aggregates.approx_distinct_products(
        read_table(spark, data_dir, "price_history")
    )


def rolling_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over the last 7 and 30 observations of each series."""
    return history.rolling_price_averages(read_table(spark, data_dir, "price_history"))


def out_of_stock_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, start and end of each streak of consecutive out-of-stock observations."""
    return spells.out_of_stock_streaks(read_table(spark, data_dir, "price_history"))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant price, currency and stock status in each series."""
    return spells.price_periods(read_table(spark, data_dir, "price_history"))


def price_drop_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price drop with its recovery time and the minimum price before recovery."""
    return recovery.price_drop_recovery(read_table(spark, data_dir, "price_history"))


def daily_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per product and day, across competitors."""
    return aggregates.daily_avg_price(read_table(spark, data_dir, "price_history"))


def weekly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the daily average prices per product and week. Weeks start on Sunday."""
    return aggregates.weekly_avg_price(daily_avg_price(spark, data_dir))


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each product's all-time minimum and maximum price."""
    return aggregates.price_gap(read_table(spark, data_dir, "price_history"))


def most_volatile_products(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the products with the highest price volatility."""
    return aggregates.most_volatile_products(
        read_table(spark, data_dir, "price_history"), top
    )


def daily_price_timeline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a daily timeline of each series for the last 31 days, forward-filling the last known price."""
    return history.daily_price_timeline(
        read_table(spark, data_dir, "price_history"), as_of
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and stock status per product and competitor."""
    return lookups.latest_prices(read_table(spark, data_dir, "price_history"))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its category and its latest price per competitor."""
    return lookups.product_summary(
        *read_tables(spark, data_dir, "products", "categories", "price_history")
    )


def analytics_report_publish(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the fourteen standard reports and return the row count and distinct product count of each."""
    return publish_reports(
        open_tables(spark, data_dir), create_empty_store(spark), as_of
    )


def listing_lifecycle_events(
    spark: SparkSession, data_dir: str, missed_days: int = listings.MISSED_DAYS
) -> DataFrame:
    """Return listing, delisting and relisting events per product and competitor."""
    return listings.lifecycle_events(
        read_table(spark, data_dir, "price_history"), missed_days
    )


def discount_reality_check(
    spark: SparkSession, data_dir: str, lookback_hours: int = 720
) -> DataFrame:
    """Compare each price drop with the minimum price in the lookback window and with the all-time low."""
    return listings.discount_checks(
        read_table(spark, data_dir, "price_history"), timedelta(hours=lookback_hours)
    )
