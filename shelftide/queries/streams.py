"""Streaming jobs, each run by replaying an archived table into an isolated store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelftide.analytics.lookups import with_category
from shelftide.operators.alerts import ALERT_DETAIL_COLUMNS
from shelftide.operators.rows import stored_id
from shelftide.queries.inputs import (
    create_empty_store,
    read_table,
    create_scratch_store,
)
from shelftide.schemas import OBSERVATION_KEY, SERIES_KEY
from shelftide.sources.store import Store
from shelftide.streaming import prices
from shelftide.streaming.alert_counts import alert_counts_job
from shelftide.streaming.feeds import feed_load_job
from shelftide.streaming.runner import StreamJob, replay


def _replayed(job: StreamJob, store: Store, data_dir: str) -> DataFrame:
    """Replay all of the job's input and return the output table named after the job."""
    replay(job, store, read_table(store.spark, data_dir, job.reads))
    return store.read(job.name)


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed payloads as they arrive and return the upserted products with their counts of new prices."""
    store = create_scratch_store(spark, data_dir)
    initial_max_product_id, initial_max_price_id = map(
        store.highest_id, ["products", "price_history"]
    )
    initial_products = store.read("products")
    replay(feed_load_job(), store, read_table(spark, data_dir, "feed_payloads"))

    # A load sets a new updated_at on every product it upserts.
    timestamped_products = store.read("products").filter(col("updated_at").isNotNull())
    upserted_products = timestamped_products.join(
        initial_products, ["id", "updated_at"], "left_anti"
    )
    sources = store.read("competitors").selectExpr(
        "id AS source_competitor_id", "name AS source"
    )
    new_prices = store.read("price_history").filter(col("id") > initial_max_price_id)
    return (
        with_category(upserted_products, store.read("categories"))
        .join(sources, "source_competitor_id")
        .join(new_prices.groupBy(col("product_id").alias("id")).count(), "id", "left")
        .withColumn("prices_recorded", coalesce("count", lit(0)))
        .select(
            "sku",
            stored_id(initial_max_product_id),
            "name",
            "category",
            "source",
            "attributes",
            "prices_recorded",
        )
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate price and stock alerts as observations arrive and return the alerts."""
    alerts = _replayed(
        prices.price_alerts_job(),
        create_scratch_store(spark, data_dir, "price_history"),
        data_dir,
    )
    return alerts.select(*SERIES_KEY, *ALERT_DETAIL_COLUMNS)


def stream_dedupe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price stream and return exactly one row per observation."""
    deduplicated = _replayed(
        prices.unique_prices_job(), create_empty_store(spark), data_dir
    )
    return deduplicated.select(
        *OBSERVATION_KEY, "ingest_seq", "price", "currency", "in_stock"
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest price per series."""
    return _replayed(
        prices.current_prices_job(),
        create_scratch_store(spark, data_dir, "price_history"),
        data_dir,
    )


def stream_daily_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return daily price aggregates per product, handling duplicates and late-arriving rows."""
    return _replayed(
        prices.daily_prices_job(), create_empty_store(spark), data_dir
    ).drop("price_sum")


def stream_out_of_stock_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stock-outs as observations arrive; return open streaks, and closed streaks with their restock times."""
    return _replayed(
        prices.stock_out_streaks_job(), create_empty_store(spark), data_dir
    )


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return alert counts per day, category and alert type."""
    return _replayed(
        alert_counts_job(),
        create_scratch_store(spark, data_dir, "products", "categories"),
        data_dir,
    )
