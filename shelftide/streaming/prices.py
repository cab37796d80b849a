"""Streaming jobs over price observations.

These jobs use no watermark, because late and duplicate rows must be handled correctly after any delay.
Per-series state lives in Spark's state store, and deduplication keys in tables that each batch prunes to its
own dates. Batches are processed with joins and windows that tolerate skew from heavily polled products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from shelftide.analytics.lookups import latest_prices
from shelftide.functions.dates import day_of
from shelftide.functions.money import mean_price
from shelftide.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    build_alert_rows,
    classify_changes,
)
from shelftide.operators.ordered import OrderedGroups, max_before, previous
from shelftide.operators.prices import filter_complete_updates, deduplicate_new_updates
from shelftide.operators.rows import last_per_key, union_all
from shelftide.operators.series import get_latest_values
from shelftide.plans.ids import prepare_write_with_ids
from shelftide.schemas import MONEY, SERIES_KEY, STORE_TABLES, TIME
from shelftide.sources.layout import MonthlyDateRanges
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Write
from shelftide.streaming.memory import (
    SeriesStateSpec,
    get_input_rows,
    get_latest_state,
    upsert_state,
)
from shelftide.streaming.runner import StreamJob

LAST_SEEN_COLUMNS = dict(price=MONEY, in_stock="boolean")
OPEN_STREAK_COLUMNS = dict(status_started_at=TIME, consecutive_events="bigint")


def _latest_record_ordering() -> list[Column]:
    """Order by event time, breaking ties in favor of stored state (null `ingest_seq`), then the earliest update."""
    ingest_seq = col("ingest_seq")
    return [
        col("scraped_at"),
        ingest_seq.isNull().alias("is_stored"),
        bitwise_not(ingest_seq).alias("earliness"),
    ]


def _read_latest_prices(store: Store) -> DataFrame:
    return latest_prices(store.read("price_history"))


def _get_accepted_updates(batch_df: DataFrame) -> DataFrame:
    """Return updates newer than all previously ingested rows in their series, with the prior record as `previous`."""
    updates_df = filter_complete_updates(get_input_rows(batch_df))
    ordered_series = OrderedGroups(
        get_latest_state(batch_df).union(updates_df.distinct()),
        SERIES_KEY,
        ["ingest_seq"],
        shaped_like=updates_df,
    )
    with_previous_df = ordered_series.annotate(
        previous=max_before(struct(*_latest_record_ordering(), "price", "in_stock"))
    )
    is_newer = col("previous").isNull() | (
        col("scraped_at") > col("previous.scraped_at")
    )
    return with_previous_df.filter(col("ingest_seq").isNotNull() & is_newer)


def _get_latest_accepted_updates(batch_df: DataFrame) -> DataFrame:
    """Return the latest accepted update per series, using an aggregation instead of sorting the updates."""
    candidates_df = get_latest_state(batch_df).union(
        filter_complete_updates(get_input_rows(batch_df))
    )
    return last_per_key(candidates_df, SERIES_KEY, _latest_record_ordering()).filter(
        col("ingest_seq").isNotNull()
    )


def unique_prices_job() -> StreamJob:
    """Deduplicate observations by product, competitor and time, appending the first of each to `unique_prices`."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Write]:
        existing_df = store.read_dates(
            "unique_prices", MonthlyDateRanges.of(batch_df, "scraped_at")
        )
        return [
            Write(
                "append",
                "unique_prices",
                deduplicate_new_updates(filter_complete_updates(batch_df), existing_df),
            )
        ]

    return StreamJob("unique_prices", "price_updates", process_batch)


def current_prices_job() -> StreamJob:
    """Upsert the latest observation of each series into `current_prices`. Late rows are ignored."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Write]:
        latest_df = _get_latest_accepted_updates(batch_df)
        return [Write("upsert", "current_prices", latest_df), upsert_state(latest_df)]

    def initialize_state(store: Store) -> DataFrame:
        if not store.found_as("current_prices"):
            store.commit(Write("replace", "current_prices", _read_latest_prices(store)))
        return store.read("current_prices")

    return StreamJob(
        "current_prices",
        "price_updates",
        process_batch,
        SeriesStateSpec("current_times", {}, initialize_state),
    )


def daily_prices_job() -> StreamJob:
    """Maintain count, mean, min and max per product and day in `daily_prices`. Late rows update past days."""
    daily_key = list(STORE_TABLES["daily_prices"].key)

    def process_batch(store: Store, batch_df: DataFrame) -> list[Write]:
        date_ranges = MonthlyDateRanges.of(batch_df, "scraped_at")
        new_updates_df = materialize(
            deduplicate_new_updates(
                filter_complete_updates(batch_df),
                store.read_dates("daily_price_keys", date_ranges),
            )
        )
        increments_df = new_updates_df.select(
            "product_id",
            day_of("scraped_at").alias("scrape_date"),
            lit(1).alias("observation_count"),
            *(
                col("price").alias(name)
                for name in ("price_sum", "lowest_price", "highest_price")
            ),
        )
        existing_df = store.read_dates("daily_prices", date_ranges)
        existing_df = existing_df.join(
            increments_df.select(*daily_key).distinct(), daily_key, "left_semi"
        )
        daily_groups = union_all([existing_df, increments_df]).groupBy(*daily_key)
        daily_stats_df = daily_groups.agg(
            F.sum("observation_count").alias("observation_count"),
            F.sum("price_sum").alias("price_sum"),
            mean_price(F.sum("price_sum"), F.sum("observation_count")).alias(
                "avg_price"
            ),
            F.min("lowest_price").alias("lowest_price"),
            F.max("highest_price").alias("highest_price"),
        )
        return [
            Write("append", "daily_price_keys", new_updates_df),
            Write("upsert", "daily_prices", daily_stats_df),
        ]

    return StreamJob("daily_prices", "price_updates", process_batch)


def price_alerts_job(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> StreamJob:
    """Append alerts to `price_alerts` as observations arrive. Late and duplicate rows do not trigger alerts."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Write]:
        alerts_df = build_alert_rows(
            classify_changes(_get_accepted_updates(batch_df), thresholds)
        )
        return [
            prepare_write_with_ids(store, "append", "price_alerts", alerts_df),
            upsert_state(_get_latest_accepted_updates(batch_df)),
        ]

    return StreamJob(
        "price_alerts",
        "price_updates",
        process_batch,
        SeriesStateSpec("alert_baselines", LAST_SEEN_COLUMNS, _read_latest_prices),
    )


def stock_out_streaks_job() -> StreamJob:
    """Maintain open and closed stock-outs in `stock_out_streaks`. Late and duplicate rows are ignored."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Write]:
        accepted_df = materialize(_get_accepted_updates(batch_df))
        in_stock = col("in_stock")
        event_time = col("scraped_at")
        # Sessionize by the preceding in-stock timestamp, which a streak shares with its restock event.
        # Rows with no such timestamp in this batch continue any streak left open by earlier batches.
        sessionized_df = OrderedGroups(
            accepted_df, SERIES_KEY, ["scraped_at"]
        ).annotate(after=previous(when(in_stock, event_time)))
        increments_df = sessionized_df.select(
            *SERIES_KEY,
            "after",
            when(~in_stock, event_time).alias("status_started_at"),
            when(~in_stock, event_time).alias("status_ended_at"),
            (~in_stock).cast("bigint").alias("consecutive_events"),
            when(in_stock, event_time).alias("restocked_at"),
        )
        previously_open_df = (
            get_latest_state(batch_df)
            .filter(~in_stock)
            .select(
                *SERIES_KEY, *OPEN_STREAK_COLUMNS, event_time.alias("status_ended_at")
            )
        )
        streaks = union_all([previously_open_df, increments_df]).groupBy(
            *SERIES_KEY, "after"
        )
        streaks = streaks.agg(
            F.min("status_started_at").alias("status_started_at"),
            F.max("status_ended_at").alias("status_ended_at"),
            F.sum("consecutive_events").alias("consecutive_events"),
            F.max("restocked_at").alias("restocked_at"),
        )
        streaks = materialize(streaks.filter(col("consecutive_events") > 0))
        open_streaks_df = streaks.filter(col("restocked_at").isNull()).select(
            *SERIES_KEY, *OPEN_STREAK_COLUMNS
        )
        state_updates_df = get_latest_values(
            accepted_df, "scraped_at", *LAST_SEEN_COLUMNS
        ).join(open_streaks_df, list(SERIES_KEY), "left")
        return [
            Write("upsert", "stock_out_streaks", streaks),
            upsert_state(state_updates_df),
        ]

    return StreamJob(
        "stock_out_streaks",
        "price_updates",
        process_batch,
        SeriesStateSpec("open_streaks", LAST_SEEN_COLUMNS | OPEN_STREAK_COLUMNS),
    )
