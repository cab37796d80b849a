"""Streaming ingestion of feed payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from shelftide.plans.closing import refresh_closing_prices
from shelftide.plans.feed_run import prepare_payloads
from shelftide.sources.feeds import ADAPTERS, FeedAdapter
from shelftide.sources.store import Store, Write
from shelftide.streaming.runner import StreamJob


def feed_load_job(
    adapters: Mapping[str, FeedAdapter] = ADAPTERS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Update competitors, categories, products, prices and alerts with each batch of payloads.

    A stream cannot know when a run is complete, so payloads are processed independently: an unreadable one
    is quarantined without failing the others. Receipts make loading idempotent if a payload is redelivered.
    Closing prices are refreshed before each batch to avoid repeated full scans of the price history.
    """

    def process_batch(store: Store, payloads_df: DataFrame) -> list[Write]:
        refresh_closing_prices(store)
        return prepare_payloads(
            store, payloads_df, adapters, thresholds, whole_runs=False
        )

    return StreamJob("feed_load", "feed_payloads", process_batch)
