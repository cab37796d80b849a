"""Incremental loads into a persistent store.

Each load refreshes the closing prices, so only the first one scans the full history. It also
appends its elapsed time and its per-source and total counts to the `load_summaries` table.
"""

from __future__ import annotations

from collections.abc import Mapping
from time import perf_counter
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by

from shelftide.plans.closing import refresh_closing_prices
from shelftide.plans.feed_run import COUNT_COLUMNS, FeedRun, with_total_row
from shelftide.plans.loading import load_catalog_folder
from shelftide.sources.store import Store, Write

SUMMARIES_TABLE = "load_summaries"


def load_feeds_with_summary(
    store: Store,
    payloads: DataFrame,
    base_urls: Mapping[str, str] | None = None,
    **options: Any,
) -> DataFrame:
    """Run `FeedRun` with the given options and return a summary of the newly stored data."""
    start_time = perf_counter()
    refresh_closing_prices(store)
    report = FeedRun(store, payloads, base_urls=base_urls, **options).run()
    return _save_summary(store, "live", report, start_time)


def load_catalogs_with_summary(
    store: Store,
    folder: str,
    base_urls: Mapping[str, str] | None = None,
    **options: Any,
) -> DataFrame:
    """Run `load_catalog_folder` with the given options and return its summary. Only failed runs count as errors."""
    start_time = perf_counter()
    refresh_closing_prices(store)
    report = load_catalog_folder(store, folder, base_urls=base_urls, **options).report
    source_counts = report.select(
        "source",
        lit(1).alias("sources_processed"),
        *COUNT_COLUMNS,
        lit(0).alias("errors"),
    )
    return _save_summary(store, "seed", with_total_row(source_counts), start_time)


def _save_summary(
    store: Store, mode: Literal["live", "seed"], report: DataFrame, start_time: float
) -> DataFrame:
    load_no = store.note(SUMMARIES_TABLE, 0) + 1
    competitors_by_source = store.read("competitors").groupBy(
        col("name").alias("source")
    )
    summary = report.join(
        competitors_by_source.agg(min_by("base_url", "id").alias("base_url")),
        "source",
        "left",
    ).withColumns(
        {
            "load_no": lit(load_no),
            "mode": lit(mode),
            "elapsed_seconds": lit(round(perf_counter() - start_time, 2)),
        }
    )
    return store.commit(
        Write("append", SUMMARIES_TABLE, summary), notes={SUMMARIES_TABLE: load_no}
    )[SUMMARIES_TABLE].rows
