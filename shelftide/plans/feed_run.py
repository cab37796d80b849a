"""Main feed job: load landed feed payloads, generate alerts and maintain the run log.

A run consists of one source's payloads in one collector batch. The job has three steps, each with
a single commit. Every step reads its pending work from the store, so an interrupted job can simply
be restarted. Each processed payload gets a receipt in the same commit as its data, which makes
loading idempotent.

Late-arriving pages are logged as a separate attempt, and closed run log rows are immutable.
An attempt fails, and loads nothing, if any page of its run is unreadable, whether old or new.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from shelftide.functions import dates
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from shelftide.operators.cleaning import get_valid_records, validate_records
from shelftide.operators.rows import union_all, with_new_ids
from shelftide.plans.ids import resolve_ids
from shelftide.plans.loading import lookup_base_url, prepare_load, load_count_aggregates
from shelftide.session import map_concurrently
from shelftide.sources.feeds import (
    ADAPTERS,
    UNREADABLE_PAYLOAD,
    FeedAdapter,
    base_url,
    parse_feed_records,
)
from shelftide.sources.quarantine import quarantine_records
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write

log = logging.getLogger(__name__)

RUN_KEY = ["batch_id", "source"]
COUNT_COLUMNS = ("products_loaded", "prices_recorded", "alerts_generated")


def prepare_payloads(
    store: Store,
    payloads: DataFrame,
    adapters: Mapping[str, FeedAdapter],
    thresholds: Thresholds,
    *,
    whole_runs: bool,
) -> list[Write]:
    """Build the writes that load payloads with no receipt yet.

    With `whole_runs`, an unreadable payload also blocks the other pages of its run. Each receipt
    then records its attempt in `run_id` and the run's first unreadable payload in `failed_by`.
    """
    pending = _filter_unprocessed_payloads(
        store, payloads.filter(col("feed_format").isin(*adapters))
    )
    validated = materialize(validate_records(parse_feed_records(pending, adapters)))
    unreadable = validated.filter(col("reason") == UNREADABLE_PAYLOAD)
    loadable = validated
    if whole_runs:
        prior_failures = (
            store.read("payload_receipts")
            .filter("unreadable")
            .select(*RUN_KEY, "payload_id")
        )
        failed_runs = prior_failures.union(
            unreadable.select(*RUN_KEY, "origin_id")
        ).groupBy(*RUN_KEY)
        failed_runs = materialize(
            failed_runs.agg(F.min("payload_id").alias("failed_by"))
        )
        loadable = validated.join(failed_runs, RUN_KEY, "left_anti")
    valid_records = get_valid_records(loadable)
    load = prepare_load(store, valid_records, thresholds)

    outcomes = union_all(
        [
            pending.select(
                col("payload_id").alias("origin_id"),
                *RUN_KEY,
                lit(False).alias("unreadable"),
            ),
            unreadable.select("origin_id", lit(True).alias("unreadable")),
            valid_records.select("origin_id", lit(1).alias("is_loaded")),
            load.recorded.select("origin_id", "price", "price_alert", "stock_alert"),
        ]
    )
    receipts = outcomes.groupBy(col("origin_id").alias("payload_id")).agg(
        *(F.max(name).alias(name) for name in (*RUN_KEY, "unreadable")),
        count("is_loaded").alias("products_loaded"),
        *load_count_aggregates(),
    )
    if whole_runs:
        receipts = receipts.join(_latest_attempts(store), RUN_KEY, "left").join(
            failed_runs, RUN_KEY, "left"
        )
    else:
        receipts = receipts.withColumns({"run_id": lit(None), "failed_by": lit(None)})
    return [
        *load.writes,
        quarantine_records(validated),
        Write("append", "payload_receipts", receipts),
    ]


def _filter_unprocessed_payloads(store: Store, payloads: DataFrame) -> DataFrame:
    """Return payloads with no receipt. Ids follow arrival order, so the minimum id lets Parquet skip older receipts."""
    if not store.found_as("payload_receipts"):
        return payloads
    is_recent = col("payload_id") >= payloads.agg(F.min("payload_id")).scalar()
    return payloads.join(
        store.read("payload_receipts").filter(is_recent), "payload_id", "left_anti"
    )


def _latest_attempts(store: Store) -> DataFrame:
    return store.read("feed_runs").groupBy(*RUN_KEY).agg(F.max("id").alias("run_id"))


class FeedRun:
    """Feed ingestion job for all sources or the specified ones. Formats without an adapter are skipped.

    A new competitor's base URL comes from `base_urls` if provided, and otherwise from its payloads' host.
    """

    def __init__(
        self,
        store: Store,
        payloads: DataFrame,
        sources: Sequence[str] | None = None,
        adapters: Mapping[str, FeedAdapter] = ADAPTERS,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        base_urls: Mapping[str, str] | None = None,
    ):
        self._base_url = base_url() if base_urls is None else lookup_base_url(base_urls)
        self._store = store
        self._adapters = adapters
        self._thresholds = thresholds
        self._payloads = payloads.filter(col("feed_format").isin(*adapters))
        if sources is not None:
            self._payloads = self._payloads.filter(col("source").isin(*sources))
            available_sources = {
                row.source
                for row in self._payloads.select("source").distinct().collect()
            }
            for name in sorted(set(sources) - available_sources):
                log.warning(
                    "Skipping source %r: no adapter reads any payload of it.", name
                )

    def run(self) -> DataFrame:
        """Run all steps and return a report of the attempts they closed. Failed runs count as `errors`."""
        if not self._pending().isEmpty():
            self.open_runs()
            self.load()
        return source_report(self.close_runs())

    def open_runs(self) -> None:
        """Log a running attempt for each run with unprocessed payloads, and create competitors for new sources."""
        store, now = self._store, dates.now()
        pages = self._pending().select(*RUN_KEY, "payload_id", self._base_url)
        competitor_rows = pages.select(
            col("source").alias("name"),
            "base_url",
            "payload_id",
            now.alias("created_at"),
        )
        # Resume any attempt that was interrupted before it stored data.
        resumable = _latest_attempts(store).join(
            store.read("payload_receipts"), "run_id", "left_anti"
        )
        runs = pages.select(*RUN_KEY).distinct().join(resumable, RUN_KEY, "left_anti")
        runs = with_new_ids(runs, store.highest_id("scrape_runs"), RUN_KEY)
        competitors = resolve_ids(store, "competitors", competitor_rows, "payload_id")
        with scratch_scope():
            runs, competitors = map_concurrently(
                store.spark, materialize, [runs, competitors]
            )
            entries = runs.join(
                competitors.selectExpr("name AS source", "id AS competitor_id"),
                "source",
            ).withColumns(
                {
                    "started_at": now,
                    "completed_at": lit(None),
                    "products_scraped": lit(0),
                    "status": lit("running"),
                    "error_message": lit(None),
                }
            )
            store.commit(
                Write("append", "competitors", competitors.filter("is_new")),
                Write("append", "feed_runs", runs),
                Write("append", "scrape_runs", entries),
            )

    def load(self) -> None:
        """Write the products, prices, alerts, rejected records and receipts for all unprocessed payloads."""
        with scratch_scope():
            writes = prepare_payloads(
                self._store,
                self._payloads,
                self._adapters,
                self._thresholds,
                whole_runs=True,
            )
            self._store.commit(*writes)

    def close_runs(self) -> DataFrame:
        """Mark running attempts as completed or failed based on their receipts, and return their outcomes."""
        store = self._store
        running = store.read("scrape_runs").filter(col("status") == "running")
        outcomes = (
            summarize_attempts(store)
            .join(self._payloads.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
            .join(running.select("id", "competitor_id", "started_at"), "id")
        )
        is_failed = col("failed_by").isNotNull()
        entries = outcomes.withColumns(
            {
                "completed_at": dates.now(),
                "products_scraped": col("products_loaded"),
                "status": when(is_failed, "failed").otherwise("completed"),
                "error_message": when(
                    is_failed, format_string("Payload %d is unreadable.", "failed_by")
                ),
            }
        )
        closed_attempts = materialize(entries)
        store.commit(Write("upsert", "scrape_runs", closed_attempts))
        return closed_attempts

    def _pending(self) -> DataFrame:
        return _filter_unprocessed_payloads(self._store, self._payloads)


def summarize_attempts(store: Store) -> DataFrame:
    """Aggregate payload load counts per attempt, keyed by the attempt's run log `id`."""
    receipts = store.read("payload_receipts").filter(col("run_id").isNotNull())
    attempts = receipts.groupBy(col("run_id").alias("id"), *RUN_KEY)
    return attempts.agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.min("failed_by").alias("failed_by"),
    )


def read_run_log(store: Store) -> DataFrame:
    """Return the log of all feed run attempts, with their batch, source, and price and alert counts."""
    outcomes = (
        store.read("feed_runs")
        .join(summarize_attempts(store), ["id", *RUN_KEY], "left")
        .fillna(0, list(COUNT_COLUMNS))
    )
    run_log = outcomes.join(store.read("scrape_runs"), "id")
    return run_log.select(
        *RUN_KEY,
        "status",
        "products_scraped",
        "prices_recorded",
        "alerts_generated",
        "error_message",
    )


def source_report(attempts: DataFrame) -> DataFrame:
    """Aggregate closed attempts per source and add a total row."""
    source_metrics = attempts.groupBy("source").agg(
        lit(1).cast("bigint").alias("sources_processed"),
        count("*").alias("runs"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        count_if(col("status") == "failed").alias("errors"),
    )
    return with_total_row(source_metrics)


def with_total_row(source_metrics: DataFrame) -> DataFrame:
    """Append a total row, flagged by `is_total`, to per-source metrics. Totals are zero for empty input."""
    metric_columns = source_metrics.columns[1:]
    totals = source_metrics.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns)
    )
    return union_all([source_metrics, totals]).select(
        col("source").isNull().alias("is_total"), "source", *metric_columns
    )
