"""Look up previous and latest observations within a price series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from shelftide.operators.bloom import bloom_prefilter
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.rows import union_all
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize

# Null timestamps sort first. The id is only a tiebreaker, since backfilled rows have high ids.
TIME_ORDER = ("scraped_at", "id")


def filter_dated(prices: DataFrame) -> DataFrame:
    """Return the observations with a non-null timestamp."""
    return prices.filter(col("scraped_at").isNotNull())


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Return the observations with a non-null timestamp and a positive price."""
    return filter_dated(prices).filter(col("price") > 0)


def order_series_by_time(prices: DataFrame, lookback: int = 0) -> OrderedGroups:
    """Order each series by time, splitting very long series into segments."""
    return OrderedGroups(prices, SERIES_KEY, TIME_ORDER, lookback)


def with_previous(prices: DataFrame, *columns: str) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row, or null for the first row of a series."""
    return order_series_by_time(prices).annotate(previous=previous(struct(*columns)))


def latest_value_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that select `columns` from the latest row of a series. Its timestamps must be unique.

    Aggregating each column separately allows hash aggregation; a struct would force sort aggregation.
    """
    return [max_by(name, "scraped_at").alias(name) for name in columns]


def get_latest_values(prices: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest timestamped row of each series."""
    return (
        filter_dated(prices)
        .groupBy(*SERIES_KEY)
        .agg(*latest_value_aggregates(*columns))
    )


def get_latest_observations(prices: DataFrame, *columns: str) -> DataFrame:
    """Return `scraped_at`, `id` and `columns` from each series' latest timestamped row, breaking ties by highest id."""
    latest = F.max(struct(*TIME_ORDER, *columns)).alias("last")
    return (
        filter_dated(prices)
        .groupBy(*SERIES_KEY)
        .agg(latest)
        .select(*SERIES_KEY, "last.*")
    )


def get_history_context(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored observations that batch rows could duplicate or immediately follow.

    For each series in the batch, these are the rows within the batch's time range plus the last row
    before it. The remaining history, which is the vast majority, is never sorted, and rows from
    other series are not shuffled.
    """
    time_ranges = filter_dated(batch).groupBy(*SERIES_KEY)
    time_ranges = materialize(
        time_ranges.agg(
            F.min("scraped_at").alias("_from"), F.max("scraped_at").alias("_to")
        )
    )
    candidates = bloom_prefilter(history, time_ranges.select(*SERIES_KEY)).join(
        time_ranges, list(SERIES_KEY)
    )
    candidates = candidates.filter(col("scraped_at") <= col("_to"))
    time_key = when(col("scraped_at") >= col("_from"), col("scraped_at")).alias("_slot")
    # Grouping directly on the join keys would reuse the join's partitioning and stop Spark from splitting skewed partitions.
    grouped = candidates.groupBy(struct(*SERIES_KEY).alias("_series"), time_key)
    value_columns = ["scraped_at", "price", "in_stock"]
    return grouped.agg(*latest_value_aggregates(*value_columns)).select(
        "_series.*", *value_columns
    )


def with_last_stored_price(updates: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each update to the latest stored observation in its series with a strictly earlier timestamp.

    Adds `last_price`, `last_in_stock` and `last_scraped_at`. Updates never match each other.
    """
    observation = struct("price", "in_stock", "scraped_at").alias("_stored")
    stored = get_history_context(history, updates).select(
        *SERIES_KEY, "scraped_at", observation
    )
    timeline = materialize(union_all([updates, stored]))
    updates_first_order = ["scraped_at", col("_stored").isNotNull(), "ingest_seq"]
    matched = OrderedGroups(timeline, SERIES_KEY, updates_first_order).annotate(
        _last=previous("_stored")
    )
    return matched.filter(col("_stored").isNull()).select(
        *updates.columns,
        *(
            col(f"_last.{name}").alias(f"last_{name}")
            for name in ("price", "in_stock", "scraped_at")
        ),
    )
