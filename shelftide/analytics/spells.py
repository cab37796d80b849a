"""Gaps-and-islands analysis: periods of unchanged price or stock status and their durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from shelftide.analytics.lookups import with_product
from shelftide.functions.dates import SECONDS_PER_HOUR, seconds_between
from shelftide.operators.ordered import (
    WindowAggregate,
    following,
    previous,
    sum_before,
    total,
)
from shelftide.operators.series import (
    TIME_ORDER,
    filter_dated,
    order_series_by_time,
    with_previous,
)
from shelftide.schemas import SERIES_KEY


def out_of_stock_streaks(prices: DataFrame) -> DataFrame:
    """Return streaks of consecutive out-of-stock observations. Each ends at its last row, not at the restock."""
    return aggregate_streaks(order_series_by_time(prices).annotate(streak=streak_key()))


def streak_key() -> WindowAggregate:
    """Return a streak's grouping key: the id of the last preceding row that was not out of stock."""
    return previous(when(~col("in_stock").eqNullSafe(False), col("id")))


def aggregate_streaks(observations: DataFrame) -> DataFrame:
    """Aggregate out-of-stock streaks from observations whose `streak` column holds their `streak_key`."""
    streaks = observations.filter(~col("in_stock")).groupBy(*SERIES_KEY, "streak")
    return streaks.agg(
        min_by("id", struct(*TIME_ORDER)).alias("first_id"),
        F.min("scraped_at").alias("status_started_at"),
        F.max("scraped_at").alias("status_ended_at"),
        count("*").alias("consecutive_events"),
    ).select(
        "first_id",
        *SERIES_KEY,
        "status_started_at",
        "status_ended_at",
        "consecutive_events",
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Collapse each series into contiguous validity periods of unchanged price, currency and stock status."""
    offer_columns = ["price", "currency", "in_stock"]
    series = order_series_by_time(filter_dated(prices))
    numbered = series.annotate_segments(
        previous=previous(struct(*offer_columns)),
        before=sum_before(lit(1)),
        size=total(lit(1)),
    )
    period_starts = numbered.filter(
        ~struct(*offer_columns).eqNullSafe(col("previous"))
    ).drop("previous")
    periods = series.narrowed_to(period_starts).annotate(
        next=following(struct("scraped_at", "before"))
    )
    return periods.select(
        *SERIES_KEY,
        col("scraped_at").alias("valid_from"),
        col("next.scraped_at").alias("valid_to"),
        *offer_columns,
        (coalesce("next.before", "size") - col("before")).alias("observation_count"),
    )


def availability_share(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the share of time each competitor is out of stock, per category.

    Each non-null stock status applies until the next one; the last in a series has zero duration.
    """
    lagged = with_previous(
        filter_dated(prices).filter(col("in_stock").isNotNull()),
        "scraped_at",
        "in_stock",
    )
    seconds = coalesce(seconds_between("previous.scraped_at", "scraped_at"), lit(0))
    was_in_stock = col("previous.in_stock")
    per_series = lagged.groupBy(*SERIES_KEY).agg(
        F.sum(seconds).alias("observed"),
        F.sum(when(~was_in_stock, seconds).otherwise(0)).alias("out"),
        count_if(was_in_stock & ~col("in_stock")).alias("stock_outs"),
    )
    observed_seconds = F.sum("observed").cast("double")
    out_of_stock_seconds = F.sum("out").cast("double")
    return (
        with_product(per_series, products, "category_id")
        .groupBy("competitor_id", "category_id")
        .agg(
            (observed_seconds / SECONDS_PER_HOUR).alias("observed_hours"),
            (out_of_stock_seconds / SECONDS_PER_HOUR).alias("out_hours"),
            try_divide(out_of_stock_seconds, observed_seconds).alias("out_share"),
            F.sum("stock_outs").alias("stock_outs"),
        )
    )
