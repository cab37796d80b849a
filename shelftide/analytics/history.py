"""Time series reports over price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    dense_rank,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from shelftide.analytics.lookups import with_product
from shelftide.functions.dates import day_of
from shelftide.functions.money import to_cents
from shelftide.operators.ordered import WindowAggregate, following, previous
from shelftide.operators.selection import price_bin, compute_tile_boundaries
from shelftide.operators.series import (
    TIME_ORDER,
    filter_dated,
    order_series_by_time,
    latest_value_aggregates,
)
from shelftide.schemas import SERIES_KEY

PRICE_POINT_COLUMNS = ("id", *SERIES_KEY, "scraped_at", "price")
ROLLING_LENGTHS = (7, 30)


def price_changes(prices: DataFrame) -> DataFrame:
    """Return each observation with the previous price in its series and the price difference."""
    return _with_price_diff(
        order_series_by_time(prices.select(*PRICE_POINT_COLUMNS)).annotate(
            previous_price=previous("price")
        )
    )


def _with_price_diff(df: DataFrame) -> DataFrame:
    return df.withColumn("price_diff", col("price") - col("previous_price"))


def next_price(prices: DataFrame) -> DataFrame:
    """Return each observation with the next price in its series."""
    return order_series_by_time(prices.select(*PRICE_POINT_COLUMNS)).annotate(
        next_price=following("price")
    )


def competitor_price_rank(prices: DataFrame) -> DataFrame:
    """Rank each product's competitors by their latest price, cheapest first. Ties share a dense rank."""
    offers = prices.groupBy(*SERIES_KEY).agg(
        max_by("price", struct(*TIME_ORDER)).alias("price")
    )
    # Each window partition has only one row per competitor, regardless of scrape frequency.
    return offers.withColumn(
        "price_rank",
        dense_rank().over(Window.partitionBy("product_id").orderBy("price")),
    )


def top_price_drops(changes: DataFrame, top: int = 10) -> DataFrame:
    """Return the largest price drops in the output of `price_changes`. A product may appear more than once."""
    sort_cols = ["drop_amount", *SERIES_KEY, *TIME_ORDER]
    drops = changes.withColumnRenamed("price_diff", "drop_amount").filter(
        col("drop_amount") < 0
    )
    top_drops = (
        drops.orderBy(*sort_cols)
        .limit(top)
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("drops"))
    )
    return top_drops.select(posexplode("drops").alias("index", "drop")).select(
        (col("index") + 1).alias("drop_rank"),
        *(f"drop.{name}" for name in (*SERIES_KEY, "scraped_at", "drop_amount")),
    )


def price_quartiles(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Assign each observation an exact price quartile within its category. Null categories form one group.

    Avoids sorting the full history by comparing each row with the three boundary rows that start
    its category's second, third and fourth quartiles.
    """
    observations = with_product(
        prices.select("id", "product_id", "price"), products, "name", "category_id"
    )
    histogram = with_product(
        prices.groupBy("product_id", price_bin()).count(), products, "category_id"
    )
    boundaries = compute_tile_boundaries(
        observations, histogram, "category_id", ["product_id", "id"], tiles=4
    )
    sort_key = struct("price", "product_id", "id")
    boundary_flags = (
        coalesce((sort_key >= get("starts", index)).cast("int"), lit(0))
        for index in range(3)
    )
    quartile = sum(boundary_flags, lit(1)).alias("price_quartile")
    joined = observations.join(
        boundaries, struct("category_id") == col("section"), "left"
    )
    return joined.select(
        col("id").alias("observation_id"),
        "product_id",
        "name",
        "category_id",
        "price",
        quartile,
    )


def rolling_price_averages(
    prices: DataFrame, window_sizes: Sequence[int] = ROLLING_LENGTHS
) -> DataFrame:
    """Compute moving averages over the last n observations of each series, as `rolling_<n>d_avg`.

    Window sizes are in rows, which equal days only for a series scraped daily. Each average uses the
    difference of two exact cumulative sums, so its cost does not depend on the window size.
    """
    return _with_rolling_averages(prices.select(*PRICE_POINT_COLUMNS), window_sizes)


def _with_rolling_averages(
    prices: DataFrame, window_sizes: Sequence[int], **aggregates: WindowAggregate
) -> DataFrame:
    def add_averages(df: DataFrame, series_window: WindowSpec) -> DataFrame:
        running_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_cents = F.sum(to_cents("price")).over(running_window)
        result = df.withColumns(
            {"_cents": running_cents, "_count": row_number().over(series_window)}
        )
        for size in window_sizes:
            window_sum = col("_cents") - lag("_cents", size, 0).over(series_window)
            result = result.withColumn(
                f"rolling_{size}d_avg", window_sum / (least("_count", lit(size)) * 100)
            )
        return result.drop("_cents", "_count")

    return order_series_by_time(prices, lookback=max(window_sizes) - 1).with_frames(
        add_averages, **aggregates
    )


def with_price_window_metrics(
    prices: DataFrame, **aggregates: WindowAggregate
) -> DataFrame:
    """Add the `price_changes`, `next_price` and `rolling_price_averages` columns plus `aggregates` in one shuffle."""
    adjacent_prices = dict(
        previous_price=previous("price"), next_price=following("price")
    )
    return _with_price_diff(
        _with_rolling_averages(prices, ROLLING_LENGTHS, **adjacent_prices, **aggregates)
    )


def daily_price_timeline(
    prices: DataFrame, as_of: date, days_back: int = 30
) -> DataFrame:
    """Resample each series to one row per day up to `as_of`, forward-filling the last known price."""
    start_date = as_of - timedelta(days=days_back)
    lower_bound = lit(start_date - timedelta(days=1))
    upper_bound = lit(as_of + timedelta(days=1))
    # Clamp dates to one day either side of the requested range to bound the number of rows per series.
    clamped_day = greatest(lower_bound, least(day_of("scraped_at"), upper_bound)).alias(
        "day"
    )
    latest_aggs = latest_value_aggregates("price", "in_stock", "scraped_at")
    observed_days = (
        filter_dated(prices)
        .groupBy(*SERIES_KEY, clamped_day)
        .agg(count("*").alias("rows"), *latest_aggs)
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    intervals = observed_days.withColumns(
        {
            "start": when(row_number().over(series_window) == 1, lower_bound).otherwise(
                col("day")
            ),
            "end": coalesce(date_sub(lead("day").over(series_window), 1), upper_bound),
        }
    )
    calendar_date = col("calendar_date")
    calendar = intervals.withColumn("calendar_date", explode(sequence("start", "end")))
    has_history = calendar_date >= col("day")
    return calendar.filter(calendar_date.between(start_date, as_of)).select(
        *SERIES_KEY,
        "calendar_date",
        when(calendar_date == col("day"), col("rows"))
        .otherwise(0)
        .alias("observation_count"),
        when(has_history, col("price")).alias("price"),
        when(has_history, col("in_stock")).alias("in_stock"),
        when(has_history, col("scraped_at")).alias("observed_at"),
    )
