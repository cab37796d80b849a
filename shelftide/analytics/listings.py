"""Detect product listing lifecycle events and validate discounts against price history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    named_struct,
    pmod,
    row_number,
    struct,
    when,
)

from shelftide.functions import first_reason
from shelftide.functions.dates import day_of, to_micros
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, is_drop
from shelftide.operators.ordered import OrderedGroups, min_before, previous
from shelftide.operators.rows import union_all
from shelftide.operators.series import (
    TIME_ORDER,
    filter_dated,
    order_series_by_time,
    filter_positive_prices,
)
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize

MISSED_DAYS = 10
LOOK_BACK = timedelta(hours=720)


def lifecycle_events(prices: DataFrame, missed_days: int = MISSED_DAYS) -> DataFrame:
    """Return the observations at which each series is `listed`, `delisted` or `relisted`.

    A series is delisted if it is then absent for at least `missed_days` days on which its competitor was scraped,
    so a scraper outage causes no delistings. Series are first aggregated by day to bound window partition sizes.
    """
    if missed_days < 1:
        raise ValueError("A delisting needs at least one missed day.")
    observation = struct(*TIME_ORDER, "price")
    daily = filter_dated(prices).groupBy(*SERIES_KEY, day_of("scraped_at").alias("day"))
    daily = materialize(
        daily.agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
    )
    # Number each competitor's scrape days newest first, so `lead` can default to 0 at the end of a series.
    recency_rank = (
        row_number()
        .over(Window.partitionBy("competitor_id").orderBy(desc("day")))
        .cast("bigint")
    )
    calendar = materialize(
        daily.select("competitor_id", "day")
        .distinct()
        .withColumn("countdown", recency_rank)
    )

    window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    rank = col("countdown")
    gaps = daily.join(calendar, ["competitor_id", "day"]).withColumns(
        {
            "before": lag(rank).over(window) - rank - 1,
            "after": rank - lead(rank, 1, 0).over(window) - 1,
        }
    )

    def build_event(
        name: str, condition: Column, observation_col: str, gap_col: str
    ) -> Column:
        return when(
            condition,
            named_struct(
                *map(
                    lit,
                    ["event", name, "at", col(observation_col), "missed", col(gap_col)],
                )
            ),
        )

    event_array = array(
        build_event("listed", isnull("before"), "first", "before"),
        build_event("relisted", col("before") >= missed_days, "first", "before"),
        build_event("delisted", col("after") >= missed_days, "last", "after"),
    )
    events = gaps.select(*SERIES_KEY, inline(event_array)).dropna(subset=["event"])
    return events.selectExpr(
        "at.id",
        "event",
        *SERIES_KEY,
        "at.scraped_at",
        "at.price",
        "missed AS missed_days",
    )


def discount_checks(
    prices: DataFrame,
    lookback: timedelta = LOOK_BACK,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare each price drop with the lowest price in effect during the lookback and the prior all-time low.

    Rows without a timestamp or a positive price are filtered out first.
    """
    if lookback <= timedelta(0):
        raise ValueError("The look-back must be positive.")
    points = filter_positive_prices(prices).select(
        "id", *SERIES_KEY, "scraped_at", "price"
    )
    lagged = order_series_by_time(points).annotate(
        old_price=previous("price"), earlier_low=min_before("price")
    )
    price = col("price")
    recent_low = col("recent_low")
    changes = lagged.filter(price != col("old_price"))
    changes = materialize(
        changes.withColumn("is_drop", is_drop(col("old_price"), price, thresholds))
    )
    verdict = first_reason(
        record_low=price < col("earlier_low"),
        recent_low=price < recent_low,
        no_low=lit(True),
    )
    return changes.join(
        _recent_lows(changes, lookback // timedelta(microseconds=1)), "id"
    ).select(
        *points.columns,
        "old_price",
        "recent_low",
        "earlier_low",
        verdict.alias("verdict"),
        ((recent_low - price).cast("double") / recent_low.cast("double") * 100).alias(
            "real_discount_pct"
        ),
    )


def _recent_lows(changes: DataFrame, lookback_micros: int) -> DataFrame:
    """For each drop, return the minimum `old_price` of the changes in the lookback window ending at that drop.

    A sliding frame would be rescanned for every row. Instead, time is split into lookback-sized blocks. Each window
    covers a prefix of one block and a suffix of the previous one, so a running minimum in each direction suffices.
    """
    offset = pmod(to_micros("scraped_at"), lit(lookback_micros))
    block_start = to_micros("scraped_at") - offset
    old_price = col("old_price")

    def build_scan_rows(
        df: DataFrame, start: Column, direction: int, price: Column, is_query: Column
    ) -> DataFrame:
        scan_cols = {
            "block": start,
            "direction": lit(direction),
            "place": offset * direction,
        }
        return df.withColumns({**scan_cols, "ended": price, "asks": is_query}).select(
            "id", *SERIES_KEY, *scan_cols, "ended", "asks"
        )

    scan_rows = union_all(
        [
            build_scan_rows(changes, block_start, 1, old_price, col("is_drop")),
            build_scan_rows(changes, block_start, -1, old_price, lit(False)),
            build_scan_rows(
                changes.filter("is_drop"),
                block_start - lookback_micros,
                -1,
                lit(None),
                lit(True),
            ),
        ]
    )
    # Sort query-only rows (null `ended`) first on ties to exclude a price that ended exactly at the window start.
    sort_cols = ["place", isnotnull("ended"), "id"]
    running_min = OrderedGroups(
        scan_rows, [*SERIES_KEY, "block", "direction"], sort_cols
    ).annotate(low=min_before("ended"))
    return (
        running_min.filter("asks")
        .groupBy("id")
        .agg(F.min(least("low", "ended")).alias("recent_low"))
    )
