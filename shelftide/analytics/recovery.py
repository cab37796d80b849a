"""Price recovery after each drop, used to distinguish promotions from permanent price cuts.

Finding the first later price at or above a given level cannot be expressed as a window function, and
a range join is quadratic in the series length. A single pass with a stack of open drops takes linear time.
That pass represents prices and timestamps as integers, which Python handles much faster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shelftide.functions.dates import from_micros, to_micros
from shelftide.functions.money import from_cents, to_cents
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, is_drop
from shelftide.operators.ordered import (
    SEGMENT_COLUMN,
    SPLIT_COLUMN,
    previous,
    sum_before,
    sweep_segments,
    total,
)
from shelftide.operators.rows import union_all
from shelftide.operators.series import filter_dated, order_series_by_time
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize


class _PriceChange(NamedTuple):
    """A price change. `fell_from` is the pre-drop price, set only for drops; `lowest` is the running minimum."""

    rows_left: int
    at: int
    cents: int
    fell_from: int | None
    lowest: int


def price_drop_recovery(
    prices: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return when each drop recovered to its old price, with the lowest price and observation count until then."""
    series = order_series_by_time(filter_dated(prices))
    lagged = series.annotate_segments(
        old_price=previous("price"), before=sum_before(lit(1)), size=total(lit(1))
    )
    price = col("price")
    old_price = col("old_price")
    # Only a price change can open a drop, lower its minimum or close it.
    changes = lagged.filter(price != old_price).select(
        *SERIES_KEY,
        SPLIT_COLUMN,
        SEGMENT_COLUMN,
        (col("size") - col("before")).alias("rows_left"),
        to_micros("scraped_at").alias("at"),
        to_cents(price).alias("cents"),
        when(
            (price < old_price) & is_drop(old_price, price, thresholds),
            to_cents(old_price),
        ).alias("fell_from"),
        to_cents(price).alias("lowest"),
    )
    if series.is_split:
        changes = materialize(changes)
        drops = _resolve_drops_across_segments(
            materialize(_scan_segments_for_recovery(changes)), changes
        )
    else:
        drops = _scan_segments_for_recovery(changes)
    return drops.select(
        *SERIES_KEY,
        from_micros("at").alias("dropped_at"),
        from_cents("fell_from").alias("old_price"),
        from_cents("cents").alias("new_price"),
        from_micros("recovered_at").alias("recovered_at"),
        from_cents("lowest").alias("lowest_price"),
        (col("rows_left") - col("rows_left_after")).alias("low_observations"),
    )


def _scan_segments_for_recovery(moves: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_PriceChange._fields, "recovered_at", "rows_left_after")
    )
    return sweep_segments(
        moves,
        SERIES_KEY,
        [desc("rows_left")],
        _PriceChange._fields,
        _resolve_drops,
        schema,
    )


def _resolve_drops(_segment: int, moves: Iterator[tuple]) -> Iterator[tuple]:
    """Close each drop at the first price at or above its pre-drop price, or at the end of the segment.

    Open drops form a monotonic stack: a later drop has a lower pre-drop price, so it always closes first.
    """
    open_drops: list[_PriceChange] = []

    def update_lowest(cents: int) -> None:
        if open_drops and cents < open_drops[-1].lowest:
            open_drops[-1] = open_drops[-1]._replace(lowest=cents)

    def close_drop(recovered_at: int | None, rows_left: int) -> tuple:
        drop = open_drops.pop()
        update_lowest(drop.lowest)
        return (*drop, recovered_at, rows_left)

    for change in map(_PriceChange._make, moves):
        while open_drops and change.cents >= open_drops[-1].fell_from:
            yield close_drop(change.at, change.rows_left)
        if change.fell_from is None:
            update_lowest(change.cents)
        else:
            open_drops.append(change)
    while open_drops:
        yield close_drop(None, 0)


def _resolve_drops_across_segments(drops: DataFrame, moves: DataFrame) -> DataFrame:
    """Resolve drops in split series that were still open at the end of their segment.

    Per-segment price ranges identify the first later segment that reaches the pre-drop price. The drop
    is reassigned to that segment and scanned with its price changes; if there is none, it stays open.
    """
    moves = moves.filter(col(SPLIT_COLUMN).isNotNull())
    # Safe to broadcast: there is one entry per segment, and the segment count is capped.
    price_ranges = (
        moves.groupBy(SPLIT_COLUMN, SEGMENT_COLUMN)
        .agg(F.min("cents").alias("low"), F.max("cents").alias("high"))
        .groupBy(SPLIT_COLUMN)
        .agg(
            sort_array(collect_list(struct(SEGMENT_COLUMN, "low", "high"))).alias(
                "ranges"
            )
        )
    )
    is_open = col(SPLIT_COLUMN).isNotNull() & col("recovered_at").isNull()
    later_segments = F.filter(
        "ranges", lambda seg: seg[SEGMENT_COLUMN] > col(SEGMENT_COLUMN)
    )
    recovery_segments = F.filter("later", lambda seg: seg["high"] >= col("fell_from"))
    skipped_segments = F.filter(
        "later", lambda seg: coalesce(seg[SEGMENT_COLUMN] < col("target"), lit(True))
    )
    open_drops = (
        drops.filter(is_open)
        .join(broadcast(price_ranges), SPLIT_COLUMN)
        .withColumn("later", later_segments)
        .withColumn("target", get(recovery_segments, 0)[SEGMENT_COLUMN])
        .withColumn("lowest", least("lowest", array_min(skipped_segments["low"])))
    )
    reassigned_drops = open_drops.filter(col("target").isNotNull()).withColumn(
        SEGMENT_COLUMN, col("target")
    )
    return union_all(
        [
            drops.filter(~is_open),
            open_drops.filter(col("target").isNull()).select(*drops.columns),
            _scan_segments_for_recovery(
                union_all(
                    [reassigned_drops.select(*moves.columns), moves.drop("fell_from")]
                )
            ),
        ]
    )
