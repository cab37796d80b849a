"""Price and stock alerts between consecutive observations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from shelftide.functions.money import percent_change
from shelftide.operators.series import filter_dated, with_previous
from shelftide.schemas import PERCENT, SERIES_KEY

# Alert columns other than the series key.
ALERT_DETAIL_COLUMNS = (
    "created_at",
    "alert_type",
    "old_price",
    "new_price",
    "pct_change",
)


@dataclass(frozen=True)
class Thresholds:
    """Minimum percentage price changes that trigger an alert. Both are inclusive and apply after rounding."""

    drop_pct: float = 5.0
    increase_pct: float = 10.0

    def __post_init__(self) -> None:
        if self.drop_pct <= 0 or self.increase_pct <= 0:
            raise ValueError("Alert thresholds must be positive percentages.")


DEFAULT_THRESHOLDS = Thresholds()


def price_alert(
    pct_change: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the alert type for a percentage change, or null if neither threshold is met."""
    return when(pct_change <= -thresholds.drop_pct, "price_drop").when(
        pct_change >= thresholds.increase_pct, "price_increase"
    )


def stock_alert(was_in_stock: Column, in_stock: Column) -> Column:
    """Return the alert type for a stock status change, or null if it is unchanged or either value is null."""
    return when(
        was_in_stock != in_stock,
        when(in_stock, "back_in_stock").otherwise("out_of_stock"),
    )


def is_drop(
    old_price: Column, price: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Check whether the change between two prices triggers a price drop alert."""
    return percent_change(old_price, price) <= -thresholds.drop_pct


def classify_changes(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare `price` and `in_stock` with those in the `previous` struct, which is replaced by
    `old_price`, `delta`, `pct_change`, `price_alert` and `stock_alert`.

    If the previous price is null or 0 there is no baseline, so `delta` and `pct_change` are 0.
    """
    old_price = col("previous.price")
    changes = observations.withColumns(
        {
            "old_price": old_price,
            "delta": when(old_price != 0, col("price") - old_price)
            .otherwise(0)
            .cast("decimal(11,2)"),
            "pct_change": coalesce(
                percent_change(old_price, "price"), lit(0).cast(PERCENT)
            ),
            "stock_alert": stock_alert(col("previous.in_stock"), col("in_stock")),
        }
    )
    return changes.withColumn(
        "price_alert", price_alert(col("pct_change"), thresholds)
    ).drop("previous")


def build_alert_rows(changes: DataFrame) -> DataFrame:
    """Explode each classified change into up to two alerts. Stock alerts have both prices and a `pct_change` of 0."""
    alert_structs = array(
        struct(col("price_alert").alias("alert_type"), "pct_change"),
        struct(
            col("stock_alert").alias("alert_type"),
            lit(0).cast(PERCENT).alias("pct_change"),
        ),
    )
    alerts = changes.select(
        *SERIES_KEY, "scraped_at", "old_price", "price", inline(alert_structs)
    )
    return alerts.filter(col("alert_type").isNotNull()).select(
        *SERIES_KEY,
        col("scraped_at").alias("created_at"),
        "alert_type",
        "old_price",
        col("price").alias("new_price"),
        "pct_change",
    )


def classify_history(
    prices: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each dated observation with the previous one in its series."""
    return classify_changes(
        with_previous(filter_dated(prices), "price", "in_stock"), thresholds
    )


def detect_alerts(
    prices: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all alerts for a price history. The first observation of a series never triggers one."""
    return build_alert_rows(classify_history(prices, thresholds))
