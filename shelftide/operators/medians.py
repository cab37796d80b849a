"""Exact medians computed without holding all of a product's prices in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelftide.operators.ordered import OrderedGroups, sum_before, total
from shelftide.sources.scratch import materialize


def median_prices(prices: DataFrame) -> DataFrame:
    """Return each product's `median_price`, as an exact decimal, and its `observation_count`.

    Prices repeat often, so they are aggregated into counts and the median is located from the cumulative count.
    """
    counts = materialize(
        prices.groupBy("product_id", "price").agg(count("*").alias("rows"))
    )
    cumulative_counts = OrderedGroups(counts, ["product_id"], ["price"]).annotate(
        below=sum_before("rows"), observation_count=total("rows")
    )
    # The midpoint falls either within one price's rank range or exactly on the boundary between two.
    spans_midpoint = col("observation_count").between(
        2 * col("below"), 2 * (col("below") + col("rows"))
    )
    median = ((F.min("price") + F.max("price")) / 2).cast("decimal(11,3)")
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy("product_id", "observation_count")
        .agg(median.alias("median_price"))
    )


def typical_prices(prices: DataFrame) -> DataFrame:
    """Return each product's `typical_price`, the median of its positive prices."""
    medians = median_prices(prices.filter(col("price") > 0))
    return medians.select(
        "product_id", col("median_price").cast("double").alias("typical_price")
    )
