"""Queries for dashboard KPIs, filter options, charts and tables. Filter the inputs to filter the results.

Prices may be raw observations or rollup rows, which are weighted by their `observation_count`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
)

from shelftide.analytics.lookups import with_category, with_competitor, with_product
from shelftide.functions.dates import day_of
from shelftide.functions.money import mean_price, to_cents
from shelftide.operators.ordered import (
    OrderedGroups,
    sum_before,
    total,
    with_row_number,
)
from shelftide.operators.rows import union_all
from shelftide.sources.scratch import materialize


def _observation_weight(prices: DataFrame) -> Column:
    return col("observation_count") if "observation_count" in prices.columns else lit(1)


def headline_figures(
    products: DataFrame, prices: DataFrame, alerts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row of KPIs: product count, mean price (0 if none), price drops on `as_of` and total alerts."""
    sums = [
        F.sum(_observation_weight(prices)).alias("rows"),
        F.sum(col("price") * _observation_weight(prices)).alias("price_sum"),
    ]
    per_product = prices.groupBy("product_id").agg(*sums)
    avg_price = coalesce(mean_price(F.sum("price_sum"), F.sum("rows")), lit(0.0))
    is_drop_today = (col("alert_type") == "price_drop") & (
        day_of("created_at") == as_of
    )
    kpis = union_all(
        [
            products.agg(count("*").alias("total_products")),
            with_product(per_product, products).agg(avg_price.alias("avg_price")),
            alerts.agg(
                count_if(is_drop_today).alias("price_drops_today"),
                count("*").alias("active_alerts"),
            ),
        ]
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def filter_options(
    products: DataFrame,
    categories: DataFrame,
    prices: DataFrame,
    competitors: DataFrame,
) -> DataFrame:
    """Return the distinct names per filter facet: categories with products, competitors with prices, all products."""

    def filter_referenced(
        parents: DataFrame, children: DataFrame, foreign_key: str
    ) -> DataFrame:
        return parents.join(
            children.select(col(foreign_key).alias("id")).distinct(), "id", "left_semi"
        )

    facets = {
        "category": filter_referenced(categories, products, "category_id"),
        "competitor": filter_referenced(competitors, prices, "competitor_id"),
        "product": products,
    }
    return union_all(
        df.select(lit(facet).alias("facet"), col("name").alias("value"))
        for facet, df in facets.items()
    ).distinct()


def category_distribution(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by descending product count, with each one's share of all categorized products."""
    counts_by_id = products.groupBy("category_id").agg(count("*").alias("rows"))
    categorized = with_category(counts_by_id, categories).filter(
        col("category").isNotNull()
    )
    counts = materialize(
        categorized.groupBy("category").agg(F.sum("rows").alias("product_count"))
    )
    by_count_desc = OrderedGroups(counts, [], [-col("product_count"), "category"])
    return by_count_desc.annotate(
        larger=sum_before(lit(1)), catalog=total("product_count")
    ).select(
        "category",
        "product_count",
        (col("product_count") / col("catalog")).alias("product_share"),
        (col("larger") + 1).cast("int").alias("position"),
    )


def price_histogram(prices: DataFrame, bins: int = 30) -> DataFrame:
    """Count observations in equal-width price bins, including empty bins.

    A price on the edge between two bins goes to the upper one. Binning uses integer cents because
    floating-point error would misassign such prices.
    """
    min_cents, max_cents = prices.agg(
        to_cents(F.min("price")), to_cents(F.max("price"))
    ).first()
    if min_cents is None:
        min_cents, max_cents, bins = 0, 0, 0
    elif min_cents == max_cents:
        bins = 1
    range_cents = max_cents - min_cents
    bin_index = call_function(
        "div", (to_cents("price") - min_cents) * bins, lit(max(range_cents, 1))
    )
    counts = prices.groupBy(least(bin_index + 1, lit(bins)).alias("id")).agg(
        F.sum(_observation_weight(prices)).alias("count")
    )

    def compute_bin_edge(edge_index: Column) -> Column:
        return (min_cents + edge_index * range_cents / max(bins, 1)) / 100

    return (
        prices.sparkSession.range(1, bins + 1)
        .join(counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            compute_bin_edge(col("id") - 1).alias("bin_start"),
            compute_bin_edge(col("id")).alias("bin_end"),
            coalesce("count", lit(0)).alias("observation_count"),
        )
    )


def competitor_comparison(
    prices: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Return the latest price and stock status per product and competitor, ranked by ascending price.

    Each column takes its latest non-null value independently, so values may come from different rows.
    Rows with a null timestamp are treated as the latest, ordered by id.
    """
    sort_key = struct(col("scraped_at").isNull(), "scraped_at", "id")

    def last_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), sort_key)).alias(
            col_name
        )

    latest = (
        with_competitor(prices, competitors, "inner")
        .groupBy("product_id", "competitor_name")
        .agg(
            last_non_null("price"),
            last_non_null("in_stock"),
            F.max("scraped_at").alias("scraped_at"),
        )
    )
    comparison = with_product(latest, products, "name AS product_name").select(
        "product_id",
        "competitor_name",
        "product_name",
        "price",
        "in_stock",
        "scraped_at",
    )
    return with_row_number(
        materialize(comparison), "position", ["price", "product_id", "competitor_name"]
    )


def _rank_by_recency(df: DataFrame, time_col: str) -> DataFrame:
    """Add a `position` row number ordered by timestamp, then id, both descending. Null timestamps sort last."""
    ranked = OrderedGroups(df, [], [time_col, "id"]).annotate(
        _older=sum_before(lit(1)), _all=total(lit(1))
    )
    position = (col("_all") - col("_older")).alias("position")
    return ranked.select("id", position, *(name for name in df.columns if name != "id"))


def alerts_feed(alerts: DataFrame) -> DataFrame:
    """Return all alerts with a `position` column ranking them newest first."""
    return _rank_by_recency(alerts, "created_at")


def run_history(runs: DataFrame) -> DataFrame:
    """Return all logged runs with a `position` column ranking them newest first."""
    return _rank_by_recency(runs, "started_at")
