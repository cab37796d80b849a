"""Price aggregates by product, period, category and competitor. All pre-aggregate before shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    trunc,
    try_divide,
    try_multiply,
    try_sum,
)

from shelftide.analytics.lookups import with_category, with_competitor, with_product
from shelftide.functions.dates import day_of, year_week
from shelftide.functions.money import mean_price
from shelftide.operators.series import filter_dated
from shelftide.schemas import SERIES_KEY

# Relative rank error is at most 1 / accuracy; distinct counts have a standard error of about 0.8%.
QUANTILE_ACCURACY = 1_000
SKETCH_PRECISION = 14


def daily_avg_price(prices: DataFrame) -> DataFrame:
    """Compute the mean price per product and day across competitors. Null timestamps group under a null date."""
    return prices.groupBy("product_id", day_of("scraped_at").alias("scrape_date")).agg(
        mean_price(F.sum("price"), F.count("*")).alias("avg_price"),
        F.count("*").alias("observation_count"),
    )


def weekly_avg_price(daily_averages: DataFrame) -> DataFrame:
    """Average the output of `daily_avg_price` per product and week, weighting each day equally."""
    by_week = daily_averages.groupBy(
        "product_id", year_week("scrape_date").alias("scrape_week")
    )
    return by_week.agg(avg("avg_price").alias("avg_weekly_price"))


def price_gap(prices: DataFrame) -> DataFrame:
    """Compute each product's all-time price range. `percentage_gap` is null if the lowest price is 0."""
    price_ranges = prices.groupBy("product_id").agg(
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")
    )
    gap = col("highest_price") - col("lowest_price")
    gap_pct = try_divide(gap.cast("double"), col("lowest_price").cast("double")) * 100
    return price_ranges.withColumns({"absolute_gap": gap, "percentage_gap": gap_pct})


def population_stddev(price: Column) -> Column:
    """Compute the population standard deviation from exact sums, so identical sets of prices tie exactly.

    Falls back to floating point on decimal overflow.
    """
    count, price_sum = F.count(price), F.sum(price)
    numerator = try_multiply(try_sum(price * price), count) - try_multiply(
        price_sum, price_sum
    )
    return coalesce(sqrt(numerator.cast("double") / F.pow(count, 2)), stddev_pop(price))


def most_volatile_products(
    prices: DataFrame, top: int = 10, count_threshold: int = 10
) -> DataFrame:
    """Return the `top` products by price volatility among those with more than `count_threshold` observations."""
    volatility = prices.groupBy("product_id").agg(
        population_stddev(col("price")).alias("price_volatility"),
        F.count("*").alias("observation_count"),
    )
    eligible = volatility.filter(col("observation_count") > count_threshold)
    return eligible.orderBy(desc("price_volatility"), "product_id").limit(top)


def _cube_level(first_label: str, second_label: str) -> Column:
    """Map the grouping id of a two-column cube to an aggregation level label."""
    return lit(["both", first_label, second_label, "total"])[
        grouping_id().cast("int")
    ].alias("level")


def kpi_cube(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    competitors: DataFrame,
) -> DataFrame:
    """Compute the dashboard's price KPIs by category, by competitor, by both and overall."""
    per_series = prices.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("rows"), F.sum("price").alias("price_sum")
    )
    enriched = with_product(
        per_series, with_category(products, categories), "category AS category_name"
    )
    cube = with_competitor(enriched, competitors, "inner").cube(
        "category_name", "competitor_name"
    )
    return cube.agg(
        _cube_level("category", "competitor"),
        F.sum("rows").alias("observation_count"),
        count_distinct("product_id").alias("priced_products"),
        mean_price(F.sum("price_sum"), F.sum("rows")).alias("avg_price"),
    ).select(
        "level",
        "category_name",
        "competitor_name",
        "observation_count",
        "priced_products",
        "avg_price",
    )


def approx_price_quartiles(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate price quartiles per category using mergeable sketches, avoiding a full sort."""
    quartiles = percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    aliases = ["q1_price", "median_price", "q3_price"]
    return (
        with_product(prices, products, "category_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("observation_count"),
            *(quartiles[i].alias(name) for i, name in enumerate(aliases)),
        )
    )


def approx_distinct_products(prices: DataFrame) -> DataFrame:
    """Estimate distinct product counts by competitor, by month, by both and overall.

    Builds one HyperLogLog sketch per competitor and month, then merges the sketches for the coarser levels.
    """
    grouped = filter_dated(prices).groupBy(
        "competitor_id", trunc(day_of("scraped_at"), "month").alias("month_start")
    )
    sketches = grouped.agg(
        F.count("*").alias("rows"),
        hll_sketch_agg("product_id", SKETCH_PRECISION).alias("seen"),
    )
    return (
        sketches.cube("competitor_id", "month_start")
        .agg(
            _cube_level("competitor", "month"),
            F.sum("rows").alias("observation_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("distinct_products"),
        )
        .select(
            "level",
            "competitor_id",
            "month_start",
            "observation_count",
            "distinct_products",
        )
    )
