"""Competitor price comparisons and market analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    dense_rank,
    exp,
    explode,
    first,
    get,
    lag,
    lit,
    log,
    sequence,
    sort_array,
    struct,
    when,
)

from shelftide.analytics.lookups import with_product
from shelftide.functions.dates import day_of, week_start
from shelftide.functions.money import mean_price
from shelftide.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, is_drop
from shelftide.operators.graphs import pagerank
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.rows import union_all
from shelftide.operators.series import (
    TIME_ORDER,
    filter_dated,
    order_series_by_time,
    get_latest_observations,
    get_latest_values,
    filter_positive_prices,
)
from shelftide.operators.tiles import tiled_join
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize


def current_best_offer(prices: DataFrame) -> DataFrame:
    """Return each product's cheapest current in-stock offer, with the second-lowest and highest prices."""
    offers = get_latest_values(prices, "price", "in_stock").filter(
        col("in_stock") & (col("price") > 0)
    )
    # The collected list is bounded: a product has at most one offer per competitor.
    sorted_offers = sort_array(collect_list(struct("price", "competitor_id")))
    return offers.groupBy("product_id").agg(
        sorted_offers[0]["competitor_id"].alias("best_competitor_id"),
        sorted_offers[0]["price"].alias("best_price"),
        get(sorted_offers, 1)["price"].alias("runner_up_price"),
        F.max("price").alias("highest_price"),
        count("*").alias("offer_count"),
    )


def competitor_price_index(prices: DataFrame) -> DataFrame:
    """Compute each competitor's daily price index (market = 100) over products with multiple sellers."""
    by_day = filter_positive_prices(prices).groupBy(
        *SERIES_KEY, day_of("scraped_at").alias("scrape_date")
    )
    daily_prices = by_day.agg(mean_price(F.sum("price"), count("*")).alias("own"))
    window = Window.partitionBy("product_id", "scrape_date")
    with_market = daily_prices.withColumns(
        {"market": avg("own").over(window), "sellers": count("*").over(window)}
    )
    return (
        with_market.filter(col("sellers") >= 2)
        .groupBy("competitor_id", "scrape_date")
        .agg(
            count("*").alias("products_compared"),
            (100 * avg(col("own") / col("market"))).alias("price_index"),
        )
    )


def article_offers(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Rank competitors by their cheapest current offer for each article.

    `articles` maps each `product_id` to a `group_id`. Only in-stock offers with a positive price count.
    """
    offers = get_latest_observations(prices, "price", "in_stock").filter(
        col("in_stock") & (col("price") > 0)
    )
    cheapest = F.min(struct("price", "product_id", "scraped_at")).alias("offer")
    per_competitor = offers.join(articles, "product_id").groupBy(
        "group_id", "competitor_id"
    )
    per_competitor = per_competitor.agg(cheapest, count("*").alias("offer_count"))
    # Each window partition has one row per competitor, regardless of the article's listing count.
    price = col("offer.price")
    price_window = Window.partitionBy("group_id").orderBy("offer.price")
    best_price = first(price).over(price_window)
    return per_competitor.select(
        "group_id",
        "competitor_id",
        "offer.product_id",
        "offer.price",
        "offer.scraped_at",
        "offer_count",
        best_price.alias("best_price"),
        dense_rank().over(price_window).alias("price_rank"),
        ((price - best_price).cast("double") / best_price * 100).alias("premium_pct"),
    )


def assortment_overlap(prices: DataFrame) -> DataFrame:
    """Count the shared products of each ordered pair of competitors, and how often each is cheaper."""
    offers = materialize(
        get_latest_observations(filter_positive_prices(prices), "price").select(
            *SERIES_KEY, "price"
        )
    )
    # One offer per product and competitor bounds the self-join; pairs are aggregated before being shuffled.
    rivals = offers.selectExpr(
        "product_id", "competitor_id AS rival_id", "price AS rival_price"
    )
    pairs = offers.join(rivals, "product_id").filter(
        col("competitor_id") != col("rival_id")
    )
    price_diff = col("price") - col("rival_price")
    pair_counts = pairs.groupBy("competitor_id", "rival_id").agg(
        count("*").alias("shared_products"),
        count_if(price_diff < 0).alias("cheaper_products"),
        count_if(price_diff == 0).alias("tied_products"),
        count_if(price_diff > 0).alias("dearer_products"),
    )
    assortment_sizes = offers.groupBy("competitor_id").count()
    with_own_size = pair_counts.join(
        assortment_sizes.toDF("competitor_id", "own"), "competitor_id"
    )
    return with_own_size.join(
        assortment_sizes.toDF("rival_id", "rival"), "rival_id"
    ).select(
        *pair_counts.columns,
        (col("rival") - col("shared_products")).alias("rival_only_products"),
        (col("shared_products") / col("own")).alias("overlap_share"),
    )


def category_inflation(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chained weekly price index per category from series priced in consecutive weeks.

    Each week's ratio is the geometric mean of those series' ratios, so added and removed listings
    do not affect it. Both windows run over weekly aggregates, so neither grows with scrape frequency.
    """
    weekly = filter_positive_prices(prices).groupBy(
        *SERIES_KEY, week_start(day_of("scraped_at")).alias("week_start")
    )
    weekly = weekly.agg(mean_price(F.sum("price"), count("*")).alias("price"))
    prev = lag(struct("week_start", "price")).over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    )
    log_growth = when(
        datediff("week_start", prev["week_start"]) == 7,
        log(col("price") / prev["price"]),
    )
    per_category = with_product(
        weekly.withColumn("growth", log_growth), products, "category_id"
    )
    per_category = per_category.groupBy("category_id", "week_start").agg(
        count("*").alias("series_count"),
        count("growth").alias("matched_series"),
        avg("growth").alias("growth"),
    )
    cum_growth = coalesce(
        F.sum("growth").over(Window.partitionBy("category_id").orderBy("week_start")),
        lit(0),
    )
    return per_category.withColumns(
        {"weekly_ratio": exp("growth"), "price_index": 100 * exp(cum_growth)}
    ).drop("growth")


def undercut_events(prices: DataFrame) -> DataFrame:
    """Find price cuts that take a competitor below all its rivals when it was not already the sole cheapest.

    The history is first filtered to price changes. Each cut then does an as-of lookup in the series
    of every rival whose minimum price is at or below the pre-cut price, so the work is partitioned
    by series and time rather than by product.
    """
    lagged = order_series_by_time(filter_positive_prices(prices)).annotate(
        previous_price=previous("price")
    )
    changes = lagged.filter(~col("price").eqNullSafe(col("previous_price")))
    changes = materialize(
        changes.select(*SERIES_KEY, *TIME_ORDER, "price", "previous_price")
    )
    rivals = materialize(
        changes.groupBy(*SERIES_KEY).agg(
            F.min("scraped_at").alias("since"), F.min("price").alias("floor")
        )
    )

    cuts = changes.filter(col("price") < col("previous_price")).select(
        "product_id",
        *TIME_ORDER,
        struct("competitor_id", "price", "previous_price").alias("cut"),
    )
    lookups = tiled_join(cuts, rivals, "product_id").filter(
        (col("competitor_id") != col("cut.competitor_id"))
        & (col("since") < col("scraped_at"))
        & (col("floor") <= col("cut.previous_price"))
    )
    timeline = materialize(
        union_all([changes.drop("previous_price"), lookups.drop("since", "floor")])
    )
    lookups_first_order = ["scraped_at", col("cut").isNull(), "id"]
    with_rival_price = OrderedGroups(
        timeline, SERIES_KEY, lookups_first_order
    ).annotate(rival_price=previous("price"))
    cheapest = (
        with_rival_price.filter(col("cut").isNotNull())
        .groupBy("product_id", *TIME_ORDER, "cut")
        .agg(
            F.min(
                struct("rival_price", col("competitor_id").alias("rival_competitor_id"))
            ).alias("rival")
        )
        .select(
            "product_id",
            "cut.competitor_id",
            "scraped_at",
            "cut.price",
            "cut.previous_price",
            "rival.*",
        )
    )
    return cheapest.filter(
        (col("price") < col("rival_price"))
        & (col("rival_price") <= col("previous_price"))
    )


def follow_counts(
    prices: DataFrame,
    competitors: DataFrame,
    within_days: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count the `times` a `follower_id` dropped a product's price 1 to `within_days` days after a `leader_id`.

    Drops are deduplicated by product, competitor and day, so the number of competitors bounds the
    rows per join key, regardless of scrape frequency.
    """
    lagged = order_series_by_time(filter_dated(prices)).annotate(
        old_price=previous("price")
    )
    drops = materialize(
        lagged.filter(is_drop(col("old_price"), col("price"), thresholds))
        .select(*SERIES_KEY, day_of("scraped_at").alias("day"))
        .distinct()
        .join(
            competitors.selectExpr("id AS competitor_id"), "competitor_id", "left_semi"
        )
    )
    days_after = explode(
        sequence(date_add("day", 1), date_add("day", within_days))
    ).alias("day")
    leader_drops = drops.select(
        "product_id", col("competitor_id").alias("leader_id"), days_after
    )
    matched_drops = leader_drops.join(
        drops.withColumnRenamed("competitor_id", "follower_id"), ["product_id", "day"]
    )
    pairs = matched_drops.filter(col("leader_id") != col("follower_id")).groupBy(
        "leader_id", "follower_id"
    )
    return pairs.agg(count("*").alias("times"))


def price_leader_scores(prices: DataFrame, competitors: DataFrame) -> DataFrame:
    """Score price leadership with PageRank on the follower graph, so followers that also lead weigh more."""
    pair_counts = materialize(follow_counts(prices, competitors))
    edges = pair_counts.selectExpr(
        "follower_id AS source", "leader_id AS target", "times AS weight"
    )
    scores = pagerank(competitors.selectExpr("id AS node"), edges)
    for id_column, count_column in {
        "leader_id": "times_followed",
        "follower_id": "times_following",
    }.items():
        counts = pair_counts.groupBy(col(id_column).alias("node")).agg(
            F.sum("times").alias(count_column)
        )
        scores = scores.join(counts, "node", "left").fillna({count_column: 0})
    return scores.selectExpr(
        "node AS competitor_id",
        "times_followed",
        "times_following",
        "score AS leader_score",
    )
