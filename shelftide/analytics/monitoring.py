"""Data quality monitoring for feeds, sources, SKUs, price outliers and alert thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelftide.functions import documents, text
from shelftide.functions.dates import timestamp_literal, seconds_between
from shelftide.functions.money import percent_change
from shelftide.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    price_alert,
    stock_alert,
)
from shelftide.operators.medians import median_prices
from shelftide.operators.ordered import OrderedGroups, previous
from shelftide.operators.rows import computed_once, union_all
from shelftide.operators.series import TIME_ORDER, filter_dated, order_series_by_time
from shelftide.schemas import SERIES_KEY
from shelftide.sources.feeds import ADAPTERS, FeedAdapter, explode_feed_items
from shelftide.sources.scratch import materialize


def feed_field_profile(
    payloads: DataFrame, adapters: Mapping[str, FeedAdapter] = ADAPTERS
) -> DataFrame:
    """Profile each source's fields by type, frequency and first and last occurrence to detect schema drift."""
    items = union_all(
        explode_feed_items(payloads, name, adapter)
        for name, adapter in adapters.items()
    )
    # The outer explode emits a row even for an empty item, so counting first rows gives the item count.
    members = items.filter(col("item").isNotNull()).select(
        "source",
        "fetched_at",
        posexplode_outer("item").alias("index", "field", "value"),
    )
    counts = members.groupBy(
        "source", "field", documents.json_type("value").alias("json_type")
    ).agg(
        count("*").alias("item_count"),
        count_if(coalesce("index", lit(0)) == 0).alias("first_members"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
    counts = materialize(counts)
    totals = counts.groupBy("source").agg(F.sum("first_members").alias("items"))
    share = (col("item_count") / col("items")).alias("item_share")
    fields = counts.filter(col("field").isNotNull()).join(totals, "source")
    return fields.select(
        "source",
        "field",
        "json_type",
        "item_count",
        share,
        "first_seen_at",
        "last_seen_at",
    )


def sku_collisions(
    scraped: DataFrame, products: DataFrame, competitors: DataFrame
) -> DataFrame:
    """Find SKUs that collide across sources with the same name prefix. A load would merge their products."""
    scraped_skus = (
        scraped.filter(col("source_id").isNotNull())
        .groupBy(text.sku("source", "source_id").alias("sku"), "source")
        .agg(count_distinct("ingest_seq").alias("records"))
    )
    sources = competitors.selectExpr("id AS source_competitor_id", "name AS source")
    stored_skus = products.join(sources, "source_competitor_id", "left").select(
        "sku", "source", "id"
    )
    by_sku = union_all([scraped_skus, stored_skus]).groupBy("sku")
    return by_sku.agg(
        sort_array(collect_set("source")).alias("sources"),
        coalesce(F.sum("records"), lit(0)).alias("record_count"),
        F.min("id").alias("product_id"),
    ).filter(size("sources") >= 2)


def source_health(
    competitors: DataFrame, runs: DataFrame, prices: DataFrame, stale_before: datetime
) -> DataFrame:
    """Report scrape reliability and the number of stale prices for each competitor."""
    is_completed = col("status") == "completed"
    is_failed = col("status") == "failed"
    duration = when(is_completed, seconds_between("started_at", "completed_at"))
    run_metrics = runs.groupBy("competitor_id").agg(
        count("*").alias("runs"),
        count_if(is_failed).alias("failed_runs"),
        count_if(col("status") == "running").alias("open_runs"),
        try_divide(F.sum(duration).cast("double"), count(duration)).alias(
            "avg_seconds"
        ),
        F.max(when(is_completed, col("started_at"))).alias("last_success_at"),
    )
    run_metrics = materialize(run_metrics)
    is_after_last_success = col("last_success_at").isNull() | (
        col("started_at") > col("last_success_at")
    )
    recent_failures = (
        runs.filter(is_failed)
        .join(run_metrics, "competitor_id")
        .groupBy("competitor_id")
        .agg(count_if(is_after_last_success).alias("failures_since_success"))
    )
    freshness = (
        filter_dated(prices)
        .groupBy(*SERIES_KEY)
        .agg((F.max("scraped_at") < timestamp_literal(stale_before)).alias("stale"))
        .groupBy("competitor_id")
        .agg(
            count("*").alias("tracked_products"),
            count_if("stale").alias("stale_products"),
        )
    )
    health = competitors.selectExpr("id AS competitor_id", "name AS competitor_name")
    for metrics in (run_metrics, recent_failures, freshness):
        health = health.join(metrics, "competitor_id", "left")
    return health.fillna(
        0, [name for name, dtype in health.dtypes if dtype == "bigint"]
    )


def price_outliers(
    prices: DataFrame, factor: float = 5, count_threshold: int = 10
) -> DataFrame:
    """Find prices at least `factor` times above or below their product's median, which suggests a scraping error."""
    has_baseline = (col("observation_count") > count_threshold) & (
        col("median_price") > 0
    )
    medians = materialize(
        median_prices(prices).filter(has_baseline).drop("observation_count")
    )
    price = col("price")
    median = col("median_price")
    ratio = Decimal(str(factor))
    direction = (
        when(price >= median * ratio, "high")
        .when(price * ratio <= median, "low")
        .alias("direction")
    )
    flagged = prices.join(medians, "product_id").select(
        "id", *SERIES_KEY, "scraped_at", "price", median.cast("double"), direction
    )
    return flagged.filter(col("direction").isNotNull())


def alert_threshold_backtest(
    prices: DataFrame, thresholds: Sequence[int] = (1, 2, 5, 10, 20, 50)
) -> DataFrame:
    """Count the alerts each threshold would have raised and the products affected, in a single pass."""
    lagged = order_series_by_time(filter_dated(prices)).annotate(
        old_price=previous("price")
    )
    changes = computed_once(
        lagged.filter(col("price") != col("old_price")),
        pct=percent_change("old_price", "price"),
    )
    scenarios = {
        f"{alert_type}_{index}": (alert_type, pct)
        for alert_type in ("price_drop", "price_increase")
        for index, pct in enumerate(thresholds)
    }
    per_product = changes.groupBy("product_id").agg(
        *(
            count_if(price_alert(col("pct"), Thresholds(pct, pct)) == alert_type).alias(
                name
            )
            for name, (alert_type, pct) in scenarios.items()
        )
    )
    outcomes = (
        struct(
            lit(alert_type).alias("alert_type"),
            lit(pct).alias("threshold_pct"),
            coalesce(F.sum(name), lit(0)).alias("alert_count"),
            count_if(col(name) > 0).alias("product_count"),
        )
        for name, (alert_type, pct) in scenarios.items()
    )
    return per_product.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def alert_revisions(
    history: DataFrame,
    late_rows: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the alerts on stored observations that backfilling `late_rows` would withdraw, add or change.

    Only a stored row that directly follows a late-arriving row gets a new predecessor, so only those
    rows are classified twice.
    """
    late_rows = late_rows.filter(
        col("scraped_at") < history.agg(F.max("scraped_at")).scalar()
    )
    late_rows = materialize(
        late_rows.select(*SERIES_KEY, "scraped_at", "price", "in_stock")
    )
    affected = filter_dated(history).join(
        materialize(late_rows.select(*SERIES_KEY).distinct()),
        list(SERIES_KEY),
        "left_semi",
    )
    timeline = union_all(
        [affected.select(*SERIES_KEY, *TIME_ORDER, "price", "in_stock"), late_rows]
    )
    is_stored = col("id").isNotNull()
    state = struct("price", "in_stock", is_stored.alias("is_stored"))
    # Sample the unjoined inputs for long series to avoid recomputing the semi join.
    ordered = OrderedGroups(
        timeline, SERIES_KEY, TIME_ORDER, shaped_like=union_all([history, late_rows])
    )
    lagged = ordered.annotate(
        before=previous(when(is_stored, state)), after=previous(state)
    )

    def get_alert_types(side: str) -> Column:
        price_alert_type = price_alert(
            percent_change(f"{side}.price", "price"), thresholds
        )
        return array_compact(
            array(
                price_alert_type, stock_alert(col(f"{side}.in_stock"), col("in_stock"))
            )
        )

    def get_old_price(side: str) -> Column:
        return when(
            array_contains(f"raised_{side}", col("alert_type")), col(f"{side}.price")
        )

    alerts = (
        lagged.filter(is_stored & ~col("after.is_stored"))
        .withColumns(
            {
                "raised_before": get_alert_types("before"),
                "raised_after": get_alert_types("after"),
            }
        )
        .withColumn("alert_type", explode(array_union("raised_before", "raised_after")))
    )
    before = get_old_price("before")
    after = get_old_price("after")
    revision = (
        when(after.isNull(), "withdrawn")
        .when(before.isNull(), "added")
        .otherwise("changed")
    )
    return alerts.filter(~before.eqNullSafe(after)).select(
        *SERIES_KEY,
        col("scraped_at").alias("created_at"),
        "alert_type",
        revision.alias("revision"),
        col("price").alias("new_price"),
        before.alias("old_price_before"),
        after.alias("old_price_after"),
    )
