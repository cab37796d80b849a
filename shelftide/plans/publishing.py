"""Scheduled jobs that publish reports and dashboard panels.

Each job reads a single snapshot of the tables and replaces its previous outputs in one atomic
commit. Each output is written to its own folder in the output store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from shelftide.analytics import aggregates, dashboard, history, lookups, market, spells
from shelftide.analytics.lookups import Selection
from shelftide.matching.codes import group_products_by_code
from shelftide.operators.rows import union_all
from shelftide.plans.rollups import PRICE_LEVELS
from shelftide.schemas import CORE_TABLES
from shelftide.session import map_concurrently, run_concurrently
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import TableProvider


def _build_replace_writes(
    output: Store, builders: Mapping[str, Callable[[], DataFrame]]
) -> list[Write]:
    return map_concurrently(
        output.spark, lambda name: Write("replace", name, builders[name]()), builders
    )


def _publish(output: Store, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
    output.commit(*_build_replace_writes(output, builders))


def _price_report_builders(
    tables: TableProvider, as_of: date
) -> dict[str, Callable[[], DataFrame]]:
    prices, products, categories = map(
        tables.read, ["price_history", "products", "categories"]
    )
    # Seven reports share these two DataFrames, so materialize them to partition and sort the series only once.
    windowed = history.with_price_window_metrics(
        prices.select(*history.PRICE_POINT_COLUMNS, "in_stock"),
        streak=spells.streak_key(),
    )
    points, daily = map_concurrently(
        tables.spark, materialize, [windowed, aggregates.daily_avg_price(prices)]
    )
    return {
        "price_changes": lambda: points.select(
            *history.PRICE_POINT_COLUMNS, "previous_price", "price_diff"
        ),
        "next_price": lambda: points.select(*history.PRICE_POINT_COLUMNS, "next_price"),
        "competitor_price_rank": lambda: history.competitor_price_rank(prices),
        "top_price_drops": lambda: history.top_price_drops(points),
        "price_quartiles": lambda: history.price_quartiles(prices, products),
        "rolling_price_averages": lambda: points.select(
            *history.PRICE_POINT_COLUMNS, "rolling_7d_avg", "rolling_30d_avg"
        ),
        "out_of_stock_streaks": lambda: spells.aggregate_streaks(points),
        "daily_avg_price": lambda: daily,
        "weekly_avg_price": lambda: aggregates.weekly_avg_price(daily),
        "price_gap": lambda: aggregates.price_gap(prices),
        "most_volatile_products": lambda: aggregates.most_volatile_products(prices),
        "daily_price_timeline": lambda: history.daily_price_timeline(prices, as_of),
        "latest_prices": lambda: lookups.latest_prices(prices),
        "product_summary": lambda: lookups.product_summary(
            products, categories, prices
        ),
    }


def publish_reports(tables: TableProvider, output: Store, as_of: date) -> DataFrame:
    """Publish the fourteen price reports and return the row count and distinct product count of each."""
    with scratch_scope():
        builders = _price_report_builders(tables, as_of)
        _publish(output, builders)
    return union_all(
        output.read(name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            count_distinct("product_id").alias("product_count"),
        )
        for name in builders
    )


def refresh_dashboard(
    tables: TableProvider,
    output: Store,
    selections: Mapping[str, Selection],
    as_of: date,
) -> DataFrame:
    """Publish the unfiltered panels and the headline KPIs for each selection, and return the KPIs.

    All price metrics come from a rollup published in the same commit. When the source is a store, only the months
    of price history that changed since the last refresh are read, in a single scan.
    """
    competitors, categories, products, _, alerts, scrape_runs = map(
        tables.read, CORE_TABLES
    )

    def build_headline_kpis(name: str, selection: Selection) -> DataFrame:
        selected_products = selection.products(products, categories)
        kpis = dashboard.headline_figures(
            selected_products, selection.prices(rollup.rows, competitors), alerts, as_of
        )
        return kpis.select(lit(name).alias("selection"), "*")

    non_price_builders = {
        "category_distribution": lambda: dashboard.category_distribution(
            products, categories
        ),
        "alerts_feed": lambda: dashboard.alerts_feed(alerts),
        "run_history": lambda: dashboard.run_history(scrape_runs),
    }
    price_builders = {
        "headline_figures": lambda: union_all(
            build_headline_kpis(*entry) for entry in selections.items()
        ),
        "filter_options": lambda: dashboard.filter_options(
            products, categories, rollup.rows, competitors
        ),
        "price_histogram": lambda: dashboard.price_histogram(rollup.rows),
        "competitor_comparison": lambda: dashboard.competitor_comparison(
            rollup.rows, products, competitors
        ),
    }
    with scratch_scope():
        rollup, writes = run_concurrently(
            output.spark,
            lambda: PRICE_LEVELS.prepare(tables, output),
            lambda: _build_replace_writes(output, non_price_builders),
        )
        output.commit(
            *rollup.writes,
            *writes,
            *_build_replace_writes(output, price_builders),
            notes=rollup.notes,
        )
    return output.read("headline_figures")


def refresh_filtered_panels(
    tables: TableProvider,
    output: Store,
    selection: Selection,
    product_name: str,
    pattern: str,
) -> dict[str, DataFrame]:
    """Publish the five filtered panels as `filtered_<panel>` and return them keyed by panel name.

    Within the selection, the trend shows the product named `product_name` and the explorer shows matches for `pattern`.
    """
    competitors, categories, products, prices, *_ = map(tables.read, CORE_TABLES)
    with scratch_scope():
        products = materialize(
            selection.products(products, categories).select(*products.columns)
        )
        prices = materialize(
            lookups.with_product(selection.prices(prices, competitors), products)
        )
        builders = {
            "product_price_series": lambda: lookups.product_price_series(
                products, prices, competitors, product_name
            ),
            "price_histogram": lambda: dashboard.price_histogram(prices),
            "category_distribution": lambda: dashboard.category_distribution(
                products, categories
            ),
            "competitor_comparison": lambda: dashboard.competitor_comparison(
                prices, products, competitors
            ),
            "product_explorer": lambda: lookups.explore_products(
                products, categories, pattern
            ),
        }
        _publish(
            output,
            {f"filtered_{panel}": builder for panel, builder in builders.items()},
        )
    return {panel: output.read(f"filtered_{panel}") for panel in builders}


def publish_article_prices(tables: TableProvider, output: Store) -> DataFrame:
    """Publish the product-to-article mapping as `product_articles` and each article's offers as `article_prices`."""
    products, prices = map(tables.read, ["products", "price_history"])
    with scratch_scope():
        articles = materialize(group_products_by_code(products))
        offers = market.article_offers(prices, articles)
        output.commit(
            Write("replace", "product_articles", articles),
            Write("replace", "article_prices", offers),
        )
    return output.read("article_prices")


def expose_as_views(output: Store, database: str) -> None:
    """Create or replace a catalog view over each published table's current folder, giving tools a stable name."""
    for name in set(output.table_names()) - {PRICE_LEVELS.table}:
        (folder,) = output.locate(name)["folders"]
        relation = "parquet.`" + folder.replace("`", "``") + "`"
        output.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {relation}"
        )
