"""Tests for report edge cases and parameters. Full results are compared in test_queries."""

from collections import defaultdict

import pytest
from pyspark.errors import ParseException

from shelftide.analytics import (
    aggregates,
    attribute_paths,
    attributes,
    dashboard,
    history,
    lookups,
    recovery,
    spells,
)
from shelftide.analytics.lookups import ALL, Selection
from shelftide.analytics.statements import run_statement
from shelftide.queries import history as history_queries
from tests.support import day, run_sql, make_price_series, table, collect_values


def test_weekly_average_weights_days_equally(spark):
    prices = table(
        spark,
        "price_history",
        make_price_series([10, 20, 30], scraped_at=[day(3), day(3.5), day(4)]),
    )
    assert (
        aggregates.weekly_avg_price(aggregates.daily_avg_price(prices))
        .first()
        .avg_weekly_price
        == 22.5
    )


def test_volatility_requires_more_than_ten_prices_and_is_order_independent(spark):
    prices = [0.1, 0.7, 19.99, 3.3, 1234.56, 0.2, 7.07, 88.8, 0.3, 5.55, 42.42]
    rows = [
        *make_price_series(prices, 3),
        *make_price_series(prices[::-1], 2),
        *make_price_series(sorted(prices), 4),
        *make_price_series([0, 9999] * 5, 1),
    ]
    ranked = aggregates.most_volatile_products(
        table(spark, "price_history", rows), top=2
    ).collect()
    assert [row.product_id for row in ranked] == [2, 3]
    assert ranked[0].price_volatility == ranked[1].price_volatility


def test_higher_id_is_latest_when_timestamps_tie(spark, awkward):
    prices = table(
        spark,
        "price_history",
        make_price_series([5, 7, 6], scraped_at=[day(0)] * 3, id=[1, 3, 2]),
    )
    comparison = dashboard.competitor_comparison(
        prices, awkward.read("products"), awkward.read("competitors")
    )
    assert (
        history.competitor_price_rank(prices).first().price
        == comparison.first().price
        == 7
    )
    assert collect_values(history.price_changes(prices), "previous_price", by="id") == [
        None,
        5,
        6,
    ]


def test_streaks_end_at_their_last_observation(spark):
    prices = table(
        spark,
        "price_history",
        make_price_series([5] * 5, in_stock=[True, False, False, True, False]),
    )
    streaks = spells.out_of_stock_streaks(prices)
    assert collect_values(
        streaks, "consecutive_events", "status_ended_at", by="first_id"
    ) == [(2, day(2)), (1, day(4))]


def test_category_with_fewer_than_four_prices_uses_lowest_quartiles(spark):
    products = table(spark, "products", [dict(sku="A", name="a")])
    quartiles = history.price_quartiles(
        table(spark, "price_history", make_price_series([9, 8, 7])), products
    )
    assert collect_values(quartiles, "price_quartile", by="price") == [1, 2, 3]


def test_timeline_includes_all_dates_for_series_starting_after_date_range(spark):
    timeline = history.daily_price_timeline(
        table(spark, "price_history", make_price_series([5])), day(-9).date()
    )
    assert (
        collect_values(timeline, "observation_count", "price", by="calendar_date")
        == [(0, None)] * 31
    )


def test_detects_price_recovery_across_many_segments(spark, tiny_segments):
    prices = [100, 90, *[89] * 30, 40, *[50] * 30, 95, *[94] * 30, 100, 10, *[9] * 30]
    drops = recovery.price_drop_recovery(
        table(spark, "price_history", make_price_series(prices))
    )
    assert collect_values(
        drops,
        "old_price",
        "recovered_at",
        "lowest_price",
        "low_observations",
        by="dropped_at",
    ) == [
        (100, day(94), 40, 93),
        (89, day(63), 40, 31),
        (100, None, 9, 31),
        (10, None, 9, 30),
    ]


@pytest.mark.parametrize(
    ("prices", "counts"),
    [
        ([], []),
        ([7, 7], [2]),
        ([0, 0.1, 0.19, 0.2, 0.3], [1, 2, 2]),
        ([0, 3], [1, 0, 1]),
    ],
)
def test_histogram_edge_cases(spark, prices, counts):
    histogram = dashboard.price_histogram(
        table(spark, "price_history", make_price_series(prices)), bins=3
    )
    assert collect_values(histogram, "observation_count", by="bin") == counts


def test_selecting_all_disables_filter_and_empty_selection_returns_no_rows(
    awkward, awkward_dir
):
    tables = [
        awkward.read(name)
        for name in ("price_history", "products", "categories", "competitors")
    ]
    known_product_prices = run_sql(
        awkward_dir, "FROM price_history WHERE product_id IN (SELECT id FROM products)"
    )
    assert lookups.filtered_prices(
        *tables, Selection(["Audio Gear", ALL])
    ).count() == len(known_product_prices)
    assert lookups.filtered_prices(*tables, Selection(categories=[])).isEmpty()
    assert lookups.filtered_prices(*tables, Selection(competitors=[])).isEmpty()


def test_empty_search_returns_all_products_and_unknown_name_returns_no_series(awkward):
    products = awkward.read("products")
    assert (
        lookups.search_products(products, awkward.read("categories"), "").count()
        == products.count()
    )
    assert lookups.product_price_series(
        products, *map(awkward.read, ["price_history", "competitors"]), "?"
    ).isEmpty()


def test_value_search_matches_wildcards_in_deeply_nested_json(spark):
    nested_json = "[" * 300 + '"Apple Blossom"' + "]" * 300
    products = table(
        spark,
        "products",
        [dict(attributes=text) for text in (nested_json, '{"Apple": "pineapple"}')],
    )
    matches = attribute_paths.search_values(products, "A_ple%")
    assert collect_values(matches, "id", "path", by="id") == [(1, "$" + "[0]" * 300)]


def test_name_pagination_respects_page_size_and_sort_order(spark):
    products = table(
        spark, "products", [dict(name=name, category_id=1) for name in "ébaZa"]
    )
    pages = attributes.category_name_pages(
        products, table(spark, "categories", [dict(name="All")]), page_size=2
    )
    assert collect_values(pages, "names", by="page") == [["Z", "a"], ["a", "b"], ["é"]]


def test_bound_parameters_prevent_sql_injection(spark, awkward):
    statement = "SELECT '{a}' AS text FROM categories WHERE name = ?;"
    assert (
        run_statement(awkward, statement, ["Children'S Footwear"]).first().text == "{a}"
    )
    assert run_statement(awkward, statement, ["x' OR '1' = '1"]).isEmpty()
    assert not spark.catalog.tableExists("categories")


def test_statements_resolve_views_and_preserve_sort_order(awkward):
    statement = """
        WITH moved AS (SELECT product_id FROM price_changes WHERE price_diff > :step)
        SELECT DISTINCT product_id FROM v_latest_prices WHERE product_id IN (SELECT * FROM moved) ORDER BY 1 DESC
    """
    ids = [
        row.product_id
        for row in run_statement(awkward, statement, {"step": 0}).collect()
    ]
    assert len(ids) > 5 and ids == sorted(ids, reverse=True)


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE products", "INSERT OVERWRITE DIRECTORY 'x' USING csv SELECT 1"],
)
def test_rejects_write_statements(awkward, statement):
    with pytest.raises(ParseException):
        run_statement(awkward, statement)


def test_approximate_quartiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder
):
    prices = defaultdict(list)
    for row in run_sql(
        folder,
        "SELECT category_id, price FROM price_history JOIN products p ON p.id = product_id",
    ):
        prices[row["category_id"]].append(row["price"])
    estimates = history_queries.approx_price_quartiles(spark, folder).collect()
    assert {row.category_id: row.observation_count for row in estimates} == {
        key: len(prices[key]) for key in prices
    }
    for category_id, row_count, *boundaries in estimates:
        for quantile, boundary in zip([0.25, 0.5, 0.75], boundaries):
            assert boundary in prices[category_id]
            assert (
                sum(price < boundary for price in prices[category_id])
                <= (quantile + 0.01) * row_count
            )
            assert (
                sum(price <= boundary for price in prices[category_id])
                >= (quantile - 0.01) * row_count
            )


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    statement = """
        SELECT competitor_id, date_trunc('month', scraped_at)::DATE AS month, count(*), count(DISTINCT product_id)
        FROM price_history WHERE scraped_at IS NOT NULL GROUP BY CUBE (competitor_id, month)
    """
    exact = {
        (competitor_id, month): counts
        for competitor_id, month, *counts in map(
            dict.values, run_sql(folder, statement)
        )
    }
    levels = {
        (True, True): "both",
        (True, False): "competitor",
        (False, True): "month",
        (False, False): "total",
    }
    estimates = history_queries.approx_distinct_products(spark, folder).collect()
    assert len(estimates) == len(exact)
    for level, competitor_id, month, row_count, estimate in estimates:
        assert level == levels[competitor_id is not None, month is not None]
        assert row_count == exact[competitor_id, month][0]
        assert estimate == pytest.approx(
            exact[competitor_id, month][1], rel=0.05, abs=2
        )


def test_approximate_distinct_counts_stay_accurate_at_high_cardinality(spark):
    large_df = spark.range(500_000).selectExpr(
        "id AS product_id", "id % 2 AS competitor_id", "localtimestamp() scraped_at"
    )
    for row in aggregates.approx_distinct_products(large_df).collect():
        assert row.distinct_products == pytest.approx(row.observation_count, rel=0.05)
