"""Tests for archive, rollup, notification, migration and listing report behavior not covered by full-dataset tests."""

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, ntile

from shelftide.analytics.history import price_quartiles
from shelftide.analytics.listings import discount_checks, lifecycle_events
from shelftide.analytics.lookups import Selection
from shelftide.plans import maintenance, migration, rollups
from shelftide.plans.archive import ARCHIVE_TABLE, archive_history
from shelftide.plans.closing import snapshot_closing_prices
from shelftide.plans.deletion import apply_deletes
from shelftide.plans.loading import load_records
from shelftide.plans.notifications import OUTBOX_TABLE, fill_outbox, notifications
from shelftide.plans.publishing import refresh_dashboard
from shelftide.plans.rollups import MONTHLY_PRICES, monthly_figures
from shelftide.sources.filesystem import Folder
from shelftide.sources.layout import get_folder_month
from shelftide.sources.records import parse_custom_records
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    make_price_series,
    table,
    collect_values,
    write_data_folder,
)


def append(store, **tables):
    store.commit(
        *(
            Write("append", name, table(store.spark, name, rows))
            for name, rows in tables.items()
        )
    )


@pytest.fixture
def shop(store):
    """Seed the store with two products: one priced in January, February and March, one with a null-timestamp price."""
    history = [
        *make_price_series([100, 50, 90], scraped_at=[day(-40), day(-9), day(5)]),
        *make_price_series([7], 2, scraped_at=[None]),
    ]
    products = [dict(sku="ZO-1", name="Lamp"), dict(sku="ZO-2", name="Mug")]
    append(
        store, price_history=history, products=products, competitors=[dict(name="Zo")]
    )
    return store


def test_archived_rows_support_deduplication_upserts_and_cascading_deletes(
    spark, shop, tmp_path
):
    updates = table(
        spark,
        "price_updates",
        make_price_series(
            [1, 2], scraped_at=[day(-40), day(-30)], currency=["EUR"] * 2
        ),
    )
    assert maintenance.insert_prices(shop, updates).count == 1
    assert archive_history(shop, day(9)) == 3
    store = Store(spark, str(tmp_path / "linked")).link(shop)
    assert maintenance.insert_prices(store, updates).count == 0
    assert store.highest_id("price_history") == shop.highest_id("price_history")
    maintenance.upsert_prices(store, updates)
    assert collect_values(
        store.read(ARCHIVE_TABLE), "price", "currency", by="scraped_at"
    ) == [(1, None), (2, "EUR"), (50, None)]
    assert collect_values(store.read("price_history"), "id", by="id") == [3, 4]
    apply_deletes(
        store,
        table(
            spark, "admin_requests", [dict(request_type="delete_product", product_id=1)]
        ),
    )
    assert store.read(ARCHIVE_TABLE).isEmpty()


def test_late_records_use_archive_for_deduplication_and_previous_price(spark, shop):
    archive_history(shop, day(9))
    snapshot_closing_prices(shop, open_days=90)
    late_rows = [
        dict(source="Zo", source_id="1", name="Lamp", price=80.0, scraped_at=day(days))
        for days in (-40, -20)
    ]
    recorded = load_records(
        shop, parse_custom_records(table(spark, "scraped_records", late_rows))
    ).recorded
    assert collect_values(
        recorded, "scraped_at", "old_price", "price_alert", by="sku"
    ) == [(day(-20), 100, "price_drop")]


def months_read(rows):
    return {get_folder_month(path.rpartition("/")[0]) for path in rows.inputFiles()} - {
        None
    }


def test_rollup_refresh_recomputes_only_modified_months(spark, shop, written):
    def refresh_and_get_months_read():
        store = Store(spark, shop.root)
        written_dfs = written(rollups)
        rollup = MONTHLY_PRICES.refresh(store, output)
        assert_same_rows(
            collect_rows(rollup),
            collect_rows(monthly_figures(store.read("price_history"))),
        )
        return [*map(months_read, written_dfs)]

    output = Store(spark, f"{shop.root}-reports")
    assert refresh_and_get_months_read() == [{"2024-01", "2024-02", "2024-03", "none"}]
    shop.compact("price_history")
    assert refresh_and_get_months_read() == [] and output.version == 1
    append(shop, price_history=make_price_series([20], id=[5], scraped_at=[day(-3)]))
    assert refresh_and_get_months_read() == [{"2024-02"}]
    maintenance.upsert_prices(
        shop,
        table(spark, "price_updates", make_price_series([70], scraped_at=[day(-3)])),
    )
    assert refresh_and_get_months_read() == [{"2024-02"}]
    apply_deletes(
        shop,
        table(
            spark, "admin_requests", [dict(request_type="delete_product", product_id=2)]
        ),
    )
    assert (
        refresh_and_get_months_read() == [set()]
        and output.read("monthly_prices").count() == 3
    )


def test_interrupted_refresh_preserves_previous_rollup(spark, shop, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    before = collect_rows(MONTHLY_PRICES.refresh(shop, shop))
    append(shop, price_history=make_price_series([20], id=[5], scraped_at=[day(40)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", raise_interrupted)
        MONTHLY_PRICES.refresh(shop, shop)
    reopened = Store(spark, shop.root)
    assert_same_rows(collect_rows(reopened.read("monthly_prices")), before)
    assert MONTHLY_PRICES.refresh(reopened, reopened).count() == len(before) + 1


def test_dashboard_refresh_scans_only_the_appended_month_once(spark, shop, written):
    def refresh_avg_price():
        return (
            refresh_dashboard(shop, output, {"all": Selection()}, day(30).date())
            .first()
            .avg_price
        )

    output = Store(spark, f"{shop.root}-panels")
    assert refresh_avg_price() == 247 / 4
    append(shop, price_history=make_price_series([3], id=[5], scraped_at=[day(6)]))
    written_dfs = written(rollups)
    assert refresh_avg_price() == 50 and [*map(months_read, written_dfs)] == [
        {"2024-03"}
    ]


def test_fill_outbox_merges_alerts_into_latest_notification_and_is_idempotent(
    spark, store
):
    def make_alerts(*hours):
        rows = [
            dict(
                id=hour,
                product_id=1,
                alert_type="price_drop",
                created_at=day(hour / 24),
            )
            for hour in hours
        ]
        return table(spark, "price_alerts", rows).withColumn("competitor_id", lit(None))

    store.commit(Write("append", "price_alerts", make_alerts(0, 20, 24, 40)))
    assert [fill_outbox(store).count for _ in range(2)] == [2, 0]
    store.commit(Write("append", "price_alerts", make_alerts(47)))
    assert fill_outbox(store).count == 1
    assert collect_values(
        store.read(OUTBOX_TABLE), "alert_id", "alert_count", by="alert_id"
    ) == [(0, 2), (24, 3)]


def test_continuous_alerts_are_throttled_to_one_notification_per_cooldown(spark):
    columns = ["1L AS product_id", "'price_drop' AS alert_type", "id AS new_price"]
    alerts = spark.range(20_000).selectExpr(
        "id", *columns, "timestamp_seconds(id * 7)::timestamp_ntz AS created_at"
    )
    notifications_df = notifications(alerts, timedelta(hours=1))
    assert collect_values(notifications_df, "alert_id", by="alert_id") == list(
        range(0, 20_000, 515)
    )


def test_migration_remaps_foreign_keys_and_quarantines_constraint_violations(
    spark, store, tmp_path
):
    tables = dict(
        competitors=[
            dict(id=2**40, name="Café "),
            dict(id=2**41, name="CAFE"),
            dict(id=5, name="cafe" + " " * 99),
        ],
        products=[
            dict(
                id=70,
                sku="A",
                name="a",
                category_id=9,
                source_competitor_id=2**41,
                attributes=" [1.0] ",
            )
        ],
        price_history=[
            *make_price_series([1, 2], 70, 2**40, scraped_at=[day(0)] * 2),
            *make_price_series([3], 70, 2**41),
        ],
    )
    id_map = migration.migrate(
        DataFolder(spark, write_data_folder(tmp_path / "old", tables)), store
    )
    reasons = [
        (5, "too_long"),
        (2**41, "duplicate"),
        (2, "duplicate"),
        (3, "no_parent"),
    ]
    assert (
        collect_values(
            store.read("quarantine"), "origin_id", "reason", by=["origin", "origin_id"]
        )
        == reasons
    )
    assert store.read("migrated_products").collect() == [
        (1, "A", "a", None, " [1.0] ", None, None, None)
    ]
    assert store.read("migrated_price_history").collect() == [
        (1, 1, 1, 1, None, True, day(0))
    ]
    assert (
        dict(store.read("migrated_price_history").dtypes)["product_id"] == "int"
        and id_map.count() == 7
    )


def test_migration_publishes_nothing_on_id_overflow(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr(migration, "HIGHEST_ID", 1)
    with pytest.raises(OverflowError, match="products"):
        migration.migrate(shop, output := Store(spark, str(tmp_path / "production")))
    assert not output.table_names()


def test_scraper_outage_is_not_reported_as_delisting(spark):
    complete_series = make_price_series([1] * 4, scraped_at=map(day, (0, 1, 2, 50)))
    series_with_gap = make_price_series([1, 1], 2, scraped_at=[day(0), day(50)])
    events = lifecycle_events(
        table(spark, "price_history", [*complete_series, *series_with_gap]),
        missed_days=2,
    )
    expected = [
        (1, "listed", None),
        (5, "delisted", 2),
        (5, "listed", None),
        (6, "relisted", 2),
    ]
    assert (
        collect_values(events, "id", "event", "missed_days", by=["id", "event"])
        == expected
    )


def test_discount_checks_include_price_as_of_lookback_start_regardless_of_age(spark):
    rows = [
        row
        for product_id, increase_day in [(1, 70), (2, 70.5)]
        for row in make_price_series(
            [50, 100, 80], product_id, scraped_at=map(day, (0, increase_day, 100))
        )
    ]
    checks = discount_checks(table(spark, "price_history", rows))
    expected = [(100, "recent_low", 20), (50, "no_low", -60)]
    assert (
        collect_values(
            checks, "recent_low", "verdict", "real_discount_pct", by="product_id"
        )
        == expected
    )


def test_quartiles_match_ntile_with_skew_negative_prices_and_small_categories(spark):
    price_expr = (
        "CAST(if(id % 3 = 0, 5, hash(id) % 9999 / 100) AS decimal(10,2)) AS price"
    )
    prices = spark.range(30_000).selectExpr(
        "id", "if(id < 10, int(sqrt(id)) + 50, id % 7) AS product_id", price_expr
    )
    products = spark.range(60).selectExpr(
        "id", "'a' AS name", "if(id < 50, nullif(id % 2, 0), id) AS category_id"
    )
    expected = ntile(4).over(
        Window.partitionBy("category_id").orderBy(
            "price", "product_id", "observation_id"
        )
    )
    comparison = price_quartiles(prices, products).select(
        (col("price_quartile") == expected).alias("agrees")
    )
    assert comparison.groupBy("agrees").count().collect() == [(True, 30_000)]
    assert price_quartiles(prices.limit(0), products).isEmpty()
