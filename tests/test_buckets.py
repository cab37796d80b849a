"""Tests for bucket pruning and shuffle behavior of loads, lookups and deletes in a bucketed store."""

import re
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from shelftide.analytics.statements import run_statement
from shelftide.operators import prices, series
from shelftide.operators.bloom import bloom_prefilter
from shelftide.operators.products import UPSERT_RULES
from shelftide.plans import loading, lookups, maintenance
from shelftide.plans.closing import snapshot_closing_prices, read_history_for_batch
from shelftide.plans.deletion import apply_deletes
from shelftide.queries.inputs import create_partitioned_store
from shelftide.schemas import OBSERVATION_KEY
from shelftide.sources.buckets import BUCKET_BYTES_SETTING, BUCKETS_SETTING, BatchKeys
from shelftide.sources.layout import buckets_of
from shelftide.sources.reading import read_matching, read_pruned
from shelftide.sources.records import parse_custom_records
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Write
from tests.support import (
    get_scanned_buckets,
    day,
    get_query_plan,
    settings,
    count_shuffled_rows,
    get_shuffled_scans,
    table,
    collect_values,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_TABLE_SETTINGS = {BUCKET_BYTES_SETTING: "1"}


@pytest.fixture(scope="module")
def laid_out(spark, data_root):
    with settings(spark, {BUCKETS_SETTING: "8"}):
        return create_partitioned_store(
            spark,
            str(data_root / "sf0.01"),
            "products",
            "price_history",
            "price_alerts",
        )


@pytest.fixture
def store(spark, laid_out, tmp_path):
    """Return a store linked to the bucketed tables, with a root path that requires quoting."""
    return Store(spark, str(tmp_path / "Zoe's store, new")).link(laid_out)


@pytest.fixture(scope="module")
def product(laid_out):
    return laid_out.read("products").filter("sku = 'QUI-1006'").first()


def upsert_brand(store, sku, brand):
    update = dict(sku=sku, name="Lamp", attributes=f'{{"brand": "{brand}"}}')
    maintenance.upsert_products(
        store, table(store.spark, "product_updates", [update]), UPSERT_RULES["patch"]
    )


def test_large_batch_does_not_shuffle_products_or_closing_prices(
    spark, laid_out, store
):
    skus = materialize(store.read("products").select("sku"))
    batch = materialize(
        store.read("price_history").withColumn(
            "scraped_at", lit(day(40)).cast("timestamp_ntz")
        )
    )
    snapshot_closing_prices(store)
    with settings(spark, NO_BROADCAST_SETTINGS | LARGE_TABLE_SETTINGS):
        store.commit(Write("upsert", "products", store.read("products").limit(2)))
        for stored_df in (
            read_matching(store, "products", BatchKeys(skus, "sku")),
            read_history_for_batch(store, batch),
        ):
            assert not [
                path
                for path in get_shuffled_scans(stored_df)
                if "shelftide-rows" not in path
            ]
        # Multiple pending upserts are shuffled to find the latest row per product, but the base table is not.
        store.commit(Write("upsert", "products", store.read("products").limit(1)))
        products = read_matching(store, "products", BatchKeys(skus, "sku"))
        assert not [
            path for path in get_shuffled_scans(products) if laid_out.root in path
        ]
    assert products.count() == skus.count() and not spark.catalog.listTables(
        pattern="shelftide_*"
    )


def test_loading_one_late_record_scans_one_bucket_per_table(
    spark, store, product, written
):
    snapshot_closing_prices(store)
    late_record = dict(
        source="Quibbet", source_id="1006", name="Lamp", price=1.0, scraped_at=day(-100)
    )
    lookup_dfs = written(loading)
    comparison_dfs = written(prices)
    loading.load_records(
        store, parse_custom_records(table(spark, "scraped_records", [late_record]))
    )
    assert [
        len(buckets)
        for df in lookup_dfs
        if (buckets := get_scanned_buckets(df, "products"))
    ] == [1]
    assert [
        len(get_scanned_buckets(comparison_dfs[0], name))
        for name in ("price_history", "closing_prices")
    ] == [1, 1]
    assert store.read("products").filter("name = 'Lamp'").first().id == product.id


def test_latest_price_lookup_for_one_product_scans_one_bucket(
    spark, store, product, written
):
    latest = (
        store.read("price_history")
        .filter(col("product_id") == product.id)
        .orderBy(desc("scraped_at"))
        .first()
    )
    batch = table(spark, "price_updates", [latest.asDict() | dict(scraped_at=day(90))])
    captured_dfs = written(series)
    result = series.with_last_stored_price(
        batch, read_pruned(store, "price_history", BatchKeys(batch, "product_id"))
    )
    assert (
        result.first().last_price == latest.price
        and len(get_scanned_buckets(captured_dfs[-1], "price_history")) == 1
    )


def test_id_lookup_pushes_down_filter_and_scans_one_bucket_of_prices_and_alerts(
    spark, store, product, written
):
    captured_dfs = written(lookups)
    result = lookups.look_up_products(
        store, spark.range(1).select(lit(product.id).cast("int").alias("id"))
    )
    assert re.search(
        rf"PushedFilters: .*EqualTo\(id,{product.id}\)",
        get_query_plan(captured_dfs[-1]),
    )
    assert [
        len(get_scanned_buckets(result, name))
        for name in ("price_history", "price_alerts")
    ] == [1, 1]
    assert {row.name for row in result.collect()} == {product.name}


def test_product_files_are_sorted_by_brand_and_have_small_bloom_filters(store):
    path = unquote(urlparse(store.read("products").inputFiles()[0]).path)
    brands = pq.read_table(path)["brand"].drop_null().to_pylist()
    assert brands == sorted(brands) and len(set(brands)) > 1
    filters = duckdb.sql(
        f"SELECT path_in_schema, bloom_filter_length FROM parquet_metadata('{path}')"
    ).fetchall()
    assert {name for name, size in filters if size and size < 10_000} == {"id", "sku"}


def test_brand_filter_is_pushed_down_and_attributes_are_pruned_after_upserts(
    store, product
):
    upsert_brand(store, product.sku, "Rarebrand")
    maintenance.patch_attributes(store, {"brand": "Rarebrand"}, "sku = 'NOR-1000'")
    for result in (
        lookups.brand_products(store, ["Rarebrand"]),
        lookups.find_by_attribute(store, [("$.brand", "Rarebrand")]),
        run_statement(store, "SELECT sku FROM products WHERE brand = ?", ["Rarebrand"]),
    ):
        plan = get_query_plan(result)
        assert (
            re.search(r"PushedFilters: .*EqualTo\(brand,Rarebrand\)", plan)
            and result.count() == 2
        )
        assert not re.search(r"ReadSchema: .*attributes", plan)


def test_single_product_deletes_rewrite_only_affected_buckets(spark, store, product):
    history = store.read("price_history")
    ids_to_delete = [product.id, history.agg(F.min("product_id")).first()[0]]
    for product_id in ids_to_delete:
        folders_before = set(store.locate("price_history")["folders"])
        request = table(
            spark,
            "admin_requests",
            [dict(request_type="delete_product", product_id=product_id)],
        )
        assert (
            len(
                get_scanned_buckets(
                    apply_deletes(store, request).removed, "price_history"
                )
            )
            == 1
        )
        rewritten_df = spark.read.parquet(
            *set(store.locate("price_history")["folders"]) - folders_before
        )
        assert len(get_scanned_buckets(rewritten_df, "price_history")) == 1
    remaining_ids = collect_values(
        history.filter(~col("product_id").isin(ids_to_delete)), "id", by="id"
    )
    assert (
        collect_values(Store(spark, store.root).read("price_history"), "id", by="id")
        == remaining_ids
    )
    assert store.read("products").filter(col("id").isin(ids_to_delete)).isEmpty()
    store.compact("price_history")
    assert collect_values(store.read("price_history"), "id", by="id") == remaining_ids
    assert not store.locate("price_history")["retired"]


def test_large_batches_use_table_bucket_count_and_small_batches_use_one_bucket(
    spark, store
):
    def append_product(sku):
        store.commit(
            Write(
                "append",
                "products",
                store.read("products").limit(1).withColumn("sku", lit(sku)),
            )
        )

    append_product("NEW-1")
    with settings(spark, LARGE_TABLE_SETTINGS):
        append_product("NEW-2")
    assert [*map(buckets_of, store.locate("products")["folders"])] == [8, 1, 8]
    batch = table(
        spark,
        "product_updates",
        [dict(sku=sku) for sku in ("NEW-1", "NEW-2", "QUI-1006", "NEW-3", None)],
    )
    assert read_matching(store, "products", BatchKeys(batch, "sku")).count() == 3
    store.compact("products")
    assert [*map(buckets_of, store.locate("products")["folders"])] == [
        int(spark.conf.get(BUCKETS_SETTING))
    ]


def test_bloom_prefilter_limits_large_batch_join_to_candidate_duplicates(spark, store):
    history = store.read("price_history").dropna(subset=["scraped_at"])
    duplicates = materialize(
        history.filter("id % 2 = 0").withColumnRenamed("id", "ingest_seq")
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        candidates = bloom_prefilter(history, duplicates.select(*OBSERVATION_KEY))
        counts = dict(candidates.groupBy(expr("id % 2 = 0")).count().collect())
        assert not any(
            "price_history" in path for path in get_shuffled_scans(candidates)
        )
        assert prices.deduplicate_new_updates(duplicates, history).isEmpty()
    assert (
        counts[True] == duplicates.count() and counts.get(False, 0) < counts[True] / 100
    )


def test_corrections_and_deletes_shuffle_only_potentially_affected_prices(
    spark, store, product, monkeypatch
):
    history = store.read("price_history")
    first, second = (
        row.asDict()
        for row in history.filter(col("product_id") != product.id).dropna().head(2)
    )
    updates = [
        first | dict(price=first["price"] + 1),
        second,
        second | dict(scraped_at=day(90)),
    ]
    assert (
        maintenance.upsert_prices(store, table(spark, "price_updates", updates)).count
        == 3
    )
    assert collect_values(
        spark.read.parquet(*store.locate("price_history")["upserts"]), "id", by="id"
    ) == [first["id"]]
    committed_dfs = {}
    monkeypatch.setattr(
        store,
        "commit",
        lambda *writes: committed_dfs.update(
            {write.table: write.rows for write in writes}
        ),
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        corrected_df = store.read("price_history")
        assert (
            corrected_df.count() == history.count() + 1
            and count_shuffled_rows(corrected_df) < history.count() / 100
        )
        assert collect_values(
            corrected_df.filter(col("id") == first["id"]), "price", by="id"
        ) == [first["price"] + 1]
        request = dict(request_type="delete_product", product_id=product.id)
        apply_deletes(store, table(spark, "admin_requests", [request]))
        remaining_df = committed_dfs["price_history"]
        assert (
            count_shuffled_rows(remaining_df) < remaining_df.count() / 4
            and remaining_df.filter(col("product_id") == product.id).isEmpty()
        )
