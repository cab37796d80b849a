"""Tests for store commits, scratch folders, ID generation and data folders."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, raise_error

from shelftide.operators.rows import with_new_ids
from shelftide.plans.deletion import apply_deletes
from shelftide.plans.maintenance import read_history_for_updates
from shelftide.schemas import CORE_TABLES
from shelftide.sources import store as store_module
from shelftide.sources.layout import get_folder_month
from shelftide.sources.scratch import create_scratch_folder, scratch_scope
from shelftide.sources.store import Store, Write, open_tables
from shelftide.sources.tables import DataFolder
from tests.support import day, get_query_plan, make_price_series, table, collect_values


def categories(spark, mode, **names_by_id):
    rows = [dict(id=int(key[1:]), name=name) for key, name in names_by_id.items()]
    return Write(mode, "categories", table(spark, "categories", rows))


def get_category_names(tables):
    return collect_values(tables.read("categories"), "name", by="id")


def test_append_upsert_and_replace_commits_apply_in_order(spark, store):
    store.commit(categories(spark, "append", c1="a", c2="b"))
    store.commit(categories(spark, "upsert", c2="B", c3="c"))
    store.commit(categories(spark, "append", c4="d"))
    assert (
        store.commit(categories(spark, "upsert", c3="C", c4="D"))["categories"].count
        == 2
    )
    assert get_category_names(open_tables(spark, store.root)) == ["a", "B", "C", "D"]
    store.commit(categories(spark, "replace", c9="z"))
    assert get_category_names(store) == ["z"]


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit(categories(spark, "append", c1="a"))
    failing_df = spark.range(1).select(
        raise_error(lit("stop")).cast("string").alias("value")
    )
    with pytest.raises(PySparkException):
        store.commit(
            categories(spark, "replace", c2="b"), Write("replace", "report", failing_df)
        )
    assert get_category_names(Store(spark, store.root)) == ["a"]
    store.commit(categories(spark, "append", c2="b"))
    assert get_category_names(store) == ["a", "b"]


def test_stale_store_reads_its_snapshot_and_cannot_overwrite_newer_commit(spark, store):
    store.commit(categories(spark, "append", c1="a"))
    stale_store = Store(spark, store.root)
    store.commit(categories(spark, "replace", c1="b"))
    assert get_category_names(stale_store) == ["a"]
    with pytest.raises(FileExistsError):
        stale_store.commit(categories(spark, "replace", c1="c"))


def test_pending_upserts_are_compacted_when_limit_is_exceeded(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 1)
    store.commit(categories(spark, "append", c1="a"))
    store.commit(categories(spark, "upsert", c2="b"))
    store.commit(categories(spark, "upsert", c1="A"))
    assert not store.locate("categories")["upserts"]
    assert get_category_names(store) == ["A", "b"]


def test_commit_to_linked_store_does_not_modify_source(spark, store, tmp_path):
    store.commit(categories(spark, "upsert", c1="a"))
    linked_store = Store(spark, str(tmp_path / "a trial")).link(store)
    linked_store.commit(categories(spark, "append", c2="b"))
    assert get_category_names(linked_store) == ["a", "b"]
    assert get_category_names(Store(spark, store.root)) == ["a"]


def test_data_folder_falls_back_to_legacy_names_and_empty_tables(spark, tmp_path):
    table(spark, "scrape_runs", [dict(status="failed")]).write.parquet(
        str(tmp_path / "scraper_runs.parquet")
    )
    folder = DataFolder(spark, str(tmp_path))
    assert folder.read("scrape_runs").count() == 1
    assert folder.read("products").isEmpty()
    assert dict(folder.read("products").dtypes) == CORE_TABLES["products"].columns
    with pytest.raises(FileNotFoundError):
        folder.read("price_updates")
    with pytest.raises(FileNotFoundError):
        DataFolder(spark, str(tmp_path / "mistyped"))


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_dir = Path(urlparse(create_scratch_folder(spark, "outer")).path)
    with scratch_scope():
        inner_dir = Path(urlparse(create_scratch_folder(spark, "inner")).path)
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_scratch_folder_prefers_checkpoint_dir_over_warehouse_without_modifying_spark_context(
    spark, monkeypatch, tmp_path
):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with monkeypatch.context() as patch:
        spark_conf = {"spark.sql.warehouse.dir": str(tmp_path / "warehouse")}
        patch.setattr(spark.conf, "get", spark_conf.get)
        patch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        assert str(tmp_path / "warehouse") in create_scratch_folder(spark, "rows")
        spark_conf["spark.checkpoint.dir"] = str(tmp_path / "shared")
        assert str(tmp_path / "shared") in create_scratch_folder(spark, "rows")
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


def test_scratch_folder_rejects_local_warehouse_fallback_on_cluster(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "rows")


def test_new_ids_are_unique_above_max_id_and_independent_of_partitioning(spark):
    keys_df = spark.range(200_000).selectExpr("id AS key")
    ids_df = with_new_ids(keys_df, 999, ["key"])
    assert ids_df.agg(count_distinct("id"), F.min("id") > 999).first() == (
        200_000,
        True,
    )
    assert ids_df.subtract(with_new_ids(keys_df.repartition(3), 999, ["key"])).isEmpty()


def test_highest_id_tracks_commits_and_never_decreases(spark, store):
    assert store.highest_id("categories") == 0
    store.commit(categories(spark, "append", c7="a"))
    store.commit(categories(spark, "replace", c2="b"))
    assert Store(spark, store.root).highest_id("categories") == 7


def test_id_deleted_before_first_insert_is_not_reused(spark, store):
    store.commit(categories(spark, "append", c1="a", c900000="b"))
    apply_deletes(
        store,
        table(
            spark,
            "admin_requests",
            [dict(request_type="delete_category", category_id=900_000)],
        ),
    )
    assert (
        get_category_names(store) == ["a"]
        and Store(spark, store.root).highest_id("categories") == 900_000
    )


def history(spark, mode, *days, first_id=1, **columns):
    rows = make_price_series(
        [1] * len(days),
        scraped_at=[day(offset) for offset in days],
        id=range(first_id, first_id + len(days)),
    )
    return Write(
        mode,
        "price_history",
        table(spark, "price_history", [row | columns for row in rows]),
    )


def test_history_lookup_prunes_to_batch_dates_despite_late_arriving_row(spark, store):
    store.commit(history(spark, "append", *range(-150, 30)))
    batch_df = table(
        spark,
        "price_updates",
        make_price_series([1] * 4, scraped_at=[day(20.5), day(21), day(-140), None]),
    )
    history_df = read_history_for_updates(store, batch_df)
    assert {
        re.search("month=([^/]+)", path)[1] for path in history_df.inputFiles()
    } == {"2023-10", "2024-03"}
    assert collect_values(history_df, "scraped_at", by="id") == [
        day(-140),
        day(20),
        day(21),
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(scraped_at", get_query_plan(history_df)
    )


def test_small_appends_are_compacted_to_limit_folder_count(spark, store):
    max_folders = 0
    for i in range(100):
        store.commit(history(spark, "append", i / 10, first_id=i))
        max_folders = max(max_folders, len(store.locate("price_history")["folders"]))
    assert max_folders <= 14 and collect_values(
        store.read("price_history"), "id", by="id"
    ) == list(range(100))


def test_deletes_and_upsert_compaction_rewrite_only_affected_month_partitions(
    spark, store, monkeypatch
):
    def run_and_get_rewritten_months(action):
        folders_before = store.locate("price_history")["folders"]
        action()
        return {
            get_folder_month(folder)
            for folder in folders_before
            if folder not in store.locate("price_history")["folders"]
        }

    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 0)
    store.commit(
        history(spark, "append", -40, -9, 5),
        Write("append", "products", table(spark, "products", [{}, {}])),
    )
    store.commit(history(spark, "append", -8, first_id=4, product_id=2))
    request_df = table(
        spark, "admin_requests", [dict(request_type="delete_product", product_id=2)]
    )
    assert run_and_get_rewritten_months(lambda: apply_deletes(store, request_df)) == {
        "2024-02"
    }
    assert run_and_get_rewritten_months(
        lambda: store.commit(history(spark, "upsert", -40, price=7))
    ) == {"2024-01"}
    assert collect_values(store.read("price_history"), "id", "price", by="id") == [
        (1, 7),
        (2, 1),
        (3, 1),
    ]
