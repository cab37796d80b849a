"""Tests for table state after load jobs, including interrupted runs and reruns."""

import gzip
import json
import os

import pytest
from pyspark.sql.functions import when

from shelftide.functions import documents
from shelftide.plans.closing import (
    snapshot_closing_prices,
    read_history_for_batch,
    refresh_closing_prices,
)
from shelftide.plans.feed_run import FeedRun, read_run_log
from shelftide.plans.loading import load_catalog_folder, load_records, stage_records
from shelftide.plans.summaries import (
    load_catalogs_with_summary,
    load_feeds_with_summary,
)
from shelftide.sources.catalogs import read_catalog_folder, write_catalog_folder
from shelftide.sources.feeds import ADAPTERS, FeedAdapter, parse_feed_records
from shelftide.sources.filesystem import Folder
from shelftide.sources.records import parse_custom_records
from shelftide.sources.responses import read_response_folder
from shelftide.sources.store import Store, Write
from tests.support import day, make_price_series, settings, table, collect_values

MARCH_FIRST_EPOCH = 1_709_251_200


def make_scraped_records(spark, *records):
    defaults = dict(
        source="Quibbet", scraped_at=day(0), source_id="1", name="Lamp", price=100.0
    )
    return parse_custom_records(
        table(spark, "scraped_records", [defaults | record for record in records])
    )


def make_payloads(spark, *pages):
    defaults = dict(
        batch_id=1,
        source="Zo",
        feed_format="flat",
        host="zo.example",
        fetched_at=day(0),
    )
    return table(spark, "feed_payloads", [defaults | page for page in pages])


def make_flat_body(*prices):
    return json.dumps(
        [
            dict(id=item_id, title="Lamp", price=price)
            for item_id, price in enumerate(prices)
        ]
    )


def test_second_load_updates_product_generates_alerts_and_is_idempotent(spark, store):
    first_record = dict(
        attributes='{"brand": "A", "size": {"w": 1}}',
        base_url="https://first.example",
        category="lamps",
    )
    first_batch = make_scraped_records(
        spark,
        first_record,
        dict(source_id="2", base_url="https://x.example"),
        dict(name=" "),
    )
    assert tuple(load_records(store, first_batch).report.first()) == (
        "Quibbet",
        3,
        1,
        2,
        2,
        0,
    )
    assert collect_values(store.read("competitors"), "name", "base_url", by="id") == [
        ("Quibbet", "https://first.example")
    ]
    assert collect_values(
        store.read("quarantine"), "origin_id", "reason", by="origin_id"
    ) == [(3, "blank_name")]
    before = store.read("products").filter("sku = 'QUI-1'").first()

    second_batch = make_scraped_records(
        spark,
        dict(
            scraped_at=day(1),
            price=80.0,
            in_stock=False,
            attributes='{"size": {"h": 2}}',
        ),
    )
    assert tuple(load_records(store, second_batch).report.first()) == (
        "Quibbet",
        1,
        0,
        1,
        1,
        2,
    )
    assert tuple(load_records(store, second_batch).report.first()) == (
        "Quibbet",
        1,
        0,
        1,
        0,
        0,
    )

    after = store.read("products").filter("sku = 'QUI-1'").first()
    assert (after.id, after.first_seen_at) == (
        before.id,
        before.first_seen_at,
    ) and after.id > 0
    assert after.attributes == '{"brand":"A","size":{"h":2}}'
    assert collect_values(store.read("categories"), "name", by="name") == [
        "Lamps",
        "Uncategorized",
    ]
    assert collect_values(
        store.read("price_alerts"), "alert_type", by="alert_type"
    ) == ["out_of_stock", "price_drop"]
    assert len(set(collect_values(store.read("price_history"), "id", by="id"))) == 3


def test_late_pages_are_separate_attempts_and_fail_if_any_page_in_the_run_fails(
    spark, store, caplog
):
    def run_job(*pages):
        total = (
            FeedRun(store, make_payloads(spark, *pages), ["Zo", "Nobody"])
            .run()
            .filter("is_total")
            .first()
        )
        return (
            total.runs,
            total.products_loaded,
            total.prices_recorded,
            total.alerts_generated,
            total.errors,
        )

    def make_page(batch_id, days, *prices):
        # The truncated body is synthetic test data.
        return dict(
            batch_id=batch_id,
            fetched_at=day(days),
            body=make_flat_body(*prices) if prices else "[{",
        )

    # Initial and late pages are valid/valid for batch 1, malformed/valid for batch 2, valid/malformed for batch 3.
    pages = [
        make_page(1, 0, 100, 5),
        make_page(2, 0),
        make_page(3, 1, 100),
        dict(source="Other", body=make_flat_body(1)),
    ]
    late_pages = [make_page(1, 3, 50), make_page(2, 4, 7), make_page(3, 5)]
    assert run_job(*pages) == (3, 3, 3, 0, 1)
    finished_runs = set(store.read("scrape_runs").collect())
    assert run_job(*pages, *late_pages) == (3, 1, 1, 1, 2)
    assert run_job(*pages, *late_pages) == (0, 0, 0, 0, 0)

    assert finished_runs < set(store.read("scrape_runs").collect())
    outcome_columns = [
        "batch_id",
        "status",
        "products_scraped",
        "prices_recorded",
        "alerts_generated",
    ]
    assert collect_values(
        read_run_log(store), *outcome_columns, by=outcome_columns
    ) == [
        (1, "completed", 1, 1, 1),
        (1, "completed", 2, 2, 0),
        *[(2, "failed", 0, 0, 0)] * 2,
        (3, "completed", 1, 1, 0),
        (3, "failed", 0, 0, 0),
    ]
    assert collect_values(store.read("competitors"), "name", "base_url", by="id") == [
        ("Zo", "https://zo.example")
    ]
    assert (
        collect_values(store.read("quarantine"), "reason", "content", by="reason")
        == [("unreadable_payload", "[{")] * 2
    )
    assert "'Nobody'" in caplog.text and "'Zo'" not in caplog.text


def test_summaries_report_mode_elapsed_time_totals_and_new_source_urls(
    spark, store, tmp_path
):
    (folder := tmp_path / "catalogs").mkdir()
    record = dict(source_id="1", name="Lamp", price=5)
    (folder / "a.json").write_text(
        json.dumps(
            {"Zo": [record], "Ustrel": [record], "Blank": [record | dict(name=" ")]}
        )
    )
    urls = {"Ustrel": "https://ustrel.example"}
    for _ in range(2):
        load_feeds_with_summary(
            store, make_payloads(spark, dict(body=make_flat_body(1, 2))), urls
        )
    load_catalogs_with_summary(
        store, str(folder), urls | {"Zo": "https://too-late.example"}
    )
    summaries = store.read("load_summaries")
    totals = summaries.filter("is_total AND elapsed_seconds > 0")
    assert collect_values(
        totals, "mode", "sources_processed", "prices_recorded", by="load_no"
    ) == [
        ("live", 1, 2),
        ("live", 0, 0),
        ("seed", 3, 2),
    ]
    assert collect_values(summaries.filter("load_no = 3"), "base_url", by="source") == [
        None,
        "",
        urls["Ustrel"],
        "",
    ]


def test_closing_price_snapshot_replaces_old_history_only_when_valid(spark, store):
    def write_history(mode, rows):
        store.commit(Write(mode, "price_history", table(spark, "price_history", rows)))

    def read_history(*timestamps):
        batch = [
            dict(product_id=product_id, competitor_id=1, scraped_at=timestamp)
            for product_id, timestamp in enumerate(timestamps, 1)
        ]
        return read_history_for_batch(store, table(spark, "price_updates", batch))

    def get_comparison_prices(*timestamps):
        return collect_values(
            read_history(*timestamps).select("price").distinct(), "price", by="price"
        )

    write_history(
        "append",
        [
            *make_price_series([1, 2, 3, 4, 5]),
            *make_price_series([11, 12], product_id=2, scraped_at=[day(-40), day(-9)]),
        ],
    )
    snapshot_closing_prices(store, open_days=1)
    assert get_comparison_prices(day(3), day(3)) == [3, 4, 5, 12]
    assert not any(
        "month=2024-02" in path for path in read_history(day(3), day(3)).inputFiles()
    )
    # Only the series with a late-arriving row falls back to its full history.
    assert get_comparison_prices(day(3), day(-20)) == [3, 4, 5, 11, 12]
    assert get_comparison_prices(day(2.5), day(3)) == [1, 2, 3, 4, 5, 12]
    write_history(
        "append", make_price_series([13], product_id=2, id=[8], scraped_at=[day(-5)])
    )
    assert get_comparison_prices(day(9), day(9)) == [3, 4, 5, 12, 13]
    store.compact("price_history")
    assert get_comparison_prices(day(9), day(9)) == [3, 4, 5, 12, 13]
    write_history("upsert", make_price_series([0], id=[3], scraped_at=[day(2)]))
    assert get_comparison_prices(day(9), day(9)) == [0, 1, 2, 4, 5, 11, 12, 13]
    refresh_closing_prices(store, open_days=1)
    assert get_comparison_prices(day(9), day(9)) == [0, 4, 5, 13]
    write_history("append", make_price_series([6], id=[9], scraped_at=[day(8)]))
    refresh_closing_prices(store, open_days=1)
    assert get_comparison_prices(day(9), day(9)) == [5, 6, 13]
    assert get_comparison_prices(day(9)) == [5, 6]


def test_new_feed_format_requires_only_an_adapter(spark, store):
    offers_adapter = FeedAdapter(
        items=lambda body: documents.at_path(
            documents.parse(body), "$.offers"
        ).try_cast(documents.ARRAY),
        fields=lambda item: {
            "source_id": documents.as_identifier(item["code"]),
            "name": documents.as_string(item["label"]),
            "price": documents.as_double(item["cents"]) / 100,
        },
        check=lambda item: when(item.isNull(), "not_object"),
    )
    body = json.dumps(
        {
            "offers": [
                dict(code=7, label=" Tall  Lamp", cents=1999),
                5,
                dict(code=8, label="Free"),
            ]
        }
    )
    payloads = make_payloads(
        spark, dict(feed_format="offers", body=body), dict(body=make_flat_body(3))
    )
    staged_df = stage_records(
        store, parse_feed_records(payloads, {**ADAPTERS, "offers": offers_adapter})
    )
    assert collect_values(
        staged_df, "origin", "sku", "name", "currency", by="origin_id"
    ) == [
        ("offers", "ZO-7", "Tall Lamp", "USD"),
        ("flat", "ZO-0", "Lamp", "USD"),
    ]
    assert collect_values(store.read("quarantine"), "reason", by="position") == [
        "not_object",
        "no_price",
    ]
    assert tuple(store.read("staging_report").first()) == ("Zo", 3, 1, 2)


def test_catalog_files_without_a_manifest_are_ordered_and_dated_by_modification_time(
    store, tmp_path
):
    for name, days in [("a.json", 1), ("b.json", 0)]:
        (tmp_path / name).write_text("{\n}")
        os.utime(tmp_path / name, (0, MARCH_FIRST_EPOCH + days * 86_400))
    files = read_catalog_folder(store, str(tmp_path))
    assert collect_values(files, "file_name", "loaded_at", "body", by="file_id") == [
        ("b.json", day(0), "{\n}"),
        ("a.json", day(1), "{\n}"),
    ]


def test_raw_responses_derive_run_metadata_from_partition_directories(store, tmp_path):
    page_path = (
        tmp_path / "batch_id=7" / "source=Brimlow Mart" / "feed_format=flat" / "1.json"
    )
    page_path.parent.mkdir(parents=True)
    page_path.write_text(make_flat_body(5, 6))
    os.utime(page_path, (0, MARCH_FIRST_EPOCH))
    records = parse_feed_records(read_response_folder(store, str(tmp_path)))
    assert collect_values(
        records, "batch_id", "source", "scraped_at", "price", by="position"
    ) == [
        (7, "Brimlow Mart", day(0), 5),
        (7, "Brimlow Mart", day(0), 6),
    ]


@pytest.mark.parametrize("kind", ["responses", "catalogs"])
def test_incremental_load_skips_processed_files_and_reads_late_arrivals(
    store, tmp_path, kind
):
    root = tmp_path / "the landing"
    (folder := root / "batch_id=7" / "source=Zo" / "feed_format=flat").mkdir(
        parents=True
    )

    def write_file(item_id, days, corrupt=False):
        item = dict(
            id=item_id, title="Lamp", source_id=str(item_id), name="Lamp", price=5
        )
        body = gzip.compress(
            json.dumps([item] if kind == "responses" else {"Zo": [item]}).encode()
        )
        # The archive is deliberately corrupted for this test: reading it would fail the job.
        (folder / f"{item_id}.json.gz").write_bytes(b"no archive" if corrupt else body)
        os.utime(folder / f"{item_id}.json.gz", (0, MARCH_FIRST_EPOCH + days * 86_400))

    def load():
        if kind == "responses":
            return (
                FeedRun(store, read_response_folder(store, str(root)))
                .run()
                .first()
                .products_loaded
            )
        return load_catalog_folder(store, str(root)).report.first().products_loaded

    write_file(1, days=5)
    assert load() == 1
    for args in [(1, 5, True), (2, 9), (3, 1)]:
        write_file(*args)
    assert load() == 2


def test_thousands_of_responses_with_the_same_modification_time_load_exactly_once(
    spark, store, tmp_path
):
    run_folder = tmp_path / "landing" / "batch_id=7" / "source=Zo" / "feed_format=flat"
    run_folder.mkdir(parents=True)

    def write_and_load(item_ids):
        for item_id in item_ids:
            (run_folder / f"{item_id}.json").write_text(
                json.dumps([dict(id=item_id, title="Lamp", price=5)])
            )
            os.utime(run_folder / f"{item_id}.json", (0, MARCH_FIRST_EPOCH))
        reopened_store = Store(spark, store.root)
        report = FeedRun(
            reopened_store,
            read_response_folder(reopened_store, str(tmp_path / "landing")),
        ).run()
        return report.filter("is_total").first().products_loaded

    with settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        assert [
            write_and_load(item_ids) for item_ids in (range(1, 4_001), [], [0])
        ] == [4_000, 0, 1]


@pytest.mark.parametrize("listed", [0, 2])
def test_catalog_files_with_identical_content_are_all_loaded(
    spark, store, tmp_path, listed
):
    folder = tmp_path / "the catalogs"
    body = json.dumps({"Zo": [dict(source_id="1", name="Lamp", price=5)]})
    if listed:
        archived_files = [
            dict(file_name="a.json", loaded_at=day(days), body=body)
            for days in range(listed)
        ]
        write_catalog_folder(table(spark, "catalog_files", archived_files), str(folder))
    (folder / "new").mkdir(parents=True)
    for days in range(listed, 4):
        (folder / "new" / f"{days}.json").write_text(f"{body}\n")
        os.utime(
            folder / "new" / f"{days}.json", (0, MARCH_FIRST_EPOCH + days * 86_400)
        )
    recorded_prices = load_catalog_folder(store, str(folder)).recorded
    assert collect_values(recorded_prices, "scraped_at", by="origin_id") == [
        *map(day, range(4))
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_many_small_catalogs_are_restored_and_read_by_few_tasks(
    spark, store, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "local_path", None, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    folder = str(tmp_path / "the catalogs")
    archived_files = [
        dict(file_name=f"{n}.json", loaded_at=day(n), body=f'{{"Zoë {n % 5}": []}}')
        for n in range(4 * parallelism)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        write_catalog_folder(table(spark, "catalog_files", archived_files), folder)
        files = read_catalog_folder(store, folder)
    expected = [
        (row["file_name"], row["loaded_at"], row["body"] + "\n")
        for row in archived_files
    ]
    assert (
        collect_values(files, "file_name", "loaded_at", "body", by="file_id")
        == expected
    )
    assert sum("shelftide-rows" in path for path in files.inputFiles()) <= parallelism
