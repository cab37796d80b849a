"""Tests for table state after upserts, patches, deletes and audits."""

import json
from functools import reduce

import pytest

from shelftide.analytics.lookups import latest_prices
from shelftide.analytics.statements import run_statement
from shelftide.operators.alerts import detect_alerts
from shelftide.operators.attribute_merges import overlay_documents, patch_documents
from shelftide.operators.outsized_documents import fold_patches
from shelftide.operators.products import (
    UPSERT_RULES,
    validate_product_updates,
    merge_product_updates,
)
from shelftide.plans import maintenance
from shelftide.plans.archive import archive_history
from shelftide.plans.audit import audit_constraints
from shelftide.plans.deletion import apply_deletes
from shelftide.queries.inputs import read_tables
from shelftide.schemas import CORE_TABLES, FOREIGN_KEYS
from shelftide.sources.store import Write
from tests.awkward import EdgeCaseDataGenerator
from tests.brute_force.catalog import patched
from tests.support import (
    assert_same_rows,
    day,
    get_query_plan,
    collect_rows,
    make_price_series,
    settings,
    count_shuffled_rows,
    table,
    collect_values,
)

HIGH_PRECISION_JSON = '{"a":{"y":0.12345678901234567891}}'


@pytest.mark.parametrize(
    ("rule", "versions", "merged"),
    [
        (
            "shallow",
            ['{"a":{"x":1},"b":2}', '{"a":{"y":2},"b":null}'],
            '{"a":{"y":2},"b":null}',
        ),
        (
            "patch",
            ['{"a":{"x":1},"b":2}', '{"a":{"y":2},"b":null}'],
            '{"a":{"x":1,"y":2}}',
        ),
        (
            "bulk",
            ['{"a":{"x":1}}', '{"a":null}', HIGH_PRECISION_JSON],
            HIGH_PRECISION_JSON,
        ),
    ],
)
def test_attributes_merge_according_to_upsert_rule(spark, rule, versions, merged):
    updates = table(
        spark,
        "product_updates",
        [dict(sku="A", name="a", attributes=text) for text in versions],
    )
    products = merge_product_updates(
        table(spark, "products", []), updates, UPSERT_RULES[rule], "ingest_seq"
    )
    assert products.first().attributes == merged


@pytest.mark.parametrize("merge", [patch_documents, fold_patches])
def test_path_based_and_segmented_merges_match_sequential_patching(
    spark, tiny_segments, merge
):
    generator = EdgeCaseDataGenerator(seed=7)
    histories = {
        f"sku{n}": [
            generator.mostly(generator.patch(), *[{}] * 9, None) for _ in range(40)
        ]
        for n in range(30)
    }
    histories |= {
        f"short{n}": [generator.patch(depth=4) for _ in range(n % 4 + 1)]
        for n in range(100)
    }
    rows = [
        dict(sku=sku, attributes=None if patch is None else json.dumps(patch))
        for sku, patches in histories.items()
        for patch in patches
    ]
    versions = table(spark, "product_updates", rows).withColumnRenamed(
        "ingest_seq", "arrival"
    )
    merged_by_sku = dict(merge(versions).collect())
    for sku, (document, *patches) in histories.items():
        for patch in patches:
            document = patched(document, patch)
        assert json.loads(merged_by_sku[sku] or "null") == document


def test_shallow_merge_shuffles_whole_documents_unless_a_sku_has_many_or_large_versions(
    spark,
):
    def merge_and_verify(histories):
        rows = [
            dict(sku=sku, attributes=json.dumps(version))
            for sku, versions in histories.items()
            for version in versions
        ]
        merged_df = overlay_documents(
            table(spark, "product_updates", rows).withColumnRenamed(
                "ingest_seq", "arrival"
            )
        )
        objects = {
            sku: [version for version in versions if isinstance(version, dict)]
            for sku, versions in histories.items()
        }
        expected = [
            (sku, reduce(dict.__or__, objects[sku], {})) for sku in sorted(objects)
        ]
        assert [
            (sku, json.loads(text)) for sku, text in merged_df.orderBy("sku").collect()
        ] == expected
        return merged_df

    short_histories = {
        f"sku{n}": [{f"k{key}": i or None for key in range(i, 50)} for i in (1, 0, 9)]
        for n in range(10)
    }
    assert count_shuffled_rows(merge_and_verify(short_histories)) <= 30
    hot_key_versions = [{f"k{i % 7}": i} for i in range(200)]
    merge_and_verify(
        short_histories
        | dict(
            busy=hot_key_versions,
            large=[{"a": "x" * 20_000}, {"b": 1}],
            huge=[{"a": 10**50}, {}],
            odd=[[1], None],
        )
    )


def test_patch_paths_distinguish_keys_with_quotes_or_shared_prefixes(spark):
    keys = ["", "a", 'a":"b', "a\\", "ab", "{", "é😀"]
    base_document = {key: {inner_key: None for inner_key in keys} for key in keys}
    patches = [
        {"a": 1, "": {"": {"": None}}},
        {"a": {"b": [None, {"c": None}]}, 'a":"b': None, "{": {"{": "null"}},
    ]
    rows = [
        dict(sku="A", attributes=json.dumps(version))
        for version in (base_document, *patches)
    ]
    merged_df = patch_documents(
        table(spark, "product_updates", rows).withColumnRenamed("ingest_seq", "arrival")
    )
    assert json.loads(merged_df.first().attributes) == reduce(
        patched, patches, base_document
    )


@pytest.mark.parametrize("rule", ["shallow", "patch"])
def test_sample_updates_are_validated_and_merged_without_python_udfs(
    spark, data_root, rule
):
    table_names = ["products", "product_updates", "categories", "competitors"]
    products, *validation_inputs = read_tables(
        spark, str(data_root / "sf0.1"), *table_names
    )
    valid_df = validate_product_updates(*validation_inputs).filter("reason IS NULL")
    plan = get_query_plan(
        merge_product_updates(products, valid_df, UPSERT_RULES[rule], "ingest_seq")
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_insert_keeps_first_price_per_key_and_upsert_keeps_last(spark, awkward_store):
    key = dict(product_id=1, competitor_id=1, scraped_at=day(100))
    updates = table(
        spark,
        "price_updates",
        [key | dict(price=10), key | dict(price=12, currency="EUR"), dict(price=1)],
    )
    original_df = awkward_store.read("price_history")

    def get_added_rows():
        return (
            awkward_store.read("price_history")
            .exceptAll(original_df)
            .select("id", "price", "currency")
            .collect()
        )

    assert [
        maintenance.insert_prices(awkward_store, updates).count for _ in range(2)
    ] == [1, 0]
    (inserted_row,) = get_added_rows()
    assert inserted_row[1:] == (10, "USD")
    for _ in range(2):
        maintenance.upsert_prices(awkward_store, updates)
        assert get_added_rows() == [(inserted_row.id, 12, "USD")]
    assert original_df.exceptAll(awkward_store.read("price_history")).isEmpty()
    assert collect_values(
        awkward_store.read("quarantine"), "origin_id", "reason", by="origin_id"
    ) == [(3, "no_product")]


def test_dimension_requests_are_idempotent(awkward, awkward_store):
    def apply_requests():
        maintenance.register_dimensions(awkward_store, awkward.read("admin_requests"))
        maintenance.upsert_competitors(awkward_store, awkward.read("admin_requests"))
        return [
            collect_rows(awkward_store.read(name))
            for name in ("competitors", "categories")
        ]

    for first_result, second_result in zip(apply_requests(), apply_requests()):
        assert_same_rows(second_result, first_result)
        assert (
            len({row["id"] for row in first_result})
            == len({row["name"] for row in first_result})
            == len(first_result)
        )


def test_patch_sets_updated_at_only_on_changed_products(awkward_store):
    original_df = awkward_store.read("products").select("id", "updated_at")
    assert (
        maintenance.patch_attributes(
            awkward_store, {"brand": 404}, "id IN (3, 4)"
        ).count
        == 2
    )
    assert collect_values(
        awkward_store.read("products").select("id", "updated_at").subtract(original_df),
        "id",
        by="id",
    ) == [3]


def test_deletes_preserve_referential_integrity_and_unrelated_rows(
    awkward, awkward_store
):
    deleted_rows = apply_deletes(
        awkward_store, awkward.read("admin_requests")
    ).removed.collect()
    deleted_ids = {
        name: {row.id for row in deleted_rows if row.table_name == name}
        for name in CORE_TABLES
    }
    remaining_rows = {
        name: collect_rows(awkward_store.read(name)) for name in CORE_TABLES
    }
    for name in CORE_TABLES:
        remaining_ids = [row["id"] for row in remaining_rows[name]]
        assert sorted([*deleted_ids[name], *remaining_ids]) == collect_values(
            awkward.read(name), "id", by="id"
        )
    for key in FOREIGN_KEYS:
        assert deleted_ids[key.parent] and not deleted_ids[key.parent] & {
            row[key.column] for row in remaining_rows[key.table]
        }
    rerun_result = apply_deletes(awkward_store, awkward.read("admin_requests"))
    assert rerun_result.removed.isEmpty() and rerun_result.cleared.isEmpty()


def test_audit_quarantines_violations_but_not_first_row_of_duplicate_key(spark, store):
    updates = table(
        spark,
        "product_updates",
        [dict(sku="A", name="a"), dict(sku="A"), dict(name="c", category_id=5)],
    )
    assert (
        sum(
            collect_values(
                audit_constraints(store, {"product_updates": updates}),
                "violations",
                by="rule",
            )
        )
        == 4
    )
    assert collect_values(
        store.read("quarantine"), "origin_id", "reason", by=["origin_id", "reason"]
    ) == [
        (2, "not_null:name"),
        (2, "unique"),
        (3, "foreign_key:category_id"),
        (3, "not_null:sku"),
    ]


def test_logged_upserts_apply_exactly_once_and_sql_reads_the_updated_brand(
    spark, store
):
    def get_skus_by_brand(brand):
        return collect_values(
            run_statement(store, "SELECT sku FROM products WHERE brand = ?", [brand]),
            "sku",
            by="sku",
        )

    versions = [
        dict(sku="A", name="a", attributes=json.dumps(dict(brand=brand)))
        for brand in ("O'Neil", None)
    ]
    assert (
        maintenance.upsert_products_with_log(
            store, table(spark, "product_updates", versions[:1])
        ).count
        == 2
    )
    assert get_skus_by_brand("O'Neil") == ["A"]
    updates = table(spark, "product_updates", versions)
    assert [
        maintenance.upsert_products_with_log(store, updates).count for _ in range(2)
    ] == [1, 0]
    assert (get_skus_by_brand("O'Neil"), get_skus_by_brand("null")) == ([], ["A"])
    assert store.read("product_changes").filter("ingest_seq = 2").first()[-3:] == (
        False,
        '"O\'Neil"',
        "null",
    )


def test_archiving_preserves_latest_prices_post_cutoff_alerts_and_highest_id(
    spark, store
):
    rows = [
        *make_price_series([100, 50, 90, 40, 41], id=[99, 2, 3, 4, 5]),
        *make_price_series([7, 8], product_id=2, scraped_at=[day(-50), None]),
    ]
    history = table(spark, "price_history", rows)
    store.commit(Write("append", "price_history", history))
    assert [archive_history(store, day(days)) for days in (2, 2, 3)] == [1, 0, 1]
    retained_df = store.read("price_history")
    assert_same_rows(
        collect_rows(retained_df.union(store.read("price_archive"))),
        collect_rows(history),
    )
    assert_same_rows(
        collect_rows(latest_prices(retained_df)), collect_rows(latest_prices(history))
    )
    assert collect_rows(detect_alerts(retained_df)) == [
        row
        for row in collect_rows(detect_alerts(history))
        if row["created_at"] >= day(3)
    ]
    assert store.highest_id("price_history") == 99


def test_archiving_selects_latest_rows_without_shuffling_full_history(
    spark, store, monkeypatch
):
    rows = [
        row
        for product_id in range(20)
        for row in make_price_series(range(100), product_id)
    ]
    store.commit(Write("append", "price_history", table(spark, "price_history", rows)))
    shuffled_row_counts = []
    original_commit = store.commit

    def commit_with_shuffle_metrics(*writes, **options):
        shuffled_row_counts.extend(count_shuffled_rows(write.rows) for write in writes)
        return original_commit(*writes, **options)

    monkeypatch.setattr(store, "commit", commit_with_shuffle_metrics)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert archive_history(store, day(90)) == 20 * 89
    assert sum(shuffled_row_counts) < len(rows) / 10
    assert (
        collect_values(store.read("price_history"), "price", by="id")
        == [*range(89, 100)] * 20
    )
