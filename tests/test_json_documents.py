"""Tests that JSON with deep nesting, truncated escapes or unusual numbers causes no job failures or data loss."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.analytics.attribute_paths import path_profile, search_values
from shelftide.functions import documents, json_trees
from shelftide.operators.outsized_documents import canonical_attributes
from shelftide.operators.products import UPSERT_RULES, merge_product_updates
from shelftide.plans.maintenance import upsert_products
from shelftide.sources.store import Write
from tests.support import table, collect_values


def make_nested_json(depth, inner):
    return '{"a":' * depth + inner + "}" * depth


def products(spark, *json_strings):
    return table(
        spark,
        "products",
        [dict(sku="A", name="a", attributes=text) for text in json_strings],
    )


def test_search_handles_backslashes_lone_surrogates_and_deep_nesting(spark):
    # The truncated escapes and documents are synthetic test data.
    json_strings = [
        r'{"a":"Apple pie \ud83d"}',
        r'{"k\ud83d":"Apple"}',
        r'["AC\\DC", 5]',
        make_nested_json(1_100, '"Apple"')[:-1],
    ]
    df = products(
        spark,
        *json_strings,
        *(make_nested_json(depth, '"Apple"') for depth in (600, 1_100, 30_000)),
    )
    nested_paths = ["$" + ".a" * depth for depth in (600, 1_100, 30_000)]
    assert collect_values(search_values(df, "Apple%"), "path", by="id") == [
        "$.a",
        '$."k?"',
        *nested_paths,
    ]
    assert collect_values(search_values(df, "AC\\D_"), "path", by="id") == ["$[0]"]
    assert search_values(df, "5").isEmpty()


def test_path_profile_counts_every_valid_document(spark):
    json_strings = [
        r'{"k\ud83d":1}',
        make_nested_json(600, "1"),
        make_nested_json(1_100, "true"),
        "[NaN]",
        '{"a":1,"a":2}',
        "1 2",
        None,
    ]
    counts = {
        row[:2]: row.value_count
        for row in path_profile(products(spark, *json_strings)).collect()
    }
    assert counts["$", "object"] == 3 and len(counts) == 1_103
    assert counts['$."k?"', "number"] == counts["$" + ".a" * 1_100, "boolean"] == 1


def test_patch_applies_at_nesting_depth_600(spark):
    updates = table(
        spark,
        "product_updates",
        [dict(sku="A", name="a", attributes=make_nested_json(600, '{"x":null,"z":3}'))],
    )
    merged_df = merge_product_updates(
        products(spark, make_nested_json(600, '{"x":1,"y":2}')),
        updates,
        UPSERT_RULES["patch"],
        "ingest_seq",
    )
    assert merged_df.first().attributes == make_nested_json(600, '{"y":2,"z":3}')


@pytest.mark.parametrize("rule", UPSERT_RULES)
def test_upserts_preserve_documents_that_spark_cannot_parse(spark, store, rule):
    nested_json = make_nested_json(1_100, "1")
    high_precision_json = f'{{"huge":1e400,"long":0.{"123456789" * 5}}}'
    stored = dict(
        A=f'{{"brand":"Acme","d":{nested_json}}}',
        B=nested_json[:-1],
        C=high_precision_json,
        D='{"y":2.0}',
        E='{"y":2}',
    )
    updates = dict.fromkeys(stored, '{"x":1}') | dict(D=nested_json)

    def make_df(table_name, attributes_by_sku):
        return table(
            spark,
            table_name,
            [
                dict(sku=sku, name="a", attributes=text)
                for sku, text in attributes_by_sku.items()
            ],
        )

    store.commit(Write("append", "products", make_df("products", stored)))
    upserted_df = upsert_products(
        store, make_df("product_updates", updates), UPSERT_RULES[rule]
    ).rows
    assert collect_values(
        upserted_df.withColumn("attributes", canonical_attributes(upserted_df)),
        "attributes",
        by="sku",
    ) == [
        stored["A"][:-1] + ',"x":1}',
        '{"x":1}',
        high_precision_json[:-1] + ',"x":1}',
        nested_json[:-1] + ',"y":2}',
        '{"x":1,"y":2}',
    ]


def test_equal_numbers_have_the_same_canonical_form(spark):
    text = '[1e7, 10000000.0, 1E2, -2.5e10, 1e-7, 0.0000001, 1e25, 1.5e0, 1e300, "1.0E7]", {"1.0": 3.0}]'
    expected = f'[10000000,10000000,100,-25000000000,0.0000001,0.0000001,{10**25},1.5,1.0E300,"1.0E7]",{{"1.0":3}}]'
    assert (
        products(spark, text).select(documents.canonical("attributes")).first()[0]
        == expected
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'[]{},:" 1', '"a":', '"[":', r'"\"}"', "[]", "{}", "null"]),
        max_size=9,
    )
)
def test_level_by_level_parsing_matches_whole_document_parsing(tokens):
    text = f"[{''.join(tokens)}]"
    try:
        expected = json_trees.load(text)
    except ValueError:
        with pytest.raises(ValueError):
            json_trees._load_by_levels(text)
    else:
        assert json_trees._load_by_levels(text) == expected
        assert json.loads(json_trees.dump(expected)) == json.loads(text)
