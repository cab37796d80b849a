"""Tests that JSON exceeding VARIANT depth or precision limits is preserved by patches, loads and queries."""

import json
from random import Random

import pytest

from shelftide.analytics import attributes
from shelftide.functions import documents, stand_ins
from shelftide.functions.dates import timestamp_literal
from shelftide.functions.json_trees import dump, load
from shelftide.operators.cleaning import validate_records
from shelftide.operators.products import patch_products
from shelftide.plans.loading import load_records
from shelftide.sources.catalogs import parse_catalog_records
from shelftide.sources.feeds import parse_feed_records
from shelftide.sources.reading import read_shredded
from shelftide.sources.records import parse_custom_records
from tests.support import day, get_query_plan, table, collect_values

DEEPLY_NESTED_JSON = "[" * 1_100 + "]" * 1_100
BASE_RECORD = dict(
    source="Zo", source_id="1", name="Kettle", price=5.0, scraped_at=day(0)
)


@pytest.mark.parametrize(
    "value", [DEEPLY_NESTED_JSON, "1e400", "1" * 45], ids=["deep", "huge", "long"]
)
def test_patch_preserves_other_fields_and_is_idempotent(spark, value):
    json_texts = [
        f'{{"v": {value}, "old": 1}}',
        f"[{value}]",
        f'{{"v": {value}',
        '{"v": 2}',
    ]
    products = table(
        spark,
        "products",
        [dict(attributes=text, updated_at=day(0)) for text in json_texts],
    )
    for patched_at in (day(1), day(2)):
        products = patch_products(
            products, {"old": None, "new": {"size": 3.0}}, timestamp_literal(patched_at)
        )
        rows = [row.asDict() for row in products.orderBy("id").collect()]
        assert [(row["id"], row["attributes"], row["updated_at"]) for row in rows] == [
            (1, f'{{"new":{{"size":3}},"v":{value}}}', day(1)),
            (2, '{"new":{"size":3}}', day(1)),
            (4, '{"new":{"size":3},"v":2}', day(1)),
        ]
        products = table(spark, "products", rows)


def test_oversized_attributes_are_cleaned_like_regular_attributes(spark):
    fields = dict(
        a=None,
        b=" \u2003\x1c",
        c=[],
        d={},
        e=0,
        f=False,
        g=[None],
        h="é",
        i=3.0,
        description_length="x",
    )
    record = dict(
        BASE_RECORD, attributes=json.dumps(fields | {"blank": " \u2003\n", "z": 777})
    )
    regular_rows = [dict(record, description=text) for text in ("😀!", "", None)]
    oversized_rows = [
        dict(row, attributes=row["attributes"].replace("777", "1e400"))
        for row in regular_rows
    ]
    input_dfs = (
        table(spark, "scraped_records", rows) for rows in (regular_rows, oversized_rows)
    )
    regular_df, oversized_df = (
        validate_records(parse_custom_records(df)) for df in input_dfs
    )
    expected = [
        text.replace("777", "1e400")
        for text in collect_values(regular_df, "attributes", by="origin_id")
    ]
    assert collect_values(oversized_df, "attributes", by="origin_id") == expected
    assert (
        oversized_df.columns == regular_df.columns
        and "Python" not in get_query_plan(regular_df)
    )


def test_load_preserves_deeply_nested_json_in_products_and_quarantine(spark, store):
    records = [
        dict(BASE_RECORD, attributes=text)
        for text in (f'{{"brand":"Acme","d":{DEEPLY_NESTED_JSON}}}', '{"x":1}')
    ]
    load_records(
        store,
        parse_custom_records(
            table(spark, "scraped_records", [*records, dict(records[0], price=None)])
        ),
    )
    assert (
        store.read("products").first().attributes
        == f'{{"brand":"Acme","d":{DEEPLY_NESTED_JSON},"x":1}}'
    )
    assert read_shredded(store, "products").first().brand == "Acme"
    assert DEEPLY_NESTED_JSON in store.read("quarantine").first().content


def test_attribute_queries_read_oversized_documents_without_data_loss(spark):
    colors = "[" * 1_100 + '"Red",{"é":"Blue"}' + "]" * 1_100
    specs = '[{"name":"mass","value":1e400}]'
    nested_json = f'{{"brand":"Acme","colors":{colors},"specs":{specs},"weight_g":2.{"5" * 45},"review_count":1e400}}'
    json_texts = [
        nested_json,
        nested_json[:-1],
        '{"brand":"Zo","colors":["Blue"]}',
        None,
    ]
    products = table(spark, "products", [dict(attributes=text) for text in json_texts])

    def collect_sorted(df, *columns):
        return sorted(map(tuple, df.select(*columns).collect()))

    assert collect_sorted(attributes.color_arrays(products), "id", "colors_array") == [
        (1, colors),
        (3, '["Blue"]'),
    ]
    assert collect_sorted(
        attributes.products_containing(products, "$.colors", "Red"), "id"
    ) == [(1,)]
    assert collect_sorted(
        attributes.products_containing(products, "$.colors", "Blue"), "id"
    ) == [(3,)]
    assert collect_sorted(
        attributes.specs(products), "product_id", "spec_name", "spec_value"
    ) == [(1, "mass", "1e400")]
    typed_df = attributes.typed_attributes(products).selectExpr(
        "id", "brand", "string(weight_g)", "review_count"
    )
    assert collect_sorted(typed_df, "*") == [
        (1, "Acme", "2.56", None),
        (3, "Zo", None, None),
    ]
    lookups = [("$.brand", "Acme"), ("$.colors", colors), ("$.review_count", "1e400")]
    assert (
        collect_sorted(
            attributes.products_by_attribute(products, lookups),
            "attr_path",
            "attr_value",
        )
        == lookups
    )
    assert collect_sorted(attributes.attribute_keys(products), "*") == [
        (1, ["brand", "colors", "review_count", "specs", "weight_g"]),
        (3, ["brand", "colors"]),
    ]
    assert collect_sorted(
        attributes.attribute_rich_products(products), "id", "attribute_count"
    ) == [(1, 5)]
    assert "Python" not in get_query_plan(typed_df)


def test_placeholder_round_trip_matches_reference_parser(spark):
    def canonicalize_or_none(text):
        try:
            return dump(load(text), canonical=True)
        except ValueError:
            return None

    rng = Random(5)
    wrappers = [
        ("[", "]"),
        ('{"z": "]\\"", "a":', "}"),
        ("[3.0, ", ", -1e400]"),
        ('{"k":', ',"b":[1e400]}'),
    ]
    texts = [
        "[" * 20_000 + "]" * 20_000,
        '{"a":1,1e400 :2}',
        "[01e400]",
        '["1e400",1e400]',
        "]" + DEEPLY_NESTED_JSON + "[",
    ]
    texts += [
        "[" * depth + f"{{{DEEPLY_NESTED_JSON}:1}}" + "]" * depth
        for depth in (98, 99, 100)
    ]
    for _ in range(20):
        prefixes, suffixes = zip(*rng.choices(wrappers, k=rng.randint(995, 1_300)))
        text = "".join([*prefixes, '"é"', *reversed(suffixes)])
        # Add the valid document and two deliberately corrupted copies.
        offset = rng.randrange(len(text))
        texts += [
            text,
            text[:offset],
            text[:offset] + rng.choice('[]{}",:x') + text[offset:],
        ]
    serialized = stand_ins.restore_placeholders(
        documents.to_text(stand_ins.parse("text"))
    )
    for text, actual in (
        spark.createDataFrame(zip(texts), "text string")
        .select("text", serialized)
        .collect()
    ):
        assert actual == canonicalize_or_none(text)


def test_feed_and_catalog_parsers_preserve_deeply_nested_items_and_their_siblings(
    spark,
):
    def make_body(key, item, nested_fields):
        return json.dumps({key: [item | nested_fields, item, "deep"]}).replace(
            '"deep"', DEEPLY_NESTED_JSON
        )

    page = make_body("products", dict(id=1, title="Kettle", price=5), dict(tags="deep"))
    catalog = make_body(
        "Zo",
        dict(source_id="1", name="Kettle", price=5),
        dict(attributes=dict(tags="deep")),
    )
    payloads = table(
        spark, "feed_payloads", [dict(source="Zo", feed_format="rich", body=page)]
    )
    for records in (
        parse_feed_records(payloads),
        parse_catalog_records(table(spark, "catalog_files", [dict(body=catalog)])),
    ):
        nested, regular, rejected = (
            validate_records(records).orderBy("position").collect()
        )
        assert (nested.reason, regular.reason, rejected.reason) == (
            None,
            None,
            "not_object",
        )
        assert (
            f'"tags":{DEEPLY_NESTED_JSON}' in nested.attributes
            and rejected.content == DEEPLY_NESTED_JSON
        )
