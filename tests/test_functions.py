"""Tests for column expressions, using explicit examples and Python reference implementations."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.functions import dates, documents, money, text
from shelftide.schemas import PERCENT
from tests.brute_force.catalog import patched
from tests.brute_force.values import dumps, round_to_cents

few_batches = settings(max_examples=6, deadline=None, derandomize=True, database=None)

scalars = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.sampled_from([1.5, 3.0, "", "é", 'a"b'])
)
keys = st.sampled_from("abc")
json_values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(keys, inner),
    max_leaves=6,
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return [result for (result,) in df.select(function(df.value)).collect()]

    return evaluate


@pytest.fixture(scope="module")
def assert_maps(apply):
    def check(function, cases):
        assert dict(zip(cases, apply(function, cases))) == cases

    return check


def test_normalize_name_collapses_unicode_whitespace_and_preserves_case(assert_maps):
    cases = {"  Tall   LAMP ": "Tall LAMP", "\ta \n b　": "a b", "": "", None: None}
    assert_maps(text.normalize_name, cases)


def test_normalize_category(assert_maps):
    cases = {
        "kid's-shoes": "Kid'S Shoes",
        " home_garden\t": "Home Garden",
        "4k-TV": "4K Tv",
        "-sale-": " Sale ",
        "  ": "",
        "": "Uncategorized",
        None: "Uncategorized",
    }
    assert_maps(text.normalize_category, cases)


@few_batches
@given(st.lists(st.text("abZÉøΣσЖж家4'- .", max_size=8), min_size=40))
def test_title_case_matches_python(apply, values):
    assert apply(text.title_case, values) == [value.title() for value in values]


def test_sku_combines_uppercase_source_prefix_and_source_id(assert_maps):
    assert_maps(
        lambda source: text.sku(source, source),
        {"Norvexa": "NOR-Norvexa", "Zo": "ZO-Zo", "øßa": "ØSS-øßa"},
    )


def test_price_rounding_uses_exact_binary_value(apply):
    raw_prices = [29.999, 2.675, 2.665, 0.125, 0.0, -5.0, None, 99999999.99]
    expected = ["30.00", "2.67", "2.67", "0.12", "0", "0", "0", "99999999.99"]
    assert apply(money.clean_price, raw_prices) == [
        Decimal(value) for value in expected
    ]
    assert (
        apply(money.clean_price, [float("nan"), float("inf"), 99999999.996])
        == [None] * 3
    )


def test_three_decimal_price_rounding_matches_python(apply):
    prices = [thousandths / 1000 for thousandths in range(20_000)]
    assert apply(money.clean_price, prices) == [
        round_to_cents(price) for price in prices
    ]


@few_batches
@given(st.lists(st.floats(-1e12, 1e12), min_size=50))
def test_percentage_rounding_matches_python(apply, values):
    assert apply(lambda value: money.round_to_two_places(value, PERCENT), values) == [
        round_to_cents(value) for value in values
    ]


def test_cents_and_micros_round_trip_exactly(apply):
    prices = [Decimal("0.01"), Decimal("-3.10"), Decimal("99999999.99")]
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 1), datetime(2024, 3, 31, 2, 30)]
    assert (
        apply(lambda price: money.from_cents(money.to_cents(price)), prices) == prices
    )
    assert (
        apply(
            lambda timestamp: dates.from_micros(dates.to_micros(timestamp)), timestamps
        )
        == timestamps
    )


def test_weeks_start_on_sunday(assert_maps):
    cases = {
        date(2000, 1, 1): 199952,
        date(2023, 1, 1): 202301,
        date(2024, 1, 6): 202353,
        date(2024, 1, 7): 202401,
    }
    assert_maps(dates.year_week, cases)


def test_canonical_json(assert_maps):
    cases = {
        ' {"b": [3.0, 1e2, 1.50], "a": "\\u00e9 1.0,"}\n': '{"a":"é 1.0,","b":[3,100,1.5]}',
        "null": "null",
    }
    assert_maps(documents.canonical, cases)


def test_json_with_trailing_text_is_invalid(apply):
    # Synthetic JSON, deliberately malformed for this test.
    malformed = [
        "404 Not Found",
        "{}{}",
        "[1]]",
        "1,2",
        "1,0] x",
        "",
        " ",
        '{"a":',
        None,
    ]
    assert apply(documents.canonical, malformed) == [None] * len(malformed)


def test_json_paths_support_quoted_keys_and_array_indexes(assert_maps):
    cases = {
        '{"a b": [0, {"c": null}]}': "null",
        '{"a b": [0, {"c": "x"}]}': "x",
        '{"a b": 1}': None,
    }
    assert_maps(
        lambda raw: documents.as_text(
            documents.at_path(documents.parse(raw), '$."a b"[1].c')
        ),
        cases,
    )


@few_batches
@given(
    st.lists(json_values, min_size=15, max_size=15), st.dictionaries(keys, json_values)
)
def test_merge_patch_follows_the_standard(apply, targets, patch):
    merged = apply(
        lambda raw: documents.to_text(
            documents.merge_patch(documents.parse(raw), patch)
        ),
        map(json.dumps, targets),
    )
    assert merged == [dumps(patched(target, patch)) for target in targets]
