"""Tests for name similarity, graph algorithms and article matching."""

import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelftide.functions import documents
from shelftide.matching import names
from shelftide.matching.articles import (
    MIN_MATCH_SCORE,
    find_profile_matches,
    build_listing_profiles,
    match_articles,
    match_score,
)
from shelftide.matching.codes import CODE_ATTRIBUTES
from shelftide.operators import graphs, tiles
from shelftide.queries.inputs import read_tables
from shelftide.queries.market import price_leader_scores
from shelftide.sources.scratch import materialize
from tests.brute_force import graphs as by_hand
from tests.support import (
    assert_same_rows,
    read_data_folder,
    collect_rows,
    make_price_series,
    table,
    collect_values,
)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similarity_join_matches_brute_force_for_short_and_long_names(
    spark, threshold, monkeypatch
):
    monkeypatch.setattr(names, "PRODUCTS_PER_TILE", 2)
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 3)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(45)]
    base_names = [
        rng.sample(vocabulary, length)
        for length in [*range(1, 18), 25, 40]
        for _ in range(2)
    ]
    variants = (
        [word for word in base if rng.random() < 0.93]
        + rng.sample(vocabulary, rng.choice([0, 0, 1, 2]))
        for base in base_names * 8
    )
    products = [
        dict(id=product_id, name=" ".join(words))
        for product_id, words in enumerate(variants)
    ]
    expected = list(by_hand.similar_product_names({"products": products}, threshold))
    assert_same_rows(
        collect_rows(
            names.find_similar_products(table(spark, "products", products), threshold)
        ),
        expected,
    )


def test_similarity_join_prunes_candidates_for_long_names_with_common_tokens(
    spark, monkeypatch
):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    bases = [rng.sample(vocabulary, 30) for _ in range(300)]
    variants = [
        *bases,
        *(base[:24] for base in bases[:20]),
        *([*base[:28], *"abcde"] for base in bases[20:40]),
    ]
    products = [
        dict(id=product_id, name=" ".join(words))
        for product_id, words in enumerate(variants)
    ]
    candidate_dfs, original = [], names.computed_once
    monkeypatch.setattr(
        names,
        "computed_once",
        lambda df, **kwargs: candidate_dfs.append(df) or original(df, **kwargs),
    )
    expected = list(by_hand.similar_product_names({"products": products}, 0.8))
    assert_same_rows(
        collect_rows(names.find_similar_products(table(spark, "products", products))),
        expected,
    )
    assert len(expected) == 40 and candidate_dfs[0].count() < 80


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:398]),
        tuple(nodes[398:]),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    components = by_hand.connected_components(edges)
    expected = [
        dict(node=node, component=min(members), size=len(members))
        for node, members in components.items()
    ]
    assert_same_rows(collect_rows(graphs.connected_components(edges_df)), expected)


def test_pagerank_converges_on_sample_follower_graph(spark, data_root):
    folder = str(data_root / "sf0.01")
    expected = list(by_hand.price_leader_scores(read_data_folder(folder)))
    assert_same_rows(collect_rows(price_leader_scores(spark, folder)), expected)


def listed(spark, listings, source_ids=None):
    """Build product and price DataFrames from (name, attributes, price) tuples, with distinct sources by default."""
    products = [
        dict(
            name=name, attributes=json.dumps(attributes), source_competitor_id=source_id
        )
        for source_id, (name, attributes, _) in zip(
            source_ids or range(len(listings)), listings
        )
    ]
    prices = [
        row
        for i, listing in enumerate(listings, start=1)
        for row in make_price_series([listing[2]], i)
    ]
    return table(spark, "products", products), table(spark, "price_history", prices)


def test_matching_compares_full_blocks_splits_conflicting_models_and_is_stricter_within_a_source(
    spark,
):
    barcode_attrs = dict(barcode="77")
    brand_attrs = dict(brand="Velmora", material="Steel")
    listings = [
        (1, "Zz Hose", barcode_attrs, 400),
        (2, "Alpha Desk Lamp", barcode_attrs, 20),
        (3, "Alpha Garden Sofa", barcode_attrs, 3000),
        (4, "Alpha Lamp", barcode_attrs, 20),
        (1, "Velmora Quiet Steel Kettle KT-100", brand_attrs, 40),
        (1, "Velmora Quiet Steel Kettle", brand_attrs, 40),
        (1, "Velmora Quiet Steel Kettle KT-200", brand_attrs, 40),
        (2, "Velmora Quiet Steel Kettle KT-100 KT-200", brand_attrs, 40),
        (3, "Velmora Kettle AB-999 KT-200", brand_attrs, 40),
        *[(1, "Plain Mug", {}, 3)] * 2,
        *[(1, "Plain Cup", dict(barcode="88"), 3)] * 2,
        (1, "Plain Jug", {}, 3),
        (2, "Plain Jug", {}, 3),
    ]
    articles = match_articles(
        *listed(spark, [row[1:] for row in listings], [row[0] for row in listings])
    )
    assert collect_values(articles, "article_id", by="product_id") == [
        1,
        2,
        3,
        2,
        5,
        5,
        7,
        5,
        7,
        10,
        11,
        12,
        12,
        14,
        14,
    ]


def test_profile_matches_in_large_block_equal_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 7)
    rng = random.Random(4)
    words = ["oak", "lamp", "desk", "tall", "x-100", "x-200"]
    listings = [
        (" ".join(rng.sample(words, 3)), dict(barcode="1"), rng.randint(10, 60))
        for _ in range(50)
    ]
    profiles = materialize(build_listing_profiles(*listed(spark, listings)))
    pairs = profiles.toDF("a", "one").join(
        profiles.toDF("b", "other"), col("a") <= col("b")
    )
    expected = pairs.filter(match_score(col("one"), col("other")) >= MIN_MATCH_SCORE)
    assert collect_values(
        find_profile_matches(profiles), "a", "b", by=["a", "b"]
    ) == collect_values(expected, "a", "b", by=["a", "b"])


def test_matching_combines_name_attribute_and_price_similarity(spark):
    listings = [
        ("Velmora Steel Kettle KT-100", dict(brand="Velmora", barcode="11"), 40),
        ("KT-100 kettle by VELMORA (boxed)", dict(brand="velmora"), 44),
        ("Velmora Steel Kettle KT-200", dict(brand="Velmora"), 40),
        ("Lid for Kettle KT-100", dict(brand="Velmora"), 4),
        ("Garden Hose", dict(barcode="11"), 400),
        ("Plain Oak Reading Lamp", dict(material="Oak"), 20),
        ("Plain Oak Reading Lamp New", dict(material="Oak"), 21),
        ("Plain Oak Reading Lamp", dict(material="Oak"), 200),
        ("Plain Oak Reading Lamp", dict(material="Oak"), 210),
    ]
    articles = match_articles(*listed(spark, listings))
    assert collect_values(articles, "article_id", by="product_id") == [
        1,
        1,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
    ]
    assert collect_values(articles, "source_count", by="product_id") == [
        2,
        2,
        1,
        1,
        1,
        2,
        2,
        2,
        2,
    ]


def test_matching_has_high_recall_with_product_codes_held_out(spark, data_root):
    folder = str(data_root / "sf0.01")
    products, prices = read_tables(spark, folder, "products", "price_history")
    without_codes = documents.merge_patch(
        documents.parse("attributes"), dict.fromkeys(CODE_ATTRIBUTES)
    )
    matched = match_articles(
        products.withColumn("attributes", documents.to_text(without_codes)), prices
    )
    article_ids = dict(matched.select("product_id", "article_id").collect())
    group_ids = {
        row["product_id"]: row["group_id"]
        for row in by_hand.product_match_groups(read_data_folder(folder))
    }

    def count_pairs(labels):
        return sum(size * (size - 1) // 2 for size in Counter(labels).values())

    assert count_pairs(
        (article_ids[product], group_ids[product]) for product in group_ids
    ) >= 0.95 * count_pairs(group_ids.values())
    # Codes are often missing, so they confirm only some of the true pairs; this bound guards against over-merging.
    assert count_pairs(article_ids.values()) <= 3 * count_pairs(group_ids.values())
