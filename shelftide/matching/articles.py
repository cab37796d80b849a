"""Resolve listings into articles using their names, attributes and prices.

Identical listing profiles are deduplicated before comparison. Profiles are blocked by code, model
number and name, and all pairs within a block or with similar names are scored. The score is a sum of
match and mismatch weights. Articles are the connected components of the accepted edges, so two
listings can match transitively, but never if their model numbers conflict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    nullif,
    size,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from shelftide.functions import documents, text
from shelftide.matching.codes import (
    CODE_ATTRIBUTES,
    group_products,
    product_codes,
    with_attribute_map,
)
from shelftide.matching.names import distinct_names, find_similar_names
from shelftide.operators.medians import typical_prices
from shelftide.operators.rows import computed_once, last_per_key, union_all
from shelftide.operators.tiles import tiled_join
from shelftide.sources.scratch import materialize

# (match, mismatch) weights per field; a null on either side scores 0. Retailers assign their own
# codes, so a code mismatch is not penalized. A retailer rarely lists the same article twice, so
# same-source pairs need more evidence than cross-source pairs.
ATTRIBUTE_WEIGHTS = {
    "barcode": (4.0, 0.0),
    "sku_original": (4.0, 0.0),
    "brand": (0.5, -2.0),
    "material": (0.5, -2.0),
    "category_id": (0.5, -0.5),
    "source_competitor_id": (-1.5, 0.0),
}
# Model numbers match if the names share at least one, and conflict if both have some but share none.
MODEL_NUMBER_WEIGHTS = (3.0, -6.0)
# Name scores range from -3.5 (no shared words) to +2.5 (one name contains every word of the other).
NAME_WEIGHTS = (-3.5, 2.5)
# A ratio of typical prices up to the first value is rewarded; one above the second is penalized.
PRICE_RATIOS = (1.35, 2.0)
PRICE_WEIGHTS = (1.5, -4.5)
MIN_MATCH_SCORE = 3.0

# A model number is a word with a letter and at least three digits, such as "qx-700".
_MODEL_NUMBER = r"^(?=.*\p{L})(?:\D*\d){3}"


def build_listing_profiles(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each listing's `id` and a `profile` struct of the fields used for matching."""
    words = text.words("name")
    attributes = {
        name: lower(trim(documents.as_string(col("members")[name])))
        for name in ("brand", "material")
    }
    profiles = with_attribute_map(products).withColumns(
        {
            "words": words,
            "models": F.filter(words, lambda word: word.rlike(_MODEL_NUMBER)),
            **{name: nullif(value, lit("")) for name, value in attributes.items()},
            **product_codes(),
        }
    )
    priced = profiles.join(
        typical_prices(prices).withColumnRenamed("product_id", "id"), "id", "left"
    )
    return priced.select(
        "id",
        struct("words", "models", *ATTRIBUTE_WEIGHTS, "typical_price").alias("profile"),
    )


def match_score(left: Column, right: Column) -> Column:
    """Score two listing profiles. A higher score means they are more likely the same article."""
    min_length = least(size(left["words"]), size(right["words"]))
    containment = try_divide(
        size(array_intersect(left["words"], right["words"])), min_length
    )
    both_have_models = least(size(left["models"]), size(right["models"])) > 0
    prices = (left["typical_price"], right["typical_price"])
    ratio = greatest(prices[0] / prices[1], prices[1] / prices[0])
    field_scores = [
        NAME_WEIGHTS[0] + containment * (NAME_WEIGHTS[1] - NAME_WEIGHTS[0]),
        when(
            arrays_overlap(left["models"], right["models"]), MODEL_NUMBER_WEIGHTS[0]
        ).when(both_have_models, MODEL_NUMBER_WEIGHTS[1]),
        when(ratio <= PRICE_RATIOS[0], PRICE_WEIGHTS[0]).when(
            ratio > PRICE_RATIOS[1], PRICE_WEIGHTS[1]
        ),
        *(
            when(left[name] == right[name], match_weight).when(
                left[name] != right[name], mismatch_weight
            )
            for name, (match_weight, mismatch_weight) in ATTRIBUTE_WEIGHTS.items()
        ),
    ]
    return sum(coalesce(score, lit(0.0)) for score in field_scores)


def find_profile_matches(
    profiles: DataFrame, min_score: float = MIN_MATCH_SCORE
) -> DataFrame:
    """Return the profile pairs (`a`, `b`), including self-pairs, with a `score` of at least `min_score`.

    Each pair includes its model numbers as `models_a` and `models_b`. Large blocks are split into
    tiles to handle skew.
    """

    def build_block_key(key_type: str, key: Column) -> Column:
        return concat(lit(f"{key_type}:"), nullif(key, lit("")))

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.dropna(subset=["block"]).selectExpr(
            "block", f"id AS {side}", f"profile AS profile_{side}"
        )

    name_key = build_block_key("name", array_join("words", " "))
    code_keys = (
        build_block_key(code, col("profile")[code]) for code in CODE_ATTRIBUTES
    )
    model_keys = transform(
        "profile.models", lambda model: build_block_key("model", model)
    )
    tokenized = profiles.withColumn("words", col("profile.words"))
    block_members = tokenized.withColumn(
        "block", explode(concat(array(name_key, *code_keys), model_keys))
    )

    # Each profile also probes the blocks of names similar to its own.
    names = materialize(distinct_names(tokenized.filter(size("words") > 0)))
    probe_keys = find_similar_names(names).join(
        names.select(col("name_id").alias("b"), name_key.alias("block")), "b"
    )
    probe_keys = materialize(
        probe_keys.join(names.selectExpr("name_id AS a", "words"), "a").select(
            "words", "block"
        )
    )
    probes = build_join_side(tokenized.join(probe_keys, "words"), "a").withColumn(
        "visits", lit(True)
    )
    pairs = tiled_join(
        union_all([build_join_side(block_members, "a"), probes]),
        build_join_side(block_members, "b"),
        "block",
    )
    pairs = pairs.filter(col("visits") | (col("a") <= col("b")))
    scored = computed_once(pairs, score=match_score(col("profile_a"), col("profile_b")))
    pair_columns = [
        "a",
        "b",
        "profile_a.models AS models_a",
        "profile_b.models AS models_b",
    ]
    return (
        scored.filter(col("score") >= min_score)
        .selectExpr(*pair_columns, "score")
        .distinct()
    )


def match_articles(
    products: DataFrame, prices: DataFrame, min_score: float = MIN_MATCH_SCORE
) -> DataFrame:
    """Assign each listing an `article_id`, the lowest product id in its article.

    `listing_count` and `source_count` are per-article counts. `match_score` is the listing's highest
    edge score within the article, or null if the listing is unmatched.
    """
    listings = materialize(build_listing_profiles(products, prices))
    profiles = materialize(
        listings.groupBy("profile").agg(
            F.min("id").alias("id"), count("*").alias("listings")
        )
    )
    edges = find_profile_matches(profiles, min_score)
    # A self-loop merges the listings that share a profile, so drop it for single-listing profiles.
    edges = edges.join(
        profiles.filter("listings = 1").selectExpr("id AS a", "id AS b"),
        ["a", "b"],
        "left_anti",
    )
    edges = materialize(edges)
    articles = materialize(
        group_products(profiles, _drop_conflicting_links(profiles, edges))
    )

    internal_edges = _with_groups(edges, articles).filter(
        col("group_a") == col("group_b")
    )
    endpoints = internal_edges.select(
        explode(array("a", "b")).alias("id"),
        col("group_a").alias("article_id"),
        "score",
    )
    matched_profiles = profiles.join(
        endpoints.groupBy("id", "article_id").agg(F.max("score").alias("match_score")),
        "id",
    )
    assignments = listings.join(
        materialize(matched_profiles.drop("id")), "profile", "left"
    ).selectExpr(
        "id AS product_id",
        "profile.source_competitor_id",
        "coalesce(article_id, id) AS article_id",
        "match_score",
    )
    assignments = materialize(assignments)
    article_counts = assignments.groupBy("article_id").agg(
        count("*").alias("listing_count"),
        count_distinct("source_competitor_id").alias("source_count"),
    )
    return assignments.join(materialize(article_counts), "article_id").select(
        "product_id",
        "source_competitor_id",
        "article_id",
        "listing_count",
        "source_count",
        "match_score",
    )


def _drop_conflicting_links(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) such that no path connects conflicting model numbers.

    Edges between profiles with identical model numbers, or none, form the initial components. Each
    component then keeps only its highest-scoring edge to a more specific one: from no model numbers to
    some, or from several to a subset. Every listing with model numbers therefore contains those of the
    most specific component in its article.
    """
    components = materialize(
        group_products(profiles, edges.filter(col("models_a") == col("models_b")))
    )
    cross_edges = _with_groups(
        edges.filter(col("models_a") != col("models_b")), components
    )
    directed_edges = union_all(
        cross_edges.selectExpr(
            f"group_{dst} AS a",
            f"group_{src} AS b",
            f"models_{dst} AS to",
            f"models_{src} AS start",
            "score",
        )
        for src, dst in ("ab", "ba")
    )
    is_more_specific = (size("to") > 0) & (
        (size("start") == 0) | (size(array_except("to", "start")) == 0)
    )
    best_edges = last_per_key(
        directed_edges.filter(is_more_specific), ["b"], ["score", -col("a")]
    )
    return best_edges.select("a", "b").union(
        components.filter("group_id != product_id").select("group_id", "product_id")
    )


def _with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = edges.join(
            groups.selectExpr(f"product_id AS {side}", f"group_id AS group_{side}"),
            side,
        )
    return edges
