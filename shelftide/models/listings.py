"""Predict a listing's category and price from its name and attributes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exp,
    lit,
    log,
    lower,
    nullif,
    size,
    when,
)

from shelftide.analytics.lookups import with_category
from shelftide.functions import documents, text
from shelftide.functions.dates import timestamp_literal
from shelftide.matching.codes import with_attribute_map
from shelftide.operators.medians import typical_prices
from shelftide.schemas import DEFAULT_CATEGORY
from shelftide.sources.scratch import materialize

DESCRIPTIVE_ATTRIBUTES = ("brand", "material")

# Number of hashed features, which bounds model size regardless of catalog size.
FEATURE_WIDTH = 65_536
CATEGORY_SMOOTHING = 1.0
# Ridge penalty in units of training rows: a term with this frequency shrinks to half its observed effect.
PRICE_RIDGE_PENALTY = 0.5


def _with_terms(products: DataFrame, *extra_terms: Column) -> DataFrame:
    """Add `terms`: the name's words that contain no digits, plus selected attributes as `key=value`.

    Words with digits are model numbers and sizes, which do not generalize to other articles.
    """
    words = F.filter(text.words("name"), lambda word: ~word.rlike(r"\d"))
    attribute_terms = (
        concat(lit(f"{name}="), lower(documents.as_string(col("members")[name])))
        for name in DESCRIPTIVE_ATTRIBUTES
    )
    # A placeholder token gives the models a feature for names with no usable words.
    metadata_terms = array_compact(
        array(*attribute_terms, *extra_terms, when(size(words) == 0, "no words"))
    )
    return with_attribute_map(products).withColumn(
        "terms", concat(words, metadata_terms)
    )


def _listed_before(cutoff: datetime) -> Column:
    return coalesce(col("first_seen_at") < timestamp_literal(cutoff), lit(False))


def _split_and_vectorize(
    listings: DataFrame, num_features: int
) -> tuple[DataFrame, DataFrame]:
    """Hash all terms into `features` and split the rows into training and scoring sets."""
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    ).transform(listings)
    return hashed.filter("is_training"), hashed.filter(~col("is_training"))


def predict_categories(
    products: DataFrame,
    categories: DataFrame,
    train_before: datetime,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train on labelled products first seen before `train_before` and predict a category for the rest.

    Complement naive Bayes trains in one pass and is robust to class imbalance.
    """
    label = nullif(col("category"), lit(DEFAULT_CATEGORY))
    listings = _with_terms(with_category(products, categories)).select(
        col("id").alias("product_id"),
        label.alias("actual_category"),
        "terms",
        (label.isNotNull() & _listed_before(train_before)).alias("is_training"),
    )
    listings = materialize(listings)
    if listings.filter("is_training").isEmpty():
        return listings.selectExpr(
            "product_id", "actual_category", "'' AS predicted_category"
        ).limit(0)
    training, scoring = _split_and_vectorize(listings, num_features)
    indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(training)
    model = NaiveBayes(modelType="complement", smoothing=CATEGORY_SMOOTHING).fit(
        indexer.transform(training)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return decoder.transform(model.transform(scoring)).select(
        "product_id", "actual_category", "predicted_category"
    )


def estimate_fair_prices(
    products: DataFrame,
    prices: DataFrame,
    train_before: datetime,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train on priced products first seen before `train_before` and estimate a typical price for the rest.

    Ridge regression on the log price gives each term, such as a material, a multiplicative effect.
    """
    category_term = concat(lit("category="), col("category_id").cast("string"))
    listings = _with_terms(products, category_term).withColumnRenamed(
        "id", "product_id"
    )
    is_training = col("typical_price").isNotNull() & _listed_before(train_before)
    listings = listings.join(typical_prices(prices), "product_id", "left")
    listings = materialize(
        listings.select(
            "product_id", "typical_price", "terms", is_training.alias("is_training")
        )
    )
    training_count = listings.filter("is_training").count()
    if not training_count:
        return listings.selectExpr(
            "product_id", "typical_price", "0D AS estimated_price"
        ).limit(0)
    training, scoring = _split_and_vectorize(listings, num_features)
    ridge = LinearRegression(
        regParam=PRICE_RIDGE_PENALTY / training_count, standardization=False
    )
    model = ridge.fit(training.withColumn("label", log("typical_price")))
    return model.transform(scoring).select(
        "product_id", "typical_price", exp("prediction").alias("estimated_price")
    )
