"""Cluster price series by their price and stock behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, try_divide, when

from shelftide.analytics.aggregates import population_stddev
from shelftide.functions.money import mean_price
from shelftide.operators.ordered import previous
from shelftide.operators.series import filter_dated, order_series_by_time
from shelftide.schemas import SERIES_KEY
from shelftide.session import map_concurrently
from shelftide.sources.scratch import materialize

BEHAVIOR_FEATURES = ["change_rate", "variation", "out_share"]
# k-means only finds a local optimum, so run it with several seeds and keep the lowest-cost model.
NUM_KMEANS_RUNS = 3


def compute_behavior_features(
    prices: DataFrame, row_count_threshold: int = 10
) -> DataFrame:
    """Compute the price change rate, capped coefficient of variation and stock-out rate per series.

    Each feature ranges from 0 to 1. Only series with more than `row_count_threshold` dated rows are included.
    """
    lagged = order_series_by_time(filter_dated(prices)).annotate(
        old_price=previous("price")
    )
    row_count = count("*")
    mean = mean_price(F.sum("price"), row_count)
    variation = when(
        mean > 0, least(population_stddev(col("price")) / mean, lit(1.0))
    ).otherwise(0.0)
    features = lagged.groupBy(*SERIES_KEY).agg(
        row_count.alias("rows"),
        try_divide(count_if(col("price") != col("old_price")), row_count - 1).alias(
            "change_rate"
        ),
        variation.alias("variation"),
        (count_if(~col("in_stock")) / row_count).alias("out_share"),
    )
    return features.filter(col("rows") > row_count_threshold).drop("rows")


def cluster_series_by_behavior(prices: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the behavior features of each series, with its k-means cluster id as `segment`."""
    features = materialize(compute_behavior_features(prices))
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    vectors = VectorAssembler(
        inputCols=BEHAVIOR_FEATURES, outputCol="features"
    ).transform(features)
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="segment")
        for seed in range(NUM_KMEANS_RUNS)
    ]
    models = map_concurrently(
        prices.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
