"""One-step-ahead price and stock-out forecasts, trained on historical observations."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    exp,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    size,
    sort_array,
    when,
)

from shelftide.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from shelftide.operators.series import (
    filter_dated,
    order_series_by_time,
    filter_positive_prices,
)
from shelftide.schemas import OBSERVATION_KEY
from shelftide.sources.scratch import materialize

PRICE_LOOKBACK_ROWS = 9
STOCK_LOOKBACK_ROWS = 8
# A price that differs from the recent median by this factor is treated as a scraping error, not a promotion.
OUTLIER_FACTOR = 3
# Ridge penalty in units of training rows. Prevents extreme coefficients for rarely active features.
RIDGE_PENALTY = 1.0


def _with_lag_features(prices: DataFrame, column: str, num_lags: int) -> DataFrame:
    """Add `recent` (lagged values, newest first) and `staleness`, dropping the first row of each series.

    Staleness grows from 0 towards 1 with the time since the previous observation, and is 0.5 after a day.
    """

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = array(
            *(lag(column, offset).over(window) for offset in range(1, num_lags + 1))
        )
        elapsed = seconds_between(lag("scraped_at").over(window), "scraped_at").cast(
            "double"
        )
        return df.withColumns(
            {"recent": lags, "staleness": elapsed / (elapsed + 24 * SECONDS_PER_HOUR)}
        )

    lagged = order_series_by_time(prices, lookback=num_lags).with_frames(
        add_lag_columns
    )
    return lagged.filter(col("staleness").isNotNull()).withColumn(
        "recent", array_compact("recent")
    )


def _fit_and_predict(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    cutoff: datetime,
    passthrough_columns: list[Column],
) -> DataFrame:
    """Fit a single-pass ridge regression on labelled rows before the cutoff; return later rows with `prediction`."""
    model_columns = [
        value.cast("double").alias(name)
        for name, value in {**features, "label": label}.items()
    ]
    examples = materialize(
        df.select(*OBSERVATION_KEY, *passthrough_columns, *model_columns)
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    before_cutoff = col("scraped_at") < timestamp_literal(cutoff)
    training = examples.filter(before_cutoff & col("label").isNotNull())
    scoring = examples.filter(~before_cutoff)
    training_count = training.count()
    if not training_count:
        return scoring.withColumn("prediction", lit(0.0))
    ridge = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY / training_count, standardization=False
    )
    return ridge.fit(training).transform(scoring)


def forecast_prices(prices: DataFrame, train_before: datetime) -> DataFrame:
    """Predict each price from `train_before` on, using only earlier observations of its series.

    The baseline is the last price, or the recent median if the last price was an outlier. The model
    predicts the log return from that baseline: how far a price reverts to the median after a promotion
    or an increase, and how much of the last change is reversed. Outliers are unpredictable, so they are
    excluded from the training labels.
    """

    def log_return(start: Column, end: Column) -> Column:
        log_diff = log(end) - log(start)
        return when(F.abs(log_diff) < math.log(OUTLIER_FACTOR), log_diff)

    # Use an odd number of prices so the median is an observed value and is never averaged with an outlier.
    median_index = floor((size("recent") - 1) / 2).cast("int")
    lagged = _with_lag_features(
        filter_positive_prices(prices), "price", PRICE_LOOKBACK_ROWS
    )
    lagged = lagged.withColumn(
        "median", sort_array(F.slice("recent", 1, 2 * median_index + 1))[median_index]
    )
    last_price = col("recent")[0]
    median = col("median")
    baseline = when(log_return(last_price, median).isNull(), median).otherwise(
        last_price
    )
    reversion = coalesce(log_return(last_price, median), lit(0.0))
    features = {
        "below_median": greatest(reversion, lit(0.0)),
        "above_median": least(reversion, lit(0.0)),
        "stale_pull": reversion * col("staleness"),
        "last_move": coalesce(log_return(last_price, get("recent", 1)), lit(0.0)),
    }
    passthrough_columns = [
        last_price.alias("previous_price"),
        col("price").alias("actual_price"),
        baseline.alias("start"),
    ]
    scored = _fit_and_predict(
        lagged,
        features,
        log_return(baseline, col("price")),
        train_before,
        passthrough_columns,
    )
    predicted_price = (col("start") * exp("prediction")).alias("predicted_price")
    return scored.select(
        *OBSERVATION_KEY, "previous_price", "actual_price", predicted_price
    )


def stock_out_risk(prices: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the out-of-stock probability for each observation from `train_before` on.

    Fits a linear probability model on the last stock status, its age and the recent stock-out rate. It
    predicts the change from the last status, so it falls back to that status without training data.
    """
    observations = filter_dated(prices).filter(col("in_stock").isNotNull())
    lagged = _with_lag_features(
        observations.withColumn("out", (~col("in_stock")).cast("int")),
        "out",
        STOCK_LOOKBACK_ROWS,
    )
    was_out = col("recent")[0]
    staleness = col("staleness")
    stock_out_rate = size(array_remove("recent", 0)) / size("recent")
    features = {
        "was_out": was_out,
        "stale_out": was_out * staleness,
        "stale_in": (1 - was_out) * staleness,
        "long_out": was_out * stock_out_rate,
        "lately_out": (1 - was_out) * stock_out_rate,
    }
    passthrough_columns = [(~col("in_stock")).alias("is_out")]
    scored = _fit_and_predict(
        lagged, features, col("out") - was_out, train_before, passthrough_columns
    )
    probability = least(
        greatest(col("was_out") + col("prediction"), lit(0.0)), lit(1.0)
    )
    return scored.select(
        *OBSERVATION_KEY, "is_out", probability.alias("out_probability")
    )
