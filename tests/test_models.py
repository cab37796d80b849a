"""Tests for model accuracy on held-out rows and for data leakage into predictions."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelftide.functions.dates import timestamp_literal
from shelftide.models import forecasts, listings
from shelftide.models.segments import BEHAVIOR_FEATURES
from shelftide.queries import learning
from shelftide.queries.learning import LISTINGS_CUTOFF, OBSERVATIONS_CUTOFF
from shelftide.schemas import OBSERVATION_KEY
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    run_sql,
    make_price_series,
    table,
)

STEPS_SQL = """
    SELECT product_id, competitor_id, scraped_at, {columns} FROM price_history WHERE scraped_at IS NOT NULL AND {known}
    WINDOW series AS (PARTITION BY product_id, competitor_id ORDER BY scraped_at)
    QUALIFY row_number() OVER series > 1 AND scraped_at >= '2024-03-01'
"""
BASE_RATE_SQL = "SELECT avg((NOT in_stock)::INT) AS rate FROM price_history WHERE scraped_at < '2024-03-01'"
TYPICAL_PRICES_SQL = """
    SELECT p.id AS product_id, median(price::DOUBLE) AS typical_price
    FROM products p LEFT JOIN price_history ON p.id = product_id AND price > 0
    GROUP BY p.id, first_seen_at HAVING coalesce(first_seen_at < '2024-01-01' AND typical_price > 0, false) = {training}
"""

# Expected output of each model, excluding the prediction (the last column).
GROUND_TRUTH_SQL = {
    "category_prediction": """
        SELECT p.id AS product_id, nullif(c.name, 'Uncategorized') AS actual_category
        FROM products p LEFT JOIN categories c ON c.id = category_id
        WHERE actual_category IS NULL OR first_seen_at IS NULL OR first_seen_at >= '2024-01-01'
    """,
    "fair_price_estimate": TYPICAL_PRICES_SQL.format(training=False),
    "next_price_forecast": STEPS_SQL.format(
        columns="lag(price) OVER series AS previous_price, price AS actual_price",
        known="price > 0",
    ),
    "stock_out_risk": STEPS_SQL.format(
        columns="NOT in_stock AS is_out", known="in_stock IS NOT NULL"
    ),
    "price_behavior_segments": """
        SELECT product_id, competitor_id, avg((price <> old_price)::INT) AS change_rate,
               if(avg(price) > 0, least(stddev_pop(price) / avg(price), 1), 0) AS variation,
               avg((in_stock IS FALSE)::INT) AS out_share
        FROM (SELECT *, lag(price) OVER (PARTITION BY product_id, competitor_id ORDER BY scraped_at) AS old_price
              FROM price_history WHERE scraped_at IS NOT NULL)
        GROUP BY ALL HAVING count(*) > 10
    """,
}


@pytest.fixture(scope="module")
def predicted(spark):
    return cache(
        lambda name, folder: collect_rows(getattr(learning, name)(spark, folder))
    )


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def column(rows, name):
    return np.array([float(row[name]) for row in rows])


@pytest.mark.parametrize("name", GROUND_TRUTH_SQL)
def test_output_matches_ground_truth_and_has_no_null_predictions(
    predicted, folder, name
):
    rows = predicted(name, folder)
    assert_same_rows(
        [dict([*row.items()][:-1]) for row in rows],
        run_sql(folder, GROUND_TRUTH_SQL[name]),
    )
    assert rows and all([*row.values()][-1] is not None for row in rows)


def test_category_prediction_accuracy_exceeds_threshold(predicted, sample):
    rows = predicted("category_prediction", sample)
    assert "Uncategorized" not in {row["predicted_category"] for row in rows}
    is_correct = [
        row["predicted_category"] == row["actual_category"]
        for row in rows
        if row["actual_category"]
    ]
    assert np.mean(is_correct) > 0.75


def test_fair_price_estimates_halve_median_baseline_error(predicted, sample):
    rows = [
        row for row in predicted("fair_price_estimate", sample) if row["typical_price"]
    ]
    baseline = np.median(
        column(
            run_sql(sample, TYPICAL_PRICES_SQL.format(training=True)), "typical_price"
        )
    )

    def mean_absolute_log_error(estimate):
        return np.abs(np.log(estimate / column(rows, "typical_price"))).mean()

    assert (
        mean_absolute_log_error(column(rows, "estimated_price"))
        <= mean_absolute_log_error(baseline) / 2
    )


def test_price_forecasts_beat_last_price_baseline(predicted, sample):
    rows = predicted("next_price_forecast", sample)

    def mean_squared_log_error(column_name):
        return np.mean(
            np.log(column(rows, column_name) / column(rows, "actual_price")) ** 2
        )

    assert mean_squared_log_error("predicted_price") < 0.9 * mean_squared_log_error(
        "previous_price"
    )


def test_stock_out_risk_beats_base_rate_brier_score(predicted, sample):
    rows = predicted("stock_out_risk", sample)
    (baseline,) = run_sql(sample, BASE_RATE_SQL)
    probabilities = column(rows, "out_probability")
    labels = column(rows, "is_out")
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.7 * np.mean(
        (baseline["rate"] - labels) ** 2
    )


def test_behavior_segments_form_compact_clusters(predicted, sample):
    rows = predicted("price_behavior_segments", sample)
    points = np.column_stack([column(rows, name) for name in BEHAVIOR_FEATURES])
    labels = column(rows, "segment").astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_listing_models_have_no_target_leakage(awkward):
    products, categories, prices = map(
        awkward.read, ["products", "categories", "price_history"]
    )
    holdout_ids = [
        row.id
        for row in products.filter(
            col("first_seen_at") >= timestamp_literal(LISTINGS_CUTOFF)
        ).collect()
    ]

    def perturb_target(df, id_col, target_col):
        return df.withColumn(
            target_col,
            when(col(id_col).isin(holdout_ids), 2).otherwise(col(target_col)),
        )

    def predict_categories(catalog):
        return collect_rows(
            listings.predict_categories(catalog, categories, LISTINGS_CUTOFF).drop(
                "actual_category"
            )
        )

    def estimate_prices(history):
        return collect_rows(
            listings.estimate_fair_prices(products, history, LISTINGS_CUTOFF).drop(
                "typical_price"
            )
        )

    assert_same_rows(
        predict_categories(perturb_target(products, "id", "category_id")),
        predict_categories(products),
    )
    assert_same_rows(
        estimate_prices(perturb_target(prices, "product_id", "price")),
        estimate_prices(prices),
    )


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (forecasts.forecast_prices, "predicted_price"),
        (forecasts.stock_out_risk, "out_probability"),
    ],
)
def test_forecasts_do_not_leak_current_or_future_observations(
    awkward, tiny_segments, model, prediction
):
    prices = awkward.read("price_history")
    should_perturb = col("scraped_at") >= timestamp_literal(day(10))
    perturbed_prices = prices.withColumns(
        {
            "price": when(should_perturb, col("price") * 3).otherwise(col("price")),
            "in_stock": col("in_stock") != should_perturb,
        }
    )

    def predict_through_day_10(history):
        predictions = model(history, OBSERVATIONS_CUTOFF).filter(
            col("scraped_at") <= timestamp_literal(day(10))
        )
        return collect_rows(predictions.select(*OBSERVATION_KEY, prediction))

    assert_same_rows(
        predict_through_day_10(perturbed_prices), predict_through_day_10(prices)
    )


def test_empty_training_set_yields_no_listing_predictions_and_forecasts_last_price(
    spark, awkward
):
    products = table(
        spark, "products", [dict(name="Lamp", category_id=1, first_seen_at=day(0))]
    )
    prices = table(spark, "price_history", make_price_series([5, 6]))
    assert listings.predict_categories(
        products, awkward.read("categories"), LISTINGS_CUTOFF
    ).isEmpty()
    assert listings.estimate_fair_prices(products, prices, LISTINGS_CUTOFF).isEmpty()
    assert (
        forecasts.forecast_prices(prices, OBSERVATIONS_CUTOFF).first().predicted_price
        == 5
    )


def test_models_fit_on_single_training_row(spark, awkward):
    products = table(
        spark,
        "products",
        [dict(name="", category_id=1, first_seen_at=day(-99)), dict(name="Lamp")],
    )
    prices = table(spark, "price_history", make_price_series([5, 5, 5]))
    predictions = listings.predict_categories(
        products, awkward.read("categories"), LISTINGS_CUTOFF
    )
    assert predictions.first() == (2, None, "Audio Gear")
    assert listings.estimate_fair_prices(
        products, prices, LISTINGS_CUTOFF
    ).first().estimated_price == pytest.approx(5)
    assert forecasts.stock_out_risk(prices, day(2)).first().out_probability == 0
