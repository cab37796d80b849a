"""Tests for alerts triggered by price and stock changes."""

from decimal import Decimal

import pytest

from shelftide.operators.alerts import Thresholds, classify_history, detect_alerts
from shelftide.plans.maintenance import backfill_alerts
from shelftide.sources.store import Write
from tests.support import make_price_series, table, collect_values


def test_thresholds_are_inclusive_and_apply_after_rounding(spark):
    cases = {
        (100, 95): ("price_drop", "-5.00"),
        (200, 190.01): ("price_drop", "-5.00"),
        (100, 95.01): (None, "-4.99"),
        (100, 110): ("price_increase", "10.00"),
        (100, 109.99): (None, "9.99"),
        (1, 20): ("price_increase", "1900.00"),
        (50, 50): (None, "0"),
        (0, 5): (None, "0"),
        (5, 0): ("price_drop", "-100.00"),
    }
    prices = table(
        spark,
        "price_history",
        [
            row
            for n, price_pair in enumerate(cases)
            for row in make_price_series(price_pair, product_id=n)
        ],
    )
    changes = classify_history(prices).filter("old_price IS NOT NULL")
    expected = [(alert, Decimal(pct)) for alert, pct in cases.values()]
    assert (
        collect_values(changes, "price_alert", "pct_change", by="product_id")
        == expected
    )


def test_simultaneous_price_drop_and_stockout_trigger_two_alerts(spark):
    alerts = detect_alerts(
        table(
            spark, "price_history", make_price_series([100, 80], in_stock=[True, False])
        )
    )
    assert collect_values(
        alerts, "alert_type", "old_price", "new_price", "pct_change", by="alert_type"
    ) == [
        ("out_of_stock", 100, 80, 0),
        ("price_drop", 100, 80, -20),
    ]


def test_stock_transitions_to_or_from_null_trigger_no_alerts(spark):
    prices = table(
        spark,
        "price_history",
        make_price_series([5] * 5, in_stock=[True, None, False, False, True]),
    )
    assert collect_values(detect_alerts(prices), "alert_type", by="created_at") == [
        "back_in_stock"
    ]


def test_thresholds_must_be_positive():
    with pytest.raises(ValueError):
        Thresholds(drop_pct=-5)


def test_backfill_appends_only_missing_alerts(spark, store):
    store.commit(
        Write(
            "append",
            "price_history",
            table(spark, "price_history", make_price_series([100, 98, 80])),
        )
    )
    assert backfill_alerts(store).count == 1
    assert backfill_alerts(store).count == 0
    assert backfill_alerts(store, Thresholds(drop_pct=2)).count == 1
    assert len(set(collect_values(store.read("price_alerts"), "id", by="id"))) == 2
