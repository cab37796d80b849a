"""Tests for stream restarts and redeliveries. The results of all streams are compared in test_queries."""

import dataclasses
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelftide.queries import get_duckdb_sql
from shelftide.sources.store import Store, Write
from shelftide.streaming import prices
from shelftide.streaming.alert_counts import alert_counts_job
from shelftide.streaming.feeds import feed_load_job
from shelftide.streaming.memory import SeriesStateSpec, get_latest_state
from shelftide.streaming.runner import StreamJob, replay
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    get_query_plan,
    collect_rows,
    run_sql,
    make_price_series,
    table,
    collect_values,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes rows to an input file and runs a job on a reopened store to simulate a restart."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_and_run(job, rows=None):
        if rows:
            pq.write_table(
                make_arrow_table(job.reads, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.start(Store(spark, store.root), str(input_dir)).awaitTermination()
        return Store(spark, store.root)

    return write_input_and_run


def test_series_state_survives_failed_batch_and_restart(deliver):
    job = prices.price_alerts_job()
    first, second = make_price_series([100, 80])

    def crash(*_):
        raise InterruptedError

    deliver(job, [first])
    with pytest.raises(StreamingQueryException):
        deliver(dataclasses.replace(job, step=crash), [first, second])
    alerts_df = deliver(job).read("price_alerts")
    assert collect_values(alerts_df, "alert_type", "old_price", by="id") == [
        ("price_drop", 100)
    ]


def test_batch_loads_rocksdb_state_only_for_its_own_series(
    spark, store, deliver, tmp_path
):
    history_rows = [
        row
        for product_id in range(50)
        for row in make_price_series([100], product_id=product_id)
    ]
    store.commit(
        Write("append", "price_history", table(spark, "price_history", history_rows))
    )
    job, batch_states = prices.price_alerts_job(), []

    def capture_state_and_process(batch_store, batch_df):
        batch_states.append(
            collect_values(
                get_latest_state(batch_df), "product_id", "price", by="product_id"
            )
        )
        return job.step(batch_store, batch_df)

    for price, day_offset in [(80, 400), (40, 900)]:
        result_store = deliver(
            dataclasses.replace(job, step=capture_state_and_process),
            make_price_series([price], product_id=7, scraped_at=[day(day_offset)]),
        )
    # The first batch also bootstraps the state store with every series in the history.
    assert (
        len(batch_states[0]) == 50
        and batch_states[1] == [(7, 80)]
        and result_store.read("price_alerts").count() == 2
    )
    assert list(tmp_path.glob("store/_streams/*/state/0/*/*.changelog"))


def test_files_arriving_during_outage_use_state_updates_from_interrupted_batch(
    deliver, monkeypatch
):
    job, (first, second, third) = prices.price_alerts_job(), make_price_series(
        [100, 80, 60]
    )

    def crash(*_):
        raise InterruptedError

    deliver(job, [first])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SeriesStateSpec, "save", crash)
        deliver(job, [second])
    alerts_df = deliver(job, [third]).read("price_alerts")
    assert collect_values(alerts_df, "old_price", "new_price", by="created_at") == [
        (100, 80),
        (80, 60),
    ]


def test_running_stream_consumes_its_own_state_updates_then_goes_idle(store, tmp_path):
    (input_dir := tmp_path / "live").mkdir()
    query = prices.price_alerts_job().start(
        store, str(input_dir), interval="100 milliseconds"
    )
    try:
        for i, row in enumerate(make_price_series([100, 80])):
            pq.write_table(
                make_arrow_table("price_updates", [row]), tmp_path / "landing.parquet"
            )
            (tmp_path / "landing.parquet").rename(input_dir / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(store.read("price_alerts"), "old_price", by="id") == [100]


def test_batch_committed_but_not_checkpointed_is_counted_exactly_once(
    deliver, monkeypatch
):
    job = alert_counts_job()
    alert = dict(product_id=1, alert_type="price_drop")
    original_commit = Store.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_then_crash)
        deliver(job, [alert, alert])
    assert deliver(job).read("alert_counts").first().alert_count == 2
    assert collect_values(
        deliver(job, [alert]).read("alert_counts"), "alert_count", by="alert_type"
    ) == [3]


def test_batches_use_adaptive_query_execution_for_skew_joins(deliver):
    plans = []

    def capture_plan(_store, batch_df):
        plans.append(get_query_plan(batch_df.groupBy("product_id").count()))
        return []

    deliver(StreamJob("plans", "price_updates", capture_plan), make_price_series([1]))
    assert "AdaptiveSparkPlan" in plans[0]


def test_redelivered_payload_does_not_overwrite_newer_data(deliver):
    def make_payload(title, fetched_at):
        body = json.dumps([dict(id=1, title=title, price=5)])
        return dict(
            batch_id=1,
            source="Zo",
            feed_format="flat",
            fetched_at=fetched_at,
            body=body,
        )

    deliver(
        feed_load_job(),
        [make_payload("Old name", day(0)), make_payload("New name", day(1))],
    )
    store = deliver(feed_load_job(), [make_payload("Old name", day(0))])
    assert collect_values(store.read("products"), "name", by="id") == ["New name"]
    assert store.read("price_history").count() == 2


@pytest.mark.parametrize("deliveries", [1, 5])
def test_stock_out_streaks_are_independent_of_micro_batch_boundaries(
    store, awkward, awkward_dir, deliveries
):
    replay(
        prices.stock_out_streaks_job(), store, awkward.read("price_updates"), deliveries
    )
    expected = run_sql(awkward_dir, get_duckdb_sql("stream_out_of_stock_streaks"))
    assert_same_rows(collect_rows(store.read("stock_out_streaks")), expected)
