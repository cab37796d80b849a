"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shelftide.analytics import history, market, monitoring, spells
from shelftide.analytics.lookups import with_product
from shelftide.analytics.monitoring import price_outliers
from shelftide.operators import integrity, selection
from shelftide.operators.deletes import with_deletion_cause
from shelftide.operators.ordered import SEGMENT_ROWS_SETTING, OrderedGroups
from shelftide.operators.series import get_history_context
from shelftide.operators.tiles import tiled_join
from shelftide.plans import publishing
from shelftide.queries import all_queries
from shelftide.queries.inputs import read_tables
from shelftide.schemas import SERIES_KEY
from shelftide.sources.scratch import materialize
from shelftide.sources.tables import DataFolder
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings

# Disable auto-broadcast and lower the AQE thresholds so the most frequent sample product counts as skewed.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_query_plan(
        all_queries()[name](spark, str(data_root / "sf0.01"))
    )


def test_published_reports_compute_series_split_points_once(
    spark, awkward, tiny_segments, monkeypatch
):
    captured_keys = []
    original = OrderedGroups._find_cuts
    with monkeypatch.context() as patch:
        patch.setattr(
            OrderedGroups,
            "_find_cuts",
            lambda self, df: captured_keys.append(self._keys) or original(self, df),
        )
        streaks = publishing._price_report_builders(awkward, date(2024, 3, 31))[
            "out_of_stock_streaks"
        ]()
    assert captured_keys == [list(SERIES_KEY)]
    assert_same_rows(
        collect_rows(streaks),
        collect_rows(spells.out_of_stock_streaks(awkward.read("price_history"))),
    )


def test_product_joins_split_skewed_partitions_when_broadcast_is_disabled(
    spark, data_root
):
    prices, products = read_tables(
        spark, str(data_root / "sf0.01"), "price_history", "products"
    )
    skewed_keys = {
        name: when(col("id") % 3 == 0, 1).otherwise(col(name)) for name in SERIES_KEY
    }
    prices = materialize(prices.withColumns(skewed_keys).repartition(8))
    with settings(spark, LARGE_TABLE_SETTINGS):
        for joined in (
            with_product(prices, products, "sku"),
            price_outliers(prices),
            get_history_context(prices, prices),
            with_deletion_cause(
                prices, {"product_id": "products"}, {"products": products}
            ),
        ):
            joined.collect()
            assert "skew=true" in get_query_plan(joined)


def largest_partition_share(df):
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_undercut_events_spread_hot_product_price_cuts_across_partitions(
    spark, written
):
    columns = [
        "if(id % 3 = 0, 0, id % 997) AS product_id",
        "id % 4 AS competitor_id",
        "abs(hash(id)) % 9999 AS price",
    ]
    prices = spark.range(60_000).selectExpr(
        "id", *columns, "timestamp_seconds(id)::timestamp_ntz AS scraped_at"
    )
    written_dfs = written(market)
    with settings(spark, LARGE_TABLE_SETTINGS):
        market.undercut_events(prices)
        assert (
            largest_partition_share(
                written_dfs[-1].filter("cut IS NOT NULL AND product_id = 0")
            )
            < 0.4
        )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(6_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    pairs = tiled_join(df.toDF("key", "a"), df.toDF("key", "b"), "key")
    assert pairs.count() == 2_000**2 + 4_000 and largest_partition_share(pairs) < 0.4


@pytest.mark.parametrize(
    "number", ["id", "if(id % 3 = 0, 0, id)"], ids=["distinct rows", "copies"]
)
def test_integrity_audit_spreads_duplicate_key_across_partitions(
    spark, data_root, monkeypatch, number
):
    tables = DataFolder(spark, str(data_root / "sf0.001"))
    seed_df = tables.read("price_history").dropna().limit(1).drop("id")
    df = seed_df.withColumn("id", explode(sequence(lit(0), lit(29_999)))).withColumns(
        {
            "ingest_seq": expr(number),
            "scraped_at": expr(
                "timestampadd(SECOND, if(id % 3 = 0, 0, id), scraped_at)"
            ),
            "received_at": col("scraped_at"),
        }
    )
    df = materialize(df.drop("id"))
    flagged_dfs = []
    original = integrity._mark
    monkeypatch.setattr(
        integrity,
        "_mark",
        lambda *args: flagged_dfs.append(original(*args)) or flagged_dfs[-1],
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert (
            integrity.find_violations("price_updates", df, tables)
            .agg(F.sum("violations"))
            .first()[0]
            == 9_999
        )
        assert largest_partition_share(flagged_dfs[0]) < 0.25


def test_quartiles_materialize_only_boundary_observations(spark, data_root, written):
    prices, products = read_tables(
        spark, str(data_root / "sf0.01"), "price_history", "products"
    )
    written_dfs = written(selection)
    query_plan = get_query_plan(history.price_quartiles(prices, products))
    assert query_plan.count("price_history.parquet") == 1 and "Window" not in query_plan
    assert (
        sum(get_query_plan(df).count("price_history.parquet") for df in written_dfs)
        == 2
    )
    assert sum(df.count() for df in written_dfs) < prices.count() / 2


def test_alert_revisions_rescan_history_only_for_split_series(spark, data_root):
    prices, updates = read_tables(
        spark, str(data_root / "sf0.01"), "price_history", "price_updates"
    )
    assert (
        get_query_plan(monitoring.alert_revisions(prices, updates)).count(
            "price_history.parquet"
        )
        == 1
    )
    with settings(
        spark,
        {SEGMENT_ROWS_SETTING: "100", "spark.sql.maxMetadataStringLength": "2000"},
    ):
        query_plan = get_query_plan(monitoring.alert_revisions(prices, updates))
    pushed_filters = re.findall(
        r"price_history.parquet.*\nPushedFilters: (.*)", query_plan
    )
    assert [
        bool(re.search(r"(In|EqualTo)\(product_id", filters))
        for filters in pushed_filters
    ] == [False, True]
