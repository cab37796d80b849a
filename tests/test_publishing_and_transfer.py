"""Tests for published dashboard panels, reports and catalog views."""

import pytest

from shelftide.analytics.lookups import ALL, Selection
from shelftide.plans.publishing import (
    expose_as_views,
    publish_reports,
    refresh_dashboard,
    refresh_filtered_panels,
)
from shelftide.queries import get_duckdb_sql
from shelftide.queries.dashboard import SAVED_PRODUCT
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import DataFolder
from tests.support import assert_same_rows, day, collect_rows, run_sql, table

PANELS = [
    "filter_options",
    "price_histogram",
    "category_distribution",
    "competitor_comparison",
    "alerts_feed",
    "run_history",
]


def test_dashboard_refresh_writes_all_panels_and_overwrites_old_output(
    spark, awkward, awkward_dir, store, tmp_path
):
    refresh_dashboard(awkward, store, {"all": Selection()}, day(30).date())
    for panel in PANELS:
        assert_same_rows(
            collect_rows(Store(spark, store.root).read(panel)),
            run_sql(awkward_dir, get_duckdb_sql(panel)),
        )

    empty_source = DataFolder(spark, str(tmp_path))
    kpis = refresh_dashboard(empty_source, store, {"all": Selection()}, day(30).date())
    assert kpis.collect() == [("all", 0, 0, 0, 0)]
    assert all(store.read(panel).isEmpty() for panel in PANELS)


def test_published_reports_match_reference_sql(
    awkward, awkward_dir, store, tiny_segments
):
    publish_reports(awkward, store, day(30).date())
    assert len(store.table_names()) == 14
    for report in store.table_names():
        assert_same_rows(
            collect_rows(store.read(report)),
            run_sql(awkward_dir, get_duckdb_sql(report)),
        )


def test_catalog_views_read_latest_published_version(spark, store, tmp_path):
    spark.sql(f"CREATE DATABASE reporting LOCATION '{tmp_path}/warehouse'")
    for num_rows in (3, 2):
        store.commit(Write("replace", "numbers", spark.range(num_rows)))
        expose_as_views(store, "reporting")
        assert spark.table("reporting.numbers").count() == num_rows


def test_filtered_panels_handle_all_and_empty_selections_and_overwrite_old_output(
    awkward, awkward_dir, store
):
    def refresh_and_count(categories, competitors):
        panels = refresh_filtered_panels(
            awkward, store, Selection(categories, competitors), SAVED_PRODUCT, ""
        )
        return {panel: df.count() for panel, df in panels.items()}

    full_counts = refresh_and_count(["Audio Gear", ALL], [ALL])
    for panel in (
        "product_price_series",
        "category_distribution",
        "competitor_comparison",
    ):
        assert (
            full_counts[panel] == len(run_sql(awkward_dir, get_duckdb_sql(panel))) > 0
        )
    assert full_counts["product_explorer"] == awkward.read("products").count()
    assert refresh_and_count([ALL], []) == full_counts | dict(
        product_price_series=0, price_histogram=0, competitor_comparison=0
    )
    assert refresh_and_count([], [ALL]) == dict.fromkeys(full_counts, 0)
