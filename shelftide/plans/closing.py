"""Maintain a snapshot of closing prices so loads can avoid a full scan of the price history.

Each new price is compared with the previous one, however old. Of all the rows before a cutoff, only
the last observation of each series can be the predecessor of a later price. Once those rows are
snapshotted, a load reads the snapshot and the recent rows instead of years of history, and prunes
both to the buckets of the products in its batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelftide.functions.dates import timestamp_literal
from shelftide.operators.bloom import bloom_prefilter
from shelftide.operators.rows import union_all
from shelftide.operators.series import get_latest_values
from shelftide.plans.archive import ARCHIVE_TABLE, get_archive_cutoff
from shelftide.schemas import SERIES_KEY
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.layout import get_folder_month
from shelftide.sources.reading import read_matching, read_pruned
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Write

CLOSING_PRICES = "closing_prices"
# Number of days a price can arrive late and still be loaded through the fast path.
OPEN_DAYS = 7


def snapshot_closing_prices(store: Store, open_days: int = OPEN_DAYS) -> None:
    """Snapshot each series' last observation before the latest `open_days` days of data. The history is unchanged."""
    history = store.read("price_history")
    if latest_timestamp := history.agg(F.max("scraped_at")).first()[0]:
        _write_closing_prices(
            store, history, latest_timestamp - timedelta(days=open_days)
        )


def refresh_closing_prices(store: Store, open_days: int = OPEN_DAYS) -> None:
    """Rebuild a missing or invalid snapshot, or advance its cutoff once the open period reaches twice `open_days`.

    Advancing the cutoff is incremental: it reads only the snapshot and the open period.
    """
    if not has_valid_closing_prices(store):
        snapshot_closing_prices(store, open_days)
        return
    (folder_filter, is_open), allowed_lateness = _open_period_filters(store), timedelta(
        days=open_days
    )
    open_rows = store.read("price_history", folder_filter).filter(is_open)
    rows_past_threshold = open_rows.filter(
        col("scraped_at")
        >= timestamp_literal(_get_closing_cutoff(store) + 2 * allowed_lateness)
    )
    if latest_timestamp := rows_past_threshold.agg(F.max("scraped_at")).first()[0]:
        _write_closing_prices(
            store,
            union_all([store.read(CLOSING_PRICES), open_rows]),
            latest_timestamp - allowed_lateness,
        )


def has_valid_closing_prices(store: Store) -> bool:
    """Return whether a snapshot exists and the history has only been appended to since it was taken."""
    return store.note(CLOSING_PRICES, {}).get("revision") == store.revision(
        "price_history"
    )


def read_history_for_batch(store: Store, batch: DataFrame) -> DataFrame:
    """Read the stored observations that a batch must be compared with. The result may contain duplicates.

    Recent rows need the snapshot, the open period and any rows appended since the snapshot. Older history
    and the archive are read only for series with a batch row before the corresponding cutoff.
    """
    product_keys = BatchKeys(batch, "product_id")
    if has_valid_closing_prices(store):
        folder_filter, is_open = _open_period_filters(store)
        history_dfs = [
            read_matching(store, CLOSING_PRICES, product_keys),
            read_pruned(store, "price_history", product_keys, folder_filter).filter(
                is_open
            ),
            *_read_late_series(
                store, "price_history", batch, _get_closing_cutoff(store)
            ),
        ]
    else:
        history_dfs = [read_pruned(store, "price_history", product_keys)]
    if archive_cutoff := get_archive_cutoff(store):
        history_dfs += _read_late_series(store, ARCHIVE_TABLE, batch, archive_cutoff)
    return union_all(history_dfs)


def _read_late_series(
    store: Store, table: str, batch: DataFrame, cutoff: datetime
) -> list[DataFrame]:
    """Read a table's rows before `cutoff` for any series that have a batch row before `cutoff`.

    With many late series, the Bloom filter lets a few other series through. This is harmless and avoids a shuffle.
    """
    is_old = col("scraped_at") < timestamp_literal(cutoff)
    late_series = materialize(batch.filter(is_old).select(*SERIES_KEY).distinct())
    if late_series.isEmpty():
        return []
    old_rows = read_pruned(store, table, BatchKeys(late_series, "product_id")).filter(
        is_old
    )
    filtered = bloom_prefilter(old_rows, late_series)
    return [
        (
            old_rows.join(late_series, list(SERIES_KEY), "left_semi")
            if filtered is old_rows
            else filtered
        )
    ]


def _write_closing_prices(store: Store, rows: DataFrame, cutoff: datetime) -> None:
    closing_prices = get_latest_values(
        rows.filter(col("scraped_at") < timestamp_literal(cutoff)),
        "scraped_at",
        "price",
        "in_stock",
    )
    metadata = dict(
        before=cutoff.isoformat(),
        folders=store.locate("price_history")["folders"],
        revision=store.revision("price_history"),
        highest_id=store.highest_id("price_history"),
    )
    store.commit(
        Write("replace", CLOSING_PRICES, closing_prices),
        notes={CLOSING_PRICES: metadata},
    )


def _get_closing_cutoff(store: Store) -> datetime:
    return datetime.fromisoformat(store.note(CLOSING_PRICES)["before"])


def _open_period_filters(store: Store) -> tuple[Callable[[str], bool], Column]:
    """Return a folder filter and a row predicate that select the history not covered by the snapshot."""
    metadata = store.note(CLOSING_PRICES)
    cutoff = _get_closing_cutoff(store)
    first_open_month = f"{cutoff:%Y-%m}"
    closed_folders = {
        folder
        for folder in metadata["folders"]
        if (get_folder_month(folder) or first_open_month) < first_open_month
    }
    is_open = (col("scraped_at") >= timestamp_literal(cutoff)) | (
        col("id") > metadata["highest_id"]
    )
    return lambda folder: folder not in closed_folders, is_open
