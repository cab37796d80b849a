"""Archive old observations from the price history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shelftide.functions.dates import timestamp_literal, to_naive_utc
from shelftide.operators.bloom import transform_matching_rows, bloom_prefilter
from shelftide.operators.rows import union_all
from shelftide.operators.series import TIME_ORDER
from shelftide.schemas import ARCHIVES, SERIES_KEY
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write

ARCHIVE_TABLE = ARCHIVES["price_history"]


def archive_history(store: Store, cutoff: datetime) -> int:
    """Move observations before `cutoff` to `price_archive` in one commit and return the number moved.

    Each series retains its last row before the cutoff, because latest prices and later alerts depend on it.
    Rows with a null timestamp are also retained. Loads still treat archived rows as stored: they count
    for deduplication, can be corrected, and serve as the previous observation for late-arriving prices.
    """
    is_old = col("scraped_at") < timestamp_literal(cutoff)
    old_rows = store.read("price_history").filter(is_old)
    with scratch_scope():
        has_earlier = (F.min("id") < F.max("id")).alias("has_earlier")
        last_per_series = old_rows.groupBy(*SERIES_KEY).agg(
            F.max(struct(*TIME_ORDER))["id"].alias("id"), has_earlier
        )
        last_per_series = materialize(last_per_series.drop(*SERIES_KEY))
        if last_per_series.filter("has_earlier").isEmpty():
            return 0
        last_ids = last_per_series.select("id")
        rows_to_archive = transform_matching_rows(
            old_rows, lambda rows: rows.join(last_ids, "id", "left_anti"), last_ids
        )

        def get_retained_rows(rows: DataFrame) -> DataFrame:
            last_rows = bloom_prefilter(rows.filter(is_old), last_ids).join(
                last_ids, "id", "left_semi"
            )
            return union_all([rows.filter(is_old.isNull() | ~is_old), last_rows])

        writes = [
            Write("append", ARCHIVE_TABLE, rows_to_archive),
            store.rewrite("price_history", rows_to_archive, get_retained_rows),
        ]
        archive_cutoff = max(
            to_naive_utc(cutoff), get_archive_cutoff(store) or datetime.min
        )
        return store.commit(*writes, notes={ARCHIVE_TABLE: archive_cutoff.isoformat()})[
            ARCHIVE_TABLE
        ].count


def get_archive_cutoff(store: Store) -> datetime | None:
    """Return an exclusive upper bound on archived timestamps, or None without an archive. A linked archive is unbounded."""
    if not store.found_as(ARCHIVE_TABLE):
        return None
    return datetime.fromisoformat(store.note(ARCHIVE_TABLE, datetime.max.isoformat()))


def archive_report(store: Store) -> DataFrame:
    """Return each series' retained and archived row counts, and its oldest retained and newest archived timestamps."""
    retained = store.read("price_history").select(
        *SERIES_KEY, lit(1).alias("kept"), "scraped_at"
    )
    archived = store.read(ARCHIVE_TABLE).select(
        *SERIES_KEY, col("scraped_at").alias("archived_at")
    )
    return (
        union_all([retained, archived])
        .groupBy(*SERIES_KEY)
        .agg(
            count("kept").alias("kept_rows"),
            count("archived_at").alias("archived_rows"),
            F.min("scraped_at").alias("oldest_kept_at"),
            F.max("archived_at").alias("newest_archived_at"),
        )
    )
