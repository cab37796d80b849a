"""Per-series streaming state, backed by Spark's keyed state store.

A streaming aggregation keeps the latest state record for each series in RocksDB, without a watermark.
Input rows enter it as key-only records, which partial aggregation reduces to one per series before the shuffle.
They leave the state unchanged but make the aggregation emit it for those series. The job processes each batch with
regular joins and windows, then writes state updates to a folder that the same stream reads in its next batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftide.operators.rows import union_all
from shelftide.operators.series import latest_value_aggregates
from shelftide.schemas import SERIES_KEY, TIME, TableSchema
from shelftide.sources.buckets import get_target_bucket_count
from shelftide.sources.filesystem import Folder
from shelftide.sources.scratch import create_scratch_folder
from shelftide.sources.store import Store, Write

# Jobs return their state updates as a write to this pseudo-table.
SERIES_STATE_TABLE = "series_notes"
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, each batch uploads only the series it updated.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class SeriesStateSpec:
    """A job's state `columns`, excluding the series key and `scraped_at`, and its optional initial state loader."""

    name: str
    columns: Mapping[str, str]
    first_notes: Callable[[Store], DataFrame] | None = None

    @property
    def _layout(self) -> TableSchema:
        return TableSchema(
            {**dict.fromkeys(SERIES_KEY, "bigint"), "scraped_at": TIME, **self.columns}
        )

    def recall(self, store: Store, input_df: DataFrame) -> DataFrame:
        """Union the input stream with the latest state of each series in the micro-batch."""
        folder = self._folder(store)
        if not store.note(self.name):
            folder.create()
            if self.first_notes:
                self.save(store, self.first_notes(store))
            store.commit(notes={self.name: "started"})
        state_updates_df = input_df.sparkSession.readStream.schema(
            self._layout.ddl
        ).parquet(folder.uri, recursiveFileLookup=True)
        series_state = union_all(
            [state_updates_df, input_df.select(*SERIES_KEY).dropna()]
        ).groupBy(*SERIES_KEY)
        series_state = series_state.agg(
            *latest_value_aggregates("scraped_at", *self.columns)
        ).withColumn("is_note", lit(True))
        return union_all([input_df, series_state])

    def settle(self, store: Store, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch so its stateful stage runs exactly once, and reload it in the store's AQE-enabled session."""
        path = create_scratch_folder(store.spark, "batch")
        batch_df.write.mode("append").parquet(path)
        return store.spark.read.schema(batch_df.schema).parquet(path)

    def save(self, store: Store, notes: DataFrame) -> None:
        """Write state updates for the next batch. Each must be newer than or identical to its series' current state."""
        typed_df = notes.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._layout.columns.items()
            )
        )
        # Partition the write so that an empty DataFrame creates no file, as any new file would trigger another batch.
        writer = typed_df.withColumn("delivery", lit(uuid4().hex)).write.partitionBy(
            "delivery"
        )
        writer.mode("append").parquet(self._folder(store).uri)

    def _folder(self, store: Store) -> Folder:
        return Folder(store.spark, f"{store.root}/_streams/{self.name}")


def get_input_rows(batch_df: DataFrame) -> DataFrame:
    """Return the batch's input rows, excluding state records."""
    return batch_df.filter("is_note IS NULL")


def get_latest_state(batch_df: DataFrame) -> DataFrame:
    """Return the latest state of each series in this batch or updated by the previous one. Non-state columns are null."""
    return batch_df.filter("is_note AND scraped_at IS NOT NULL")


def upsert_state(notes: DataFrame) -> Write:
    return Write("upsert", SERIES_STATE_TABLE, notes)


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits this one's config and uses a RocksDB state store with one partition per bucket."""
    session = spark.newSession()
    target_conf = {
        **spark.conf.getAll,
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_target_bucket_count(spark)),
    }
    for key, value in target_conf.items() - session.conf.getAll.items():
        # Application-wide settings cannot be set per session, but already apply to it.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
