"""Run streaming jobs with exactly-once writes to a store, and replay archived tables through them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelftide.schemas import INPUT_TABLES
from shelftide.session import run_concurrently
from shelftide.sources.filesystem import Folder
from shelftide.sources.scratch import create_scratch_folder, scratch_scope
from shelftide.sources.store import Store, Write
from shelftide.streaming.memory import (
    SERIES_STATE_TABLE,
    SeriesStateSpec,
    build_stateful_session,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job over files that match the schema of the input table named by `reads`.

    `step` turns one micro-batch into writes. They are committed atomically with the batch id, so a batch
    that Spark replays after a failure is not committed twice. Setting `memory` makes the job stateful:
    each batch includes the state of its series, and `step` returns state updates as one of its writes.
    """

    name: str
    reads: str
    step: Callable[[Store, DataFrame], list[Write]]
    memory: SeriesStateSpec | None = None

    def start(
        self,
        store: Store,
        input_path: str,
        interval: str | None = None,
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Poll a folder at a trigger interval such as "1 minute", or without one process the available files and stop.

        Each micro-batch reads all available files, so no file is processed ahead of an earlier one.
        Files must appear atomically, for example by being renamed into the folder.
        """
        spark = build_stateful_session(store.spark) if self.memory else store.spark
        input_path = Folder(spark, input_path).require().uri
        stream_id = f"{self.name}-{sha256(input_path.encode()).hexdigest()[:12]}"
        checkpoint = Folder(spark, f"{store.root}/_streams/{stream_id}")
        reader = spark.readStream.format(file_format).schema(
            INPUT_TABLES[self.reads].ddl
        )
        input_df = reader.options(recursiveFileLookup=True, mode="FAILFAST").load(
            input_path
        )
        if self.memory:
            input_df = self.memory.recall(store, input_df)
        writer = input_df.writeStream.foreachBatch(
            partial(self._handle, store, stream_id)
        )
        writer = writer.outputMode("update").option(
            "checkpointLocation", checkpoint.uri
        )
        if interval:
            return writer.trigger(processingTime=interval).start()
        if self.memory and checkpoint.count("offsets/[0-9]*") != checkpoint.count(
            "commits/[0-9]*"
        ):
            # availableNow lists its input at startup, so finish the interrupted batch first to include its state updates.
            writer.trigger(once=True).start().awaitTermination()
        return writer.trigger(availableNow=True).start()

    def _handle(
        self, store: Store, stream_id: str, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Process a micro-batch. If it was already committed, repeat its idempotent state write but skip the commit."""
        is_new_batch = batch_id > store.note(stream_id, default=-1)
        with scratch_scope():
            if self.memory:
                writes = {
                    write.table: write
                    for write in self.step(store, self.memory.settle(store, batch_df))
                }
                save_state = partial(
                    self.memory.save, store, writes.pop(SERIES_STATE_TABLE).rows
                )
                commit = partial(
                    store.commit, *writes.values(), notes={stream_id: batch_id}
                )
                run_concurrently(store.spark, save_state, *[commit] * is_new_batch)
            elif is_new_batch:
                store.commit(*self.step(store, batch_df), notes={stream_id: batch_id})


def replay(
    job: StreamJob, store: Store, archive_df: DataFrame, num_chunks: int = 3
) -> None:
    """Replay an archived table through a job in ingestion order, for example to rebuild its tables.

    The rows are split into chunks and moved into the input folder one chunk at a time. The stream
    stops after each and resumes from its checkpoint for the next.
    """
    order_column = INPUT_TABLES[job.reads].key[0]
    bounds = archive_df.approxQuantile(
        order_column, [n / num_chunks for n in range(num_chunks)], 0.01
    )[1:]
    chunk_id_expr = sum(
        ((col(order_column) > int(bound)).cast("int") for bound in bounds), lit(0)
    )
    scratch_folder = Folder(store.spark, create_scratch_folder(store.spark, "replay"))
    archive_df.withColumn("delivery", chunk_id_expr).write.partitionBy(
        "delivery"
    ).parquet(scratch_folder.locate("staged"))
    scratch_folder.create("inbox")
    for chunk_id in range(num_chunks):
        if scratch_folder.exists(f"staged/delivery={chunk_id}"):
            scratch_folder.rename(
                f"staged/delivery={chunk_id}", f"inbox/delivery-{chunk_id}"
            )
            job.start(store, scratch_folder.locate("inbox")).awaitTermination()
