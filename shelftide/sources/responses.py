"""Read raw feed responses, saved unmodified by a collector, as one row per JSON file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    convert_timezone,
    isnull,
    lit,
    xxhash64,
)

from shelftide.functions.dates import timestamp_literal
from shelftide.operators.ordered import with_row_number
from shelftide.sources.filesystem import Folder
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write

LANDED_FILES = "landed_files"
FILE_IDENTITY = ["modified_at", "path"]
# File IDs start far above the IDs supplied with landed rows, so a store can hold both without collisions.
FILE_ID_OFFSET = 2**62
LATE_FILE_SLOTS = 2**15
# Schema of Spark's binaryFile source, which only opens files when `content` is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
BYTES_PER_TASK = 16 << 20


def file_identity_columns() -> list[Column]:
    """Return columns for the UTC modification time and full path of each row's source file."""
    modified_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    return [modified_at.alias("modified_at"), col("_metadata.file_path").alias("path")]


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Coalesce a scan's partitions based on its input size in bytes.

    Spark counts each file as at least 4 MB, so it would otherwise create a task and an output file for every few files.
    """
    size_bytes = int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            size_bytes // BYTES_PER_TASK,
        )
    )


def assign_file_ids(store: Store, files_df: DataFrame) -> DataFrame:
    """Add `file_id` to rows that have the `file_identity_columns`.

    New files get sequential IDs, ordered by modification time and then path. The store persists them in
    `landed_files`, so IDs are unique and stable across loads.
    """
    max_file_id = store.note(LANDED_FILES, FILE_ID_OFFSET)
    with scratch_scope():
        new_files_df = materialize(
            files_df.select(*FILE_IDENTITY).join(
                store.read(LANDED_FILES), FILE_IDENTITY, "left_anti"
            )
        )
        if num_new_files := new_files_df.count():
            numbered_df = with_row_number(
                new_files_df, "place", FILE_IDENTITY
            ).withColumn("file_id", col("place") + max_file_id)
            store.commit(
                Write("append", LANDED_FILES, numbered_df),
                notes={LANDED_FILES: max_file_id + num_new_files},
            )
    return files_df.join(store.read(LANDED_FILES), FILE_IDENTITY)


def read_pending_files(text_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Read `body` and the identity columns from a whole-text scan for the files marked `is_due` in `listing_df`.

    Spark applies path and time filters during file listing. This filter selects files newer than every non-pending
    file and matches late-arriving files by a bounded path hash. Other files are opened only on a hash collision.
    """
    modified_at, path = file_identity_columns()
    pending_df = listing_df.filter("is_due").select(*FILE_IDENTITY)
    if (
        high_watermark := listing_df.filter("NOT is_due")
        .agg(F.max("modified_at"))
        .first()[0]
    ):
        late_files_df = pending_df.filter(
            col("modified_at") <= timestamp_literal(high_watermark)
        )
        (hash_slots,) = late_files_df.agg(
            collect_set(xxhash64("path") % LATE_FILE_SLOTS)
        ).first()
        text_df = text_df.filter(
            (modified_at > timestamp_literal(high_watermark))
            | (xxhash64(path) % LATE_FILE_SLOTS).isin(hash_slots)
        )
    return coalesce_by_size(text_df.select("body", modified_at, path)).join(
        pending_df, FILE_IDENTITY, "left_semi"
    )


def read_response_folder(
    store: Store, path: str, partition_filter: Column | None = None
) -> DataFrame:
    """Feed payloads from files laid out as `batch_id=7/source=Norvexa/feed_format=flat/<page>.json`.

    Files are dated by their modification time and numbered by the store. That suits a collector which
    only saves responses; at high volume, land rows of `feed_payloads`, which carry their own numbers.

    Only the files that a load still needs are opened: those without a receipt that meet `wanted`, a condition on
    the three folder names. The others are listed with a null `body`, so that a resumed job finds their runs.
    """
    spark = store.spark
    folder_uri = Folder(store.spark, path).require().uri
    partition_schema = "batch_id bigint, source string, feed_format string"
    listing_df = (
        spark.read.format("binaryFile")
        .schema(f"{BINARY_FILE_SCHEMA}, {partition_schema}")
        .load(folder_uri)
    )
    text_df = spark.read.schema(f"body string, {partition_schema}").text(
        folder_uri, wholetext=True
    )
    listing_df = coalesce_by_size(
        listing_df.select("batch_id", "source", "feed_format", *file_identity_columns())
    )
    listing_df = assign_file_ids(store, materialize(listing_df))
    receipts_df = store.read("payload_receipts").filter(
        col("payload_id") > FILE_ID_OFFSET
    )
    listing_df = listing_df.join(
        receipts_df.select("payload_id"), col("file_id") == col("payload_id"), "left"
    )
    is_pending = isnull("payload_id") & (
        lit(True) if partition_filter is None else partition_filter.eqNullSafe(True)
    )
    listing_df = materialize(
        listing_df.withColumn("is_due", is_pending).drop("payload_id")
    )
    # Materialize the bodies because a load reads its payloads several times and small files are slow to open.
    bodies_df = materialize(read_pending_files(text_df, listing_df))
    return listing_df.join(bodies_df, FILE_IDENTITY, "left").select(
        col("file_id").alias("payload_id"),
        "batch_id",
        "source",
        "feed_format",
        lit(None).cast("string").alias("host"),
        lit(None).cast("int").alias("page_no"),
        col("modified_at").alias("fetched_at"),
        "body",
    )
