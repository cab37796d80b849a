"""Read and write catalog files: JSON objects that map source names to arrays of product records."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sha2,
    size,
    split,
    to_json,
    when,
)

from shelftide.functions import documents, first_reason
from shelftide.functions.stand_ins import parse_deep, restore_placeholders
from shelftide.operators.ordered import with_row_number
from shelftide.operators.rows import computed_once, repartition_small_table, union_all
from shelftide.schemas import DEFAULT_CURRENCY, TIME
from shelftide.sources.feeds import (
    WHOLE_DOCUMENT_POSITION,
    member,
    extract_string_field,
)
from shelftide.sources.filesystem import Folder
from shelftide.sources.responses import (
    FILE_IDENTITY,
    read_pending_files,
    file_identity_columns,
    coalesce_by_size,
    assign_file_ids,
)
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store

CATALOG_RECEIPTS = "catalog_receipts"
MANIFEST = "_manifest/files"
MANIFEST_COLUMNS = f"file_id bigint, file_name string, loaded_at {TIME}, sha256 string, saved_as string"


def read_catalog_folder(store: Store, path: str) -> DataFrame:
    """Return `file_id`, `file_name`, `loaded_at`, `body` and the identity columns for each file without a receipt.

    By default, `loaded_at` is the modification time and the store assigns the ID. Because copying changes
    that time, a folder may include a manifest that supplies IDs and timestamps by file name and checksum.
    Files missing from the manifest are ordered after those in it. Previously loaded files are not opened.
    """
    spark = store.spark
    folder = Folder(store.spark, path).require()
    text_df = _read_whole_text_files(spark, folder)
    files_df = coalesce_by_size(text_df.select("body", *file_identity_columns()))
    if store.found_as(CATALOG_RECEIPTS):
        listing_df = (
            spark.read.format("binaryFile")
            .load(folder.uri, recursiveFileLookup=True)
            .select(*file_identity_columns())
        )
        receipts_df = store.read(CATALOG_RECEIPTS).withColumn("is_due", lit(False))
        listing_df = materialize(
            coalesce_by_size(listing_df)
            .join(receipts_df, FILE_IDENTITY, "left")
            .fillna(True)
        )
        files_df = read_pending_files(text_df, listing_df)
    files_df = materialize(_with_name_and_checksum(files_df, folder))
    output_columns = ["file_id", "file_name", "loaded_at", "body", *FILE_IDENTITY]
    matched_dfs = []
    if folder.exists(MANIFEST):
        manifest_df = spark.read.schema(MANIFEST_COLUMNS).parquet(
            folder.locate(MANIFEST)
        )
        matched_dfs.append(
            files_df.join(manifest_df, ["saved_as", "sha256"]).select(*output_columns)
        )
        files_df = files_df.join(manifest_df, ["saved_as", "sha256"], "left_anti")
    unmatched_df = assign_file_ids(store, files_df).selectExpr(
        "*", "saved_as AS file_name", "modified_at AS loaded_at"
    )
    return union_all([*matched_dfs, unmatched_df.select(*output_columns)])


def write_catalog_folder(catalogs: DataFrame, path: str) -> None:
    """Restore archived catalogs to a new folder, writing one JSON file per catalog plus a manifest."""
    folder = Folder(catalogs.sparkSession, path)
    write_files = _write_files_locally if folder.local_path else _write_files_via_hadoop
    manifest_df = write_files(
        catalogs.withColumn("sha256", sha2(concat("body", lit("\n")), 256)), folder
    )
    manifest_df.write.parquet(f"{path}/{MANIFEST}")


def _write_files_locally(catalogs: DataFrame, folder: Folder) -> DataFrame:
    """Return a manifest DataFrame that writes the catalog files when it is evaluated.

    This bypasses Hadoop, which would spawn two processes per file on a mounted disk.
    """
    output_dir = Path(folder.local_path)
    output_dir.mkdir(parents=True)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["saved_as"], batch["body"]):
                (output_dir / name.as_py()).write_bytes((body.as_py() or b"") + b"\n")
            yield batch.drop_columns("body")

    # Sort deterministically so that a retried task assigns the same file names.
    df = (
        repartition_small_table(catalogs)
        .sortWithinPartitions("file_id", "sha256")
        .withColumn("body", col("body").cast("binary"))
    )
    df = df.withColumn(
        "saved_as", format_string("part-%d.txt", monotonically_increasing_id())
    )
    return df.mapInArrow(write_batches, df.drop("body").schema)


def _write_files_via_hadoop(catalogs: DataFrame, folder: Folder) -> DataFrame:
    spark = catalogs.sparkSession
    repartition_small_table(catalogs.select("body")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder.uri)
    # Spark chooses the file names, so join on checksum and use the row number to pair up identical catalogs.
    files_df = coalesce_by_size(
        _read_whole_text_files(spark, folder).select("body", *file_identity_columns())
    )
    files_df = materialize(
        _with_name_and_checksum(files_df, folder).select("saved_as", "sha256")
    )
    metadata_df = materialize(catalogs.drop("body"))
    files_df = with_row_number(files_df, "turn", ["saved_as"], keys=["sha256"])
    metadata_df = with_row_number(metadata_df, "turn", ["file_id"], keys=["sha256"])
    return metadata_df.join(files_df, ["sha256", "turn"]).drop("turn")


def _read_whole_text_files(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema("body string").text(
        folder.uri, wholetext=True, recursiveFileLookup=True
    )


def _with_name_and_checksum(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Add each file's checksum as `sha256` and its path relative to the folder as `saved_as`."""
    segments = split("path", "/+")
    saved_as = array_join(
        F.slice(
            segments, len(re.split("/+", folder.uri.rstrip("/"))) + 1, size(segments)
        ),
        "/",
    )
    return files_df.withColumns({"sha256": sha2("body", 256), "saved_as": saved_as})


def parse_catalog_records(catalogs: DataFrame) -> DataFrame:
    """Parse catalogs into one row per array element, plus one per malformed file or source entry.

    Rejected rows have a non-null `reason`. In valid records, a missing key takes its default value,
    while an explicit null or a value of the wrong type becomes null.
    """
    parsed_df = computed_once(
        repartition_small_table(catalogs), _sources=parse_deep("body", documents.OBJECT)
    )
    is_unreadable = col("_sources").isNull()
    entries_df = parsed_df.filter(is_unreadable | (size("_sources") > 0)).select(
        "file_id",
        "loaded_at",
        when(is_unreadable, col("body")).alias("body"),
        explode_outer("_sources").alias("source", "entry"),
    )
    entries_df = computed_once(
        entries_df, _elements=col("entry").try_cast(documents.ARRAY)
    )
    is_not_array = col("_elements").isNull()
    elements_df = entries_df.filter(is_not_array | (size("_elements") > 0)).select(
        "file_id",
        "loaded_at",
        "source",
        when(
            is_not_array, coalesce(restore_placeholders(to_json("entry")), "body")
        ).alias("body"),
        posexplode_outer("_elements").alias("position", "element"),
    )
    item = col("item")
    reason = first_reason(
        unreadable_file=col("source").isNull(),
        not_array=col("position").isNull(),
        not_object=item.isNull(),
        missing_key=item["source_id"].isNull()
        | item["name"].isNull()
        | item["price"].isNull(),
    )
    items_df = computed_once(
        elements_df, item=col("element").try_cast(documents.OBJECT)
    )
    return items_df.withColumn("reason", reason).select(
        lit("catalog").alias("origin"),
        col("file_id").alias("origin_id"),
        coalesce("position", lit(WHOLE_DOCUMENT_POSITION)).alias("position"),
        "source",
        lit(None).cast("string").alias("base_url"),
        col("loaded_at").alias("scraped_at"),
        documents.as_string(item["source_id"]).alias("source_id"),
        documents.as_string(item["name"]).alias("name"),
        documents.as_double(item["price"]).alias("price"),
        extract_string_field(item, "currency", DEFAULT_CURRENCY).alias("currency"),
        extract_string_field(item, "category").alias("category"),
        documents.as_boolean(member(item, "in_stock", True)).alias("in_stock"),
        extract_string_field(item, "description").alias("description"),
        extract_string_field(item, "image_url").alias("image_url"),
        member(item, "attributes", {}).try_cast(documents.OBJECT).alias("attributes"),
        "reason",
        when(
            col("reason").isNotNull(),
            coalesce(restore_placeholders(to_json("element")), "body"),
        ).alias("content"),
    )
