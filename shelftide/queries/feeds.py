"""Queries that parse raw feeds, catalog files and scraped records into clean product records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftide.analytics import monitoring
from shelftide.functions import documents
from shelftide.functions.stand_ins import restore_placeholders
from shelftide.operators.cleaning import CLEAN_FIELDS, RECORD_FIELDS
from shelftide.plans.loading import stage_records
from shelftide.queries.inputs import create_empty_store, read_table, read_tables
from shelftide.sources.catalogs import parse_catalog_records
from shelftide.sources.feeds import ADAPTERS, parse_feed_records
from shelftide.sources.quarantine import quarantine_records
from shelftide.sources.records import union_source_records, parse_custom_records
from shelftide.sources.scratch import materialize


def _select_accepted_records(records: DataFrame, *lineage_exprs: str) -> DataFrame:
    accepted = records.filter(col("reason").isNull())
    accepted = accepted.withColumn(
        "attributes", restore_placeholders(documents.members_to_text("attributes"))
    )
    return accepted.selectExpr(*lineage_exprs, "scraped_at", *RECORD_FIELDS)


def _read_records_by_format(
    spark: SparkSession, data_dir: str, feed_format: str
) -> DataFrame:
    records = parse_feed_records(
        read_table(spark, data_dir, "feed_payloads"),
        {feed_format: ADAPTERS[feed_format]},
    )
    return _select_accepted_records(
        records, "origin_id AS payload_id", "position", "source"
    )


def feed_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable feed payloads and malformed items, and return them with their rejection reasons."""
    records = parse_feed_records(read_table(spark, data_dir, "feed_payloads"))
    rejects = materialize(
        records.filter(col("reason").isNotNull()).drop(*RECORD_FIELDS)
    )
    create_empty_store(spark).commit(quarantine_records(rejects))
    return rejects.selectExpr(
        "origin_id AS payload_id", "position", "batch_id", "source", "reason"
    )


def flat_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product records from flat feeds, which are top-level JSON arrays."""
    return _read_records_by_format(spark, data_dir, "flat")


def rich_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product records from paginated rich feeds, including eighteen attributes and a stock flag."""
    return _read_records_by_format(spark, data_dir, "rich")


def catalog_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product records from catalog files, applying defaults for missing fields."""
    records = parse_catalog_records(read_table(spark, data_dir, "catalog_files"))
    return _select_accepted_records(
        records, "origin_id AS file_id", "source", "position"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalize scraped records, quarantining and counting those that are rejected."""
    staged = stage_records(
        create_empty_store(spark),
        parse_custom_records(read_table(spark, data_dir, "scraped_records")),
    )
    return staged.selectExpr(
        "origin_id AS ingest_seq", "source", "scraped_at", *CLEAN_FIELDS
    )


def unified_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned records from feeds, catalog files and custom collectors in one table."""
    records = union_source_records(
        *read_tables(
            spark, data_dir, "feed_payloads", "catalog_files", "scraped_records"
        )
    )
    return stage_records(create_empty_store(spark), records).drop("base_url")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types sent by each source, including when each was first seen."""
    return monitoring.feed_field_profile(read_table(spark, data_dir, "feed_payloads"))


def sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU collisions that would cause a load to merge products from different sources."""
    return monitoring.sku_collisions(
        *read_tables(spark, data_dir, "scraped_records", "products", "competitors")
    )
