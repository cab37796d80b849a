"""Parse tabular product records from custom collectors and union the records from all origins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelftide.functions import documents
from shelftide.operators.cleaning import OVERSIZED_ATTRIBUTES_COLUMN
from shelftide.operators.outsized_documents import has_oversized_attributes
from shelftide.operators.rows import repartition_small_table, union_all
from shelftide.sources.catalogs import parse_catalog_records
from shelftide.sources.feeds import ADAPTERS, FeedAdapter, parse_feed_records


def parse_custom_records(scraped_df: DataFrame) -> DataFrame:
    """Deduplicate `scraped_records` by `ingest_seq` and convert them to the feed adapters' output schema."""
    deduplicated_df = (
        repartition_small_table(scraped_df, "ingest_seq")
        .dropDuplicates(["ingest_seq"])
        .withColumnRenamed("ingest_seq", "origin_id")
    )
    if has_oversized_attributes(scraped_df):
        deduplicated_df = deduplicated_df.withColumn(
            OVERSIZED_ATTRIBUTES_COLUMN,
            when(documents.exceeds_parser_limits("attributes"), col("attributes")),
        )
    return deduplicated_df.withColumns(
        {
            "origin": lit("custom"),
            "position": lit(0),
            "attributes": documents.parse("attributes", documents.OBJECT),
            "reason": lit(None).cast("string"),
            "content": lit(None).cast("string"),
        }
    )


def union_source_records(
    payloads_df: DataFrame,
    catalogs_df: DataFrame,
    scraped_df: DataFrame,
    adapters: Mapping[str, FeedAdapter] = ADAPTERS,
) -> DataFrame:
    """Union the records from feeds, catalog files and custom collectors without merging them."""
    return union_all(
        [
            parse_feed_records(payloads_df, adapters),
            parse_catalog_records(catalogs_df),
            parse_custom_records(scraped_df),
        ]
    )
