"""Build writes to the quarantine table, which stores rejected input from every job.

Rows are keyed by their origin, so rerunning a job does not create duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from shelftide.schemas import INPUT_TABLES
from shelftide.sources.store import Write


def quarantine_records(records_df: DataFrame) -> Write:
    """Build a quarantine upsert for records rejected by an adapter or by cleaning (non-null `reason`)."""
    return Write("upsert", "quarantine", records_df.filter(col("reason").isNotNull()))


def quarantine_rows(findings_df: DataFrame) -> Write:
    """Build a quarantine upsert for entire table rows, given as `origin`, `origin_id`, `reason` and `content`."""
    return quarantine_records(
        findings_df.withColumns({"source": lit(None), "position": lit(0)})
    )


def quarantine_updates(table_name: str, updates_df: DataFrame) -> Write:
    """Build a quarantine upsert for the rows of an input table that have a non-null `reason`."""
    return quarantine_rows(updates_df.select(*quarantine_columns(table_name), "reason"))


def quarantine_columns(table_name: str) -> list[Column]:
    """Return the `origin`, `origin_id` and `content` expressions for a row of an input table."""
    schema = INPUT_TABLES[table_name]
    content = to_json(struct(*schema.columns), {"ignoreNullFields": "false"})
    return [
        lit(table_name).alias("origin"),
        col(schema.key[0]).alias("origin_id"),
        content.alias("content"),
    ]
