"""Cascade and set-null handling for deletes. `doomed` maps each parent table to the distinct ids to delete."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, struct, when

from shelftide.functions import first_reason
from shelftide.schemas import ForeignKey

# The singular entity name used in requests and results for each table that supports deletes.
ROW_NOUNS = {
    "products": "product",
    "competitors": "competitor",
    "categories": "category",
}


def get_ids_to_delete(requests: DataFrame, table: str, df: DataFrame) -> DataFrame:
    """Return the ids of the rows targeted by delete requests, ignoring null, unknown and duplicate ids."""
    entity = ROW_NOUNS[table]
    requested_ids = requests.filter(col("request_type") == f"delete_{entity}").select(
        col(f"{entity}_id").alias("id")
    )
    return df.select("id").join(requested_ids.distinct(), "id", "left_semi")


def _mark_deleted_ids(df: DataFrame, name: str, ids: DataFrame) -> DataFrame:
    """Add `_doomed_<name>`, which holds the column's value if it is in `ids` and null otherwise."""
    marker_column = f"_doomed_{name}"
    return df.join(
        ids.select(col("id").alias(marker_column)),
        col(name) == col(marker_column),
        "left",
    )


def with_deletion_cause(
    df: DataFrame, parent_by_column: Mapping[str, str], doomed: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `cause`, naming the first parent in `parent_by_column` whose deletion cascades to the row."""
    for name, parent in parent_by_column.items():
        df = _mark_deleted_ids(df, name, doomed[parent])
    causes = {
        ROW_NOUNS[parent]: col(f"_doomed_{name}").isNotNull()
        for name, parent in parent_by_column.items()
    }
    return df.withColumn("cause", first_reason(**causes))


def nullify_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], doomed: Mapping[str, DataFrame]
) -> DataFrame:
    """Set references to deleted parents to null, and record each column name and old value in `cleared`."""
    for key in foreign_keys:
        df = _mark_deleted_ids(df, key.column, doomed[key.parent])
    old_values = {key.column: col(f"_doomed_{key.column}") for key in foreign_keys}
    cleared = [
        when(
            old_value.isNotNull(),
            struct(lit(name).alias("column_name"), old_value.alias("old_value")),
        )
        for name, old_value in old_values.items()
    ]
    new_values = {
        name: when(old_value.isNull(), col(name))
        for name, old_value in old_values.items()
    }
    return df.withColumns({**new_values, "cleared": array_compact(array(*cleared))})
