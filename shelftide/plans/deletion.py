"""Delete products, competitors and categories while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, size

from shelftide.operators.bloom import transform_matching_rows, bloom_prefilter
from shelftide.operators.deletes import (
    ROW_NOUNS,
    get_ids_to_delete,
    nullify_foreign_keys,
    with_deletion_cause,
)
from shelftide.operators.rows import union_all
from shelftide.schemas import (
    CORE_TABLES,
    FOREIGN_KEYS,
    ForeignKey,
    TableSchema,
    with_archive_tables,
)
from shelftide.session import map_concurrently
from shelftide.sources.buckets import BatchKeys
from shelftide.sources.reading import read_pruned
from shelftide.sources.scratch import materialize
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import empty_table

_DELETED_ROWS_SCHEMA = TableSchema(
    dict(table_name="string", id="bigint", cause="string")
)
_CLEARED_KEYS_SCHEMA = TableSchema(
    dict(table_name="string", id="bigint", column_name="string", old_value="bigint")
)


@dataclass(frozen=True)
class DeletionResult:
    """The rows that a deletion removed and the foreign keys that it set to null."""

    removed: DataFrame
    cleared: DataFrame


def apply_deletes(
    store: Store,
    requests: DataFrame,
    parents: Collection[str] = tuple(ROW_NOUNS),
    actions: Collection[str] = ("cascade", "set_null"),
) -> DeletionResult:
    """Apply the delete requests for the `parents` tables in one commit.

    Deletes cascade from products to prices and alerts, and from competitors to prices. Other referencing rows
    have their foreign key set to null. `actions` can limit the job to one of these referential actions. Deletes
    also cascade to archived prices. When only products are deleted, only their buckets are read and rewritten.
    """
    requested_ids = [
        get_ids_to_delete(requests, table, store.read(table)) for table in parents
    ]
    matched_ids = zip(
        parents, map_concurrently(store.spark, materialize, requested_ids)
    )
    ids_to_delete = {table: ids for table, ids in matched_ids if not ids.isEmpty()}
    affected_keys = [
        key
        for key in FOREIGN_KEYS
        if key.parent in ids_to_delete and key.on_delete in actions
    ]
    removed = [empty_table(store.spark, _DELETED_ROWS_SCHEMA)]
    cleared = [empty_table(store.spark, _CLEARED_KEYS_SCHEMA)]
    writes = []
    for table in filter(store.found_as, with_archive_tables(CORE_TABLES)):
        foreign_keys = [
            key for key in affected_keys if table in with_archive_tables([key.table])
        ]
        set_null_keys = [key for key in foreign_keys if key.on_delete == "set_null"]
        delete_keys = {
            key.column: key.parent for key in foreign_keys if key.on_delete == "cascade"
        }
        if table in ids_to_delete:
            delete_keys["id"] = table
        references = delete_keys | {key.column: key.parent for key in set_null_keys}
        rows = _read_candidate_rows(store, table, references, ids_to_delete).withColumn(
            "table_name", lit(table)
        )
        affected_dfs = []
        if delete_keys:
            flagged = with_deletion_cause(rows, delete_keys, ids_to_delete)
            affected_dfs.append(flagged.filter(col("cause").isNotNull()))
            removed.append(affected_dfs[-1].select(*_DELETED_ROWS_SCHEMA.columns))
            rows = flagged.filter(col("cause").isNull())
        if set_null_keys:
            rows = nullify_foreign_keys(rows, set_null_keys, ids_to_delete)
            affected_dfs.append(rows.filter(size("cleared") > 0))
            cleared.append(rows.select("table_name", "id", inline("cleared")))
        if delete_keys:
            apply_actions = partial(
                _apply_delete_actions,
                removing=delete_keys,
                clearing=set_null_keys,
                doomed=ids_to_delete,
            )
            writes.append(store.rewrite(table, union_all(affected_dfs), apply_actions))
        elif set_null_keys:
            writes.append(Write("upsert", table, affected_dfs[0]))
    store.commit(*writes)
    return DeletionResult(union_all(removed), union_all(cleared))


def _read_candidate_rows(
    store: Store,
    table: str,
    references: Mapping[str, str],
    doomed: Mapping[str, DataFrame],
) -> DataFrame:
    """Read the rows that may reference the ids being deleted. Files are pruned if there is a single referencing column."""
    id_dfs = [doomed[parent].toDF(column) for column, parent in references.items()]
    rows = (
        read_pruned(store, table, BatchKeys(*id_dfs, *references))
        if len(references) == 1
        else store.read(table)
    )
    return bloom_prefilter(rows, *id_dfs)


def _apply_delete_actions(
    rows: DataFrame,
    removing: Mapping[str, str],
    clearing: Sequence[ForeignKey],
    doomed: Mapping[str, DataFrame],
) -> DataFrame:
    def delete_and_nullify(candidates: DataFrame) -> DataFrame:
        retained = with_deletion_cause(candidates, removing, doomed).filter(
            col("cause").isNull()
        )
        return (
            nullify_foreign_keys(retained, clearing, doomed) if clearing else retained
        )

    references = {**removing, **{key.column: key.parent for key in clearing}}
    return transform_matching_rows(
        rows,
        delete_and_nullify,
        *(doomed[parent].toDF(column) for column, parent in references.items()),
    )
