"""Prepare the core tables for a production database with a stricter schema and 32-bit ids.

Parent tables are migrated first, so that child foreign keys can be resolved against the migrated rows.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    rtrim,
    when,
)

from shelftide.functions import first_reason
from shelftide.operators.integrity import TABLE_CONSTRAINTS
from shelftide.operators.ordered import with_row_number
from shelftide.operators.outsized_documents import has_valid_attributes
from shelftide.operators.rows import union_all
from shelftide.schemas import CORE_TABLES, FOREIGN_KEYS, ForeignKey
from shelftide.session import map_concurrently
from shelftide.sources.quarantine import quarantine_updates
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write
from shelftide.sources.tables import TableProvider

HIGHEST_ID = 2**31 - 1
ID_MAP_TABLE = "id_map"
MIGRATION_STAGES = (
    ("competitors", "categories"),
    ("products", "scrape_runs"),
    ("price_history", "price_alerts"),
)

# Production schema limits: string lengths in characters and bytes, and the magnitude of percentages.
MAX_CHARACTERS = {
    "competitors": {"name": 100, "base_url": 255},
    "categories": {"name": 100},
    "products": {"sku": 100, "name": 255},
    "price_history": {"currency": 3},
}
MAX_BYTES = {"scrape_runs": {"error_message": 65_535}}
MAX_AMOUNTS = {"price_alerts": {"pct_change": "999.99"}}


@dataclass(frozen=True)
class _TableMigrationResult:
    """A table's rejected rows (`held`) with a reason, and its migrated rows (`kept`) with new ids and their `old_id`."""

    held: DataFrame
    kept: DataFrame


def migrate(tables: TableProvider, output: Store) -> DataFrame:
    """Replace the output's `migrated_<name>`, `id_map` and `quarantine` tables in one commit, and return the id map.

    Valid rows are renumbered from 1 in old id order. Orphaned prices and alerts are quarantined; orphaned products
    and runs only have the foreign key set to null. The map lists every input row, with its new id and foreign keys
    or its rejection reason. Nothing is committed if ids overflow or a migrated foreign key has no parent.
    """
    results: dict[str, _TableMigrationResult] = {}
    with scratch_scope():
        for names in MIGRATION_STAGES:
            results |= zip(
                names,
                map_concurrently(
                    tables.spark, partial(_migrate_table, tables, dict(results)), names
                ),
            )
        _verify_references({name: table.kept for name, table in results.items()})
        rejected_rows = union_all(
            quarantine_updates(name, table.held).rows for name, table in results.items()
        )
        output.commit(
            *(
                Write("replace", f"migrated_{name}", table.kept.drop("old_id"))
                for name, table in results.items()
            ),
            Write(
                "replace",
                ID_MAP_TABLE,
                union_all(
                    _build_id_map(name, table) for name, table in results.items()
                ),
            ),
            Write("replace", "quarantine", rejected_rows),
        )
    return output.read(ID_MAP_TABLE)


def collation_key(text: str) -> Column:
    """Normalize a string column to match the production collation, which ignores case, accents and trailing spaces."""

    def strip_accents(strings):
        return pc.replace_substring_regex(
            pc.utf8_normalize(strings, "NFD"), r"\p{M}", ""
        )

    return rtrim(arrow_udf(strip_accents, "string")(make_valid_utf8(lower(text))))


def _foreign_keys(name: str) -> list[ForeignKey]:
    return [
        key
        for key in FOREIGN_KEYS
        if key.table == name and key.column in CORE_TABLES[name].columns
    ]


def _migrate_table(
    tables: TableProvider, parents: Mapping[str, _TableMigrationResult], name: str
) -> _TableMigrationResult:
    columns = CORE_TABLES[name].columns
    rows = tables.read(name).select(*columns)
    reason = _rejection_reason(name, rows)
    for key in _foreign_keys(name):
        parent_id_map = parents[key.parent].kept.selectExpr(
            f"old_id AS {key.column}", f"id AS new_{key.column}"
        )
        rows = rows.join(parent_id_map, key.column, "left")
    validated = _flag_duplicates(name, rows.withColumn("reason", reason))
    valid_rows = validated.filter(col("reason").isNull())
    if valid_rows.count() > HIGHEST_ID:
        raise OverflowError(f"{name} has more rows than there are 32-bit ids.")
    new_ids = {
        column: col(f"new_{column}").cast("int")
        for column in ("id", *(k.column for k in _foreign_keys(name)))
    }
    valid_rows = (
        with_row_number(valid_rows, "new_id", ["id"])
        .withColumn("old_id", col("id"))
        .withColumns(new_ids)
    )
    return _TableMigrationResult(
        validated.filter(col("reason").isNotNull()),
        materialize(valid_rows.select("old_id", *columns)),
    )


def _rejection_reason(name: str, rows: DataFrame) -> Column:
    """Return the first row-level constraint that a row violates. Apply it after joining the new parent ids."""

    def any_of(*checks: Column) -> Column:
        return reduce(operator.or_, checks, lit(False))

    has_json = "attributes" in rows.columns
    return first_reason(
        too_long=any_of(
            *(
                length(column) > limit
                for column, limit in MAX_CHARACTERS.get(name, {}).items()
            ),
            *(
                octet_length(column) > limit
                for column, limit in MAX_BYTES.get(name, {}).items()
            ),
        ),
        bad_json=(
            col("attributes").isNotNull() & ~has_valid_attributes(rows)
            if has_json
            else any_of()
        ),
        bad_enum=any_of(
            *(
                isnull(column) | ~col(column).isin(*values)
                for column, values in TABLE_CONSTRAINTS[name].allowed.items()
            )
        ),
        out_of_range=any_of(
            *(
                F.expr(f"abs({column}) > {limit}")
                for column, limit in MAX_AMOUNTS.get(name, {}).items()
            )
        ),
        no_parent=any_of(
            *(
                isnull(f"new_{key.column}")
                for key in _foreign_keys(name)
                if key.on_delete == "cascade"
            )
        ),
    )


def _flag_duplicates(name: str, rows: DataFrame) -> DataFrame:
    """Among otherwise valid rows, flag all but the lowest id per unique key as duplicates. Nulls never match."""
    unique_columns = TABLE_CONSTRAINTS[name].unique
    columns = CORE_TABLES[name].columns
    if not unique_columns:
        return materialize(rows)
    key_exprs = (
        collation_key(column) if columns[column] == "string" else col(column)
        for column in unique_columns
    )
    key_columns = {
        f"key{index}": when(isnull("reason"), expr)
        for index, expr in enumerate(key_exprs)
    }
    rows = materialize(rows.withColumns(key_columns))
    key_counts = (
        rows.dropna(subset=[*key_columns])
        .groupBy(*key_columns)
        .agg(F.min("id").alias("first_id"), count("*").alias("rows"))
    )
    joined = rows.join(
        materialize(key_counts.filter("rows > 1")), [*key_columns], "left"
    )
    return joined.withColumn(
        "reason", coalesce("reason", when(col("id") > col("first_id"), "duplicate"))
    )


def _verify_references(migrated: Mapping[str, DataFrame]) -> None:
    orphans = union_all(
        rows.select(
            lit(f"{name}.{key.column}").alias("reference"), col(key.column).alias("id")
        )
        .dropna()
        .distinct()
        .join(migrated[key.parent], "id", "left_anti")
        for name, rows in migrated.items()
        for key in _foreign_keys(name)
    )
    if orphan := orphans.first():
        raise ValueError(
            f"{orphan.reference} would refer to the missing row {orphan.id}."
        )


def _build_id_map(name: str, table: _TableMigrationResult) -> DataFrame:
    fk_columns = {
        key.column.removeprefix("source_"): key.column for key in _foreign_keys(name)
    }
    reference_columns = ("product_id", "category_id", "competitor_id")
    migrated_ids = table.kept.selectExpr(
        "old_id",
        "id AS new_id",
        *(
            f"CAST({fk_columns.get(column, 'NULL')} AS int) AS {column}"
            for column in reference_columns
        ),
    )
    rows = union_all([table.held.selectExpr("id AS old_id", "reason"), migrated_ids])
    return rows.select(lit(name).alias("table_name"), "*")
