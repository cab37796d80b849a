"""Audit stored tables and incoming batches against the schema constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from shelftide.operators.integrity import find_violations, constraint_names
from shelftide.operators.rows import union_all
from shelftide.schemas import CORE_TABLES
from shelftide.session import map_concurrently
from shelftide.sources.quarantine import quarantine_rows
from shelftide.sources.scratch import materialize, scratch_scope
from shelftide.sources.store import Store, Write


def audit_constraints(
    store: Store, incoming: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Count violations per constraint, including zero counts, and quarantine the offending rows.

    `incoming` may supply `product_updates` and `price_updates`, which are validated against the
    constraints of their target tables. The counts are saved to the `last_audit` table.
    """
    tables = {**{name: store.read(name) for name in CORE_TABLES}, **(incoming or {})}
    constraints = [
        struct(lit(name), lit(constraint))
        for name in tables
        for constraint in constraint_names(name)
    ]
    all_constraints = store.spark.range(1).select(
        inline(array(*constraints)).alias("table_name", "rule")
    )
    with scratch_scope():
        violations_per_table = map_concurrently(
            store.spark, lambda name: find_violations(name, tables[name], store), tables
        )
        violations = materialize(union_all(violations_per_table))
        counts = violations.groupBy(
            col("origin").alias("table_name"), col("reason").alias("rule")
        )
        counts = counts.agg(F.sum("violations").alias("violations"))
        report = all_constraints.join(counts, ["table_name", "rule"], "left").fillna(0)
        store.commit(
            quarantine_rows(violations), Write("replace", "last_audit", report)
        )
    return store.read("last_audit")
