"""Table-wide validation of relational constraints: not null, unique, enum and foreign key."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    getbit,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelftide.schemas import (
    ALERT_TYPES,
    FOREIGN_KEYS,
    INCOMING_TABLES,
    INPUT_TABLES,
    OBSERVATION_KEY,
    RUN_STATUSES,
    SERIES_KEY,
)
from shelftide.sources.quarantine import quarantine_columns
from shelftide.sources.scratch import materialize
from shelftide.sources.tables import TableProvider

_PARENTS = {key.column: key.parent for key in FOREIGN_KEYS}
# The salt buckets containing a key are tracked as a bitmask in one 64-bit integer.
NUM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class TableConstraints:
    """The constraints on a table's rows, excluding foreign keys."""

    not_null: tuple[str, ...]
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


_PRODUCT_CONSTRAINTS = TableConstraints(not_null=("sku", "name"), unique=("sku",))
_PRICE_CONSTRAINTS = TableConstraints(
    not_null=(*SERIES_KEY, "price"), unique=OBSERVATION_KEY
)

TABLE_CONSTRAINTS = {
    "competitors": TableConstraints(not_null=("name",), unique=("name",)),
    "categories": TableConstraints(not_null=("name",), unique=("name",)),
    "products": _PRODUCT_CONSTRAINTS,
    "price_history": _PRICE_CONSTRAINTS,
    "price_alerts": TableConstraints(
        not_null=("product_id", "alert_type"), allowed={"alert_type": ALERT_TYPES}
    ),
    "scrape_runs": TableConstraints(
        not_null=("status",), allowed={"status": RUN_STATUSES}
    ),
    "product_updates": _PRODUCT_CONSTRAINTS,
    "price_updates": _PRICE_CONSTRAINTS,
}


def _foreign_keys(table: str) -> list[str]:
    return [name for name in INPUT_TABLES[table].columns if name in _PARENTS]


def _violation_conditions(table: str) -> dict[str, Column]:
    constraints = TABLE_CONSTRAINTS[table]
    return {
        **{f"not_null:{name}": col(name).isNull() for name in constraints.not_null},
        **({"unique": col("_first_of_key").isNotNull()} if constraints.unique else {}),
        **{
            f"enum:{name}": ~col(name).isin(*values)
            for name, values in constraints.allowed.items()
        },
        **{
            f"foreign_key:{name}": col(f"_orphan_{name}")
            for name in _foreign_keys(table)
        },
    }


def constraint_names(table: str) -> list[str]:
    """Return the names of all constraints on a table."""
    return list(_violation_conditions(table))


def find_violations(table: str, rows: DataFrame, parents: TableProvider) -> DataFrame:
    """Return each invalid row once per violated constraint, with the constraint name in `reason`.

    `violations` counts the row's occurrences. For `unique`, the first row per key is not a violation.
    Invalid keys are found first by aggregation. There are usually few, so joining them does not shuffle full rows.
    Exact duplicates collapse into one row with a count, and the join on invalid keys is salted, so
    no single task receives all rows of a hot key.
    """
    salt = pmod(xxhash64(INPUT_TABLES[table].key[0]), lit(NUM_SALT_BUCKETS)).cast("int")
    rows = rows.withColumn("_lane", salt)
    flagged = rows.withColumn("_copies", lit(1))
    if table in INCOMING_TABLES:
        flagged = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    if not TABLE_CONSTRAINTS[table].unique:
        flagged = flagged.withColumn("_first_of_key", lit(None).cast("bigint"))
    for bad_keys in _find_invalid_keys(table, rows, parents):
        flagged = _mark(flagged, materialize(bad_keys))

    reasons = [
        when(condition, constraint)
        for constraint, condition in _violation_conditions(table).items()
    ]
    violations = flagged.filter(coalesce(*reasons).isNotNull()).select(
        *quarantine_columns(table),
        "_copies",
        "_first_of_key",
        explode(array_compact(array(*reasons))).alias("reason"),
    )
    is_first_occurrence = (col("reason") == "unique") & (
        col("origin_id") == F.min("_first_of_key")
    )
    return (
        violations.groupBy("origin", "origin_id", "reason")
        .agg(
            first("content").alias("content"),
            (F.sum("_copies") - is_first_occurrence.cast("int")).alias("violations"),
        )
        .filter(col("violations") > 0)
    )


def _find_invalid_keys(
    table: str, rows: DataFrame, parents: TableProvider
) -> Iterator[DataFrame]:
    """Yield duplicate keys and orphaned foreign keys, once per salt bucket. The last column marks the violation."""
    salt_mask = expr("bit_or(shiftleft(1L, _lane))").alias("_lanes")
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)),
        lambda salt: getbit("_lanes", salt) == 1,
    )
    exploded_salt = explode(used_salts).alias("_lane")
    if unique_columns := list(TABLE_CONSTRAINTS[table].unique):
        first_id = F.min(INPUT_TABLES[table].key[0]).alias("_first_of_key")
        key_counts = (
            rows.dropna(subset=unique_columns)
            .groupBy(*unique_columns)
            .agg(count("*").alias("_rows"), salt_mask, first_id)
        )
        yield key_counts.filter(col("_rows") > 1).select(
            *unique_columns, exploded_salt, "_first_of_key"
        )
    for name in _foreign_keys(table):
        parent_ids = parents.read(_PARENTS[name]).select(col("id").alias(name))
        orphans = (
            rows.dropna(subset=[name])
            .groupBy(name)
            .agg(salt_mask)
            .join(parent_ids, name, "left_anti")
        )
        yield orphans.select(name, exploded_salt, lit(True).alias(f"_orphan_{name}"))


def _mark(rows: DataFrame, bad_keys: DataFrame) -> DataFrame:
    *key_fields, marker_field = bad_keys.schema
    if bad_keys.isEmpty():
        return rows.withColumn(marker_field.name, lit(None).cast(marker_field.dataType))
    return rows.join(bad_keys, [column.name for column in key_fields], "left")
