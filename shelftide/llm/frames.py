"""DataFrame helpers shared by the corpus operators. All of them leave unrelated columns unchanged."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelftide.llm.arrays import iter_text_slices

# For word counts, a word is any sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

RANGES_PER_PARTITION = 4


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str) -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8, which Spark accepts and Python rejects, with U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def word_count(col_name: str) -> Column:
    return regexp_count(text_or_empty(col_name), lit(WORD_PATTERN)).cast("bigint")


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use in keys instead of the full text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct(
        col(id_col).alias("id"),
        fingerprint(text_or_empty(text_col)).alias("fingerprint"),
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any existing columns with the same names."""
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_text_measures(
    df: DataFrame,
    text_col: str,
    measure_fn: Callable[[pa.Array], Mapping[str, Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `measure_fn` to batches of whole texts, treating null as empty.

    Only the text column is sent to the Python workers, and nothing is shuffled.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def measure_batch(texts):
        results = map(measure_fn, iter_text_slices(texts))
        chunks = [
            [pa.array(result[field.name], field.type) for field in fields]
            for result in results
        ]
        structs = [pa.StructArray.from_arrays(chunk, fields=fields) for chunk in chunks]
        return pa.chunked_array(structs, pa.struct(fields)).combine_chunks()

    # The UDF is deterministic, but marking it otherwise stops Spark from duplicating it into downstream filters.
    measure_udf = arrow_udf(measure_batch, schema).asNondeterministic()
    struct_col = unique_column_name(df, "measures")
    return flatten_struct(
        df.withColumn(struct_col, measure_udf(valid_utf8_text(text_col))), struct_col
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def join_results(
    df: DataFrame, join_key: Column | str, results: DataFrame
) -> DataFrame:
    """Left join `results` on its unique `key` column and add its other columns, which are null for unmatched rows.

    Nulls inside a struct key compare as equal. Pass materialized results so that Spark can split
    skewed partitions caused by hot keys.
    """
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "results")
    if isinstance(join_key, Column):
        # Joining on an expression would shuffle its inputs, such as the text, even if nothing else needs them.
        return join_results(df.withColumn(key_col, join_key), key_col, results).drop(
            key_col
        )
    packed = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(struct_col),
    )
    return flatten_struct(
        df.join(packed, col(join_key) == col(key_col), "left").drop(key_col), struct_col
    )


def hash_range(df: DataFrame, hash_value: Column) -> Column:
    """Bucket a 64-bit hash into ordered, equal-width ranges, a few per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(
        hash_value, 64 - (num_partitions * RANGES_PER_PARTITION).bit_length()
    )


def exclusive_running_sum(
    value: Column | str,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> Column:
    """Sum the preceding rows of a window partition (0 for the first row). Each partition must fit in one task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
