"""Two strategies for merging the successive attribute documents of a SKU.

Both take rows of `sku`, `arrival` and `attributes` and return one row of `sku` and `attributes` per SKU. Both
flatten the documents and apply last-write-wins to each key or path. This runs as an aggregation, so a SKU may
have any number of versions; a shallow merge of a few versions uses a fast path within a single row.
Only SKUs with a document that column expressions cannot parse losslessly fall back to Python,
and no Python worker starts unless such a document exists.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode_outer,
    flatten,
    get,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    octet_length,
    repeat,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from shelftide.functions import documents
from shelftide.operators.outsized_documents import fold_overlays, fold_patches
from shelftide.operators.rows import repartition_small_table
from shelftide.sources.scratch import materialize

# Each level of object nesting adds a step to the query plan.
MAX_NESTING_DEPTH = 16
# Limits on version count and size per version for merging a SKU's versions within a single row.
MAX_VERSIONS_IN_ROW = 64
MAX_VERSION_BYTES = 16_384

MergeFunction = Callable[[DataFrame], DataFrame]


def overlay_documents(versions: DataFrame) -> DataFrame:
    """Shallow-merge each SKU's documents, keeping the latest value of each top-level key, even a JSON null.

    A null, invalid or non-object document is treated as an empty object.
    """
    is_large = (count("*") > MAX_VERSIONS_IN_ROW) | (
        F.max(octet_length("attributes")) > MAX_VERSION_BYTES
    )
    size_flags = versions.withColumn(
        "outsized", documents.exceeds_parser_limits("attributes")
    ).groupBy("sku")
    size_flags = size_flags.agg(
        bool_or("outsized").alias("outsized"), is_large.alias("is_large")
    )
    fallback_skus = materialize(size_flags.filter("outsized OR is_large"))
    (oversized_flags,) = fallback_skus.agg(collect_set("outsized")).first()
    merged = _overlay_in_row(
        versions.join(fallback_skus, "sku", "left_anti")
        if oversized_flags
        else versions
    )
    for is_oversized in oversized_flags:
        subset = materialize(
            versions.join(
                fallback_skus.filter(col("outsized") == is_oversized),
                "sku",
                "left_semi",
            )
        )
        merged = merged.union(
            fold_overlays(subset) if is_oversized else _overlay_members(subset)
        )
    return merged


def patch_documents(versions: DataFrame) -> DataFrame:
    """Apply each later version to the first as an RFC 7396 merge patch. A null or invalid version yields null."""
    depth = documents.nesting_depth("attributes", "{}")
    depths = versions.select(
        when(~documents.exceeds_parser_limits("attributes"), depth).alias("levels")
    )
    within_limits = coalesce(col("levels") <= MAX_NESTING_DEPTH, lit(False))
    max_depth, fallback_count = depths.agg(
        F.max(when(within_limits, col("levels"))), count_if(~within_limits)
    ).first()
    merge_by_path = partial(_patch_paths, levels=max_depth or 0)
    if not fallback_count:
        return merge_by_path(versions)
    return _merge_with_fallback(
        versions,
        documents.exceeds_parser_limits("attributes") | (depth > MAX_NESTING_DEPTH),
        merge_by_path,
        fold_patches,
    )


def _merge_with_fallback(
    versions: DataFrame,
    needs_fallback: Column,
    merge: MergeFunction,
    fallback: MergeFunction,
) -> DataFrame:
    skus = materialize(versions.filter(needs_fallback).select("sku").distinct())
    return merge(versions.join(skus, "sku", "left_anti")).union(
        fallback(materialize(versions.join(skus, "sku")))
    )


def _overlay_in_row(versions: DataFrame) -> DataFrame:
    """Merge each SKU's versions in one row, keeping the latest value per key. Only whole documents are shuffled."""

    def parse_entries(version: Column) -> Column:
        parsed = documents.parse(version["attributes"], documents.OBJECT)
        return map_entries(coalesce(parsed, documents.to_variant_map({})))

    def deduplicate_entries(entries: Column) -> Column:
        def get_first_per_key(keys: Column) -> Column:
            return transform(
                array_distinct(keys), lambda key: entries[array_position(keys, key) - 1]
            )

        return map_from_entries(documents.bind_once(entries["key"], get_first_per_key))

    newest_first = sort_array(collect_list(struct("arrival", "attributes")), asc=False)
    grouped = (
        repartition_small_table(versions, "sku")
        .groupBy("sku")
        .agg(newest_first.alias("versions"))
    )
    merged = documents.bind_once(
        flatten(transform("versions", parse_entries)), deduplicate_entries
    )
    return grouped.select("sku", documents.members_to_text(merged).alias("attributes"))


def _overlay_members(versions: DataFrame) -> DataFrame:
    members = explode_outer(documents.parse("attributes", documents.OBJECT))
    latest_values = (
        repartition_small_table(versions, "sku")
        .select("sku", "arrival", members)
        .groupBy("sku", "key")
        .agg(max_by("value", "arrival").alias("value"))
    )
    entries = collect_list(when(col("key").isNotNull(), struct("key", "value")))
    return latest_values.groupBy("sku").agg(
        documents.members_to_text(map_from_entries(entries)).alias("attributes")
    )


def _patch_paths(versions: DataFrame, levels: int) -> DataFrame:
    """Apply merge patches using last-write-wins per path. An object value only marks its path as an object.

    A path is deleted if its latest write is a null from a patch, or if an ancestor was later overwritten with
    a non-object. The first version is the base document rather than a patch, so its nulls are kept as values.
    """
    is_object = col("text").isNull()
    paths = _paths(repartition_small_table(versions, "sku"), levels).groupBy(
        "sku", "path", "label", "depth"
    )
    paths = paths.agg(
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
        max_by("text", "arrival").alias("text"),
        when(bool_or(is_object), F.max(when(~is_object, col("arrival")))).alias(
            "emptied"
        ),
    )
    grouped = paths.groupBy("sku").agg(
        F.min("first").alias("first"),
        sort_array(
            collect_list(struct("path", "label", "depth", "text", "last"))
        ).alias("paths"),
        collect_list(when(col("emptied").isNotNull(), struct("path", "emptied"))).alias(
            "cuts"
        ),
    )

    def should_keep(node: Column) -> Column:
        is_deleted = node["text"].eqNullSafe("null") & (
            (node["last"] > col("first")) | (node["depth"] == 0)
        )
        is_overwritten = exists(
            "cuts",
            lambda reset: (reset["emptied"] > node["last"])
            & node["path"].startswith(reset["path"]),
        )
        return ~is_deleted & ~is_overwritten

    return grouped.select(
        "sku",
        documents.bind_once(F.filter("paths", should_keep), _paths_to_json).alias(
            "attributes"
        ),
    )


def _paths(versions: DataFrame, levels: int) -> DataFrame:
    """Flatten each version to one row per path, treating arrays as leaves. The JSON `text` is null for objects.

    A `label` is a quoted key plus a colon, and a `path` concatenates the labels from the root. No label is a
    prefix of another, so sorting by path places each object directly before its members.
    """
    df = versions.select(
        "sku",
        "arrival",
        *(
            lit(value).alias(name)
            for name, value in dict(path="", label="", depth=0).items()
        ),
        lit(None).cast("string").alias("text"),
        coalesce(documents.parse("attributes"), documents.variant_literal(None)).alias(
            "unopened"
        ),
    )
    member = col("member")
    label = concat(to_json(member["key"].cast("variant")), lit(":"))
    for _ in range(levels):
        # Explode each object into one row per member. The appended null adds a row for the object itself.
        df = df.withColumn(
            "members", map_entries(col("unopened").try_cast(documents.OBJECT))
        )
        text = coalesce(
            "text", when(col("members").isNull(), to_json("unopened"))
        ).alias("text")
        exploded_member = explode_outer(array_append("members", lit(None))).alias(
            "member"
        )
        df = df.select(
            "sku", "arrival", "path", "label", "depth", text, exploded_member
        ).withColumn("step", label)
        df = df.select(
            "sku",
            "arrival",
            concat_ws("", "path", "step").alias("path"),
            coalesce("step", "label").alias("label"),
            (col("depth") + member.isNotNull().cast("int")).alias("depth"),
            "text",
            member["value"].alias("unopened"),
        )
    return df.withColumn("text", coalesce("text", to_json("unopened")))


def _paths_to_json(nodes: Column) -> Column:
    """Serialize sorted paths to a JSON string, or return null if there are none."""

    def serialize_node(node: Column, index: Column) -> Column:
        next_depth = coalesce(get(nodes, index + 1)["depth"], lit(0))
        closing_brace_count = (
            node["depth"] + node["text"].isNull().cast("int") - next_depth
        )
        comma = when(next_depth.between(1, node["depth"]), ",").otherwise("")
        return concat(
            node["label"],
            coalesce(node["text"], lit("{")),
            repeat(lit("}"), closing_brace_count),
            comma,
        )

    return when(size(nodes) > 0, array_join(transform(nodes, serialize_node), ""))
