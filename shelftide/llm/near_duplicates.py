"""Near-duplicate detection using Order MinHash buckets and alignment verification.

Two texts are linked if they share a sketch and align closely enough. A duplicate class is a connected
component of these links. Bucket sizes are not capped, but a bucket's pairs are never materialized:

1. Deduplicate exact copies.
2. Align every text with one central text from its buckets. This forms initial clusters (the `family`
   column) that capture most near duplicates.
3. Prune texts that are not anchored by the shingles of all other clusters combined, as they cannot gain
   more links. This empties the buckets caused by shared boilerplate.
4. Compare the remaining texts of each bucket across clusters, in tiles of bounded size. A tile returns
   only the links that merge separate clusters.
5. Compute connected components over the clusters, few of which have any links, instead of over the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelftide.llm.arrays import (
    RaggedArray,
    hashed_words,
    ranges,
    iter_row_slices,
    mix_hash64,
)
from shelftide.llm.frames import (
    join_results,
    document_key,
    text_or_empty,
    unique_column_name,
    with_text_measures,
)
from shelftide.llm.order_minhash import (
    OrderMinHash,
    count_shared_words,
    label_occurrences,
)
from shelftide.operators.bloom import may_be_among
from shelftide.operators.graphs import component_labels
from shelftide.operators.rows import computed_once, first_per_key
from shelftide.sources.scratch import materialize

TILE_WORDS = 600_000
# Fixed cost added to each text's word count, so that the number of texts per tile is also bounded.
TEXT_OVERHEAD = 1_000


def find_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    tile_words: int = TILE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id` (the lowest id in the duplicate class), `class_size` (its row count) and `is_duplicate`.

    The document with the lowest id is canonical and is not flagged. Null ids sort last, and ties are broken
    by text hash. Rows with the same id and text count as one document and get the same result. Word comparison
    ignores case and punctuation, and in scripts without spaces each character is a word. Texts without words
    match only exact copies, with null treated as empty.

    Long texts are not truncated, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    texts = materialize(_distinct_texts(docs, minhash, tile_words, id_col, text_col))
    results = texts.join(_summarize_components(texts), "component")
    results = results.selectExpr(
        "first.key.fingerprint AS key", "head AS class_id", "class_size"
    )
    key_col = unique_column_name(docs, "document")
    canonical = col("class_id")
    docs = docs.withColumn(key_col, document_key(id_col, text_col))
    joined = join_results(docs, col(key_col)["fingerprint"], materialize(results))
    return joined.withColumns(
        {"class_id": canonical["id"], "is_duplicate": canonical != col(key_col)}
    ).drop(key_col)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unmodified row per `find_near_duplicates` class, even if the canonical row is repeated.

    Ties between rows with the same id and text are broken by a hash of all columns. A Bloom filter lets
    nearly all documents without duplicates skip the shuffle.
    """
    texts = materialize(_distinct_texts(docs, minhash, TILE_WORDS, id_col, text_col))
    duplicated = texts.join(
        _summarize_components(texts).filter("class_size > 1"), "component"
    )
    duplicated = materialize(duplicated.select("first.key.fingerprint", "head"))
    may_have_duplicates = may_be_among(
        duplicated.select("fingerprint"), duplicated.count()
    )
    rows = computed_once(
        docs.select(struct("*").alias("row")),
        key=document_key(f"row.{id_col}", f"row.{text_col}"),
    )
    rows = rows.withColumn("fingerprint", col("key.fingerprint"))
    candidates = rows.filter(may_have_duplicates).join(
        duplicated.hint("merge"), "fingerprint", "left"
    )
    canonical_groups = candidates.filter("head IS NULL OR head = key").groupBy("key")
    deduplicated = canonical_groups.agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return (
        rows.filter(~may_have_duplicates)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _distinct_texts(
    docs: DataFrame, minhash: OrderMinHash, tile_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct text's `first` document, row count (`rows`) and connected `component`."""
    rows = docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )

    def compute_sketches(texts: pa.Array) -> dict:
        return {"sketches": minhash.sketch(_words(texts)).to_arrow()}

    sort_key = struct(col("key.id").isNull().alias("nameless"), "key")
    texts = with_text_measures(
        rows, "text", compute_sketches, "sketches array<bigint>"
    ).groupBy("key.fingerprint")
    texts = texts.agg(
        F.min(sort_key).alias("first"),
        count("*").alias("rows"),
        first("sketches").alias("sketches"),
    )
    # Node ids are arbitrary but stable once materialized, and no result depends on their order.
    texts = materialize(
        texts.drop("fingerprint").withColumn("node", monotonically_increasing_id())
    )

    members = _shared_buckets(texts)
    words = _load_member_words(rows, texts, members)
    clusters = _assign_clusters(_link_to_centres(members, words, minhash))
    links = _find_cross_cluster_links(
        members, _with_cluster(words, clusters), minhash, tile_words
    )

    labels = component_labels(
        links.unionByName(_link_chained_clusters(clusters))
    ).withColumnRenamed("node", "family")
    labelled = _with_cluster(texts, clusters).join(labels, "family", "left")
    return labelled.select(
        "first", "rows", coalesce("label", "family").alias("component")
    )


def _summarize_components(texts: DataFrame) -> DataFrame:
    """Return each component's size and `head`, the key of its canonical document."""
    aggs = [F.min("first")["key"].alias("head"), F.sum("rows").alias("class_size")]
    return materialize(texts.groupBy("component").agg(*aggs))


def _words(texts: pa.Array) -> RaggedArray:
    """Return word hashes truncated to 32 bits, so each word takes four bytes to store or shuffle."""
    values, offsets = hashed_words(texts.to_pylist())
    return RaggedArray(values.astype(np.uint32), offsets)


def _unpack_word_hashes(words: pa.Scalar) -> np.ndarray:
    return np.frombuffer(words.as_buffer(), np.uint32)


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return `node` and `bucket` for multi-text buckets. Texts in many large buckets get a high `centrality`."""
    members = texts.select("node", explode("sketches").alias("bucket"))
    sizes = materialize(members.groupBy("bucket").count().filter(col("count") > 1))
    centrality = F.sum(ceil(16 * log2("count"))).over(Window.partitionBy("node"))
    return materialize(
        members.join(sizes, "bucket").select(
            "node", "bucket", centrality.alias("centrality")
        )
    )


def _load_member_words(
    rows: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    def pack_words(batch: pa.Array) -> dict:
        words = _words(batch)
        return {
            "words": [words.row(row).tobytes() for row in range(len(batch))],
            "length": words.lengths,
        }

    member_keys = materialize(
        texts.join(members, "node", "left_semi").select("first.key", "node")
    )
    # The key set grows with the corpus, so prefilter with a bounded-size Bloom filter instead of broadcasting it.
    rows = (
        rows.select("*", "key.id")
        .filter(may_be_among(member_keys.select("key.id"), member_keys.count()))
        .drop("id")
    )
    matched = rows.join(member_keys.hint("merge"), "key").dropDuplicates(["key"])
    return materialize(
        with_text_measures(
            matched, "text", pack_words, "words binary, length bigint"
        ).drop("key", "text")
    )


def _link_to_centres(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return verified links from `b` to `a`, the text that is most often the centre of `b`'s buckets."""

    def verify_pairs(left, right):
        return pa.array(
            [
                *map(
                    minhash.are_near_copies,
                    map(_unpack_word_hashes, left),
                    map(_unpack_word_hashes, right),
                )
            ],
            pa.bool_(),
        )

    centres = materialize(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "node")).alias("centre")
        )
    )
    candidates = members.join(centres, "bucket").filter(
        col("node") != col("centre.node")
    )
    candidates = candidates.repartition("node").groupBy("node", "centre").count()
    pairs = candidates.groupBy("node").agg(
        F.max(struct("count", "centre"))["centre"]["node"].alias("a")
    )
    pairs = pairs.join(words, "node").join(
        words.selectExpr("node AS a", "words AS centre_words"), "a"
    )
    verified = pairs.filter(
        arrow_udf(verify_pairs, "boolean").asNondeterministic()("words", "centre_words")
    )
    return materialize(verified.selectExpr("a", "node AS b"))


def _assign_clusters(links: DataFrame) -> DataFrame:
    """Return each linked `node`, its `centre` and its cluster id (`family`), found by following up to two links."""
    two_hop_links = links.join(links.selectExpr("b AS a", "a AS above"), "a", "left")
    return materialize(
        two_hop_links.selectExpr(
            "b AS node", "a AS centre", "coalesce(above, a) AS family"
        )
    )


def _with_cluster(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster id (`family`), defaulting to the node's own id if it has no link to a centre."""
    joined = nodes.join(clusters.drop("centre"), "node", "left")
    return joined.withColumn("family", coalesce("family", "node"))


def _link_chained_clusters(clusters: DataFrame) -> DataFrame:
    """Link a text's cluster to its centre's cluster. The two differ in chains of more than two links."""
    parents = clusters.selectExpr("node AS centre", "family AS a")
    return (
        clusters.join(parents, "centre")
        .filter(col("a") != col("family"))
        .selectExpr("a", "family AS b")
    )


def _find_cross_cluster_links(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash, tile_words: int
) -> DataFrame:
    """Return the links that merge clusters whose texts share a bucket and are near duplicates."""
    members = materialize(
        members.join(words, "node").select("node", "bucket", "family", "length")
    )
    candidates = materialize(
        words.join(_filter_cross_cluster_keys(members, "bucket"), "node", "left_semi")
    )
    linkable = _find_linkable_nodes(candidates, minhash)
    tiles = _assign_tiles(members.join(linkable, "node", "left_semi"), tile_words)

    def find_links(tile):
        return _link_tile(tile, minhash)

    tiles_with_words = tiles.join(candidates.select("node", "words"), "node")
    return tiles_with_words.groupBy("bucket", "tile").applyInArrow(
        find_links, "a bigint, b bigint"
    )


def _filter_cross_cluster_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one cluster."""
    keys = df.groupBy(key_col).agg((F.min("family") < F.max("family")).alias("shared"))
    return df.join(materialize(keys.filter("shared")), key_col, "left_semi")


def _find_linkable_nodes(words: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the nodes that are anchored by the combined shingles of all other clusters."""

    def explode_shingles(batches):
        for batch in batches:
            for chunk in iter_row_slices(batch, "words"):
                shingles = [
                    label_occurrences(minhash.shingles(_unpack_word_hashes(packed)))
                    for packed in chunk["words"]
                ]
                counts = np.array([*map(len, shingles)])
                exploded = chunk.select(["node", "family"]).take(
                    np.repeat(np.arange(len(chunk)), counts)
                )
                exploded = exploded.append_column(
                    "place", pa.array(ranges(np.zeros_like(counts), counts))
                )
                yield exploded.append_column(
                    "shingle", pa.array(np.concatenate(shingles).view(np.int64))
                )

    def update_coverage(acc: Column, position: Column) -> Column:
        """Add one anchor to the accumulator of [covered word count, end of the covered range]."""
        end = least(position + minhash.shingle_words + minhash.reach, col("length"))
        return array(acc[0] + end - greatest(position - minhash.reach, acc[1]), end)

    shingles = words.mapInArrow(
        explode_shingles, "node bigint, family bigint, place bigint, shingle bigint"
    )
    shared = _filter_cross_cluster_keys(shingles, "shingle").groupBy("node")
    anchors = shared.agg(sort_array(collect_list("place")).alias("places"))
    covered_words = aggregate("places", expr("array(0L, 0L)"), update_coverage)[0]
    anchors = anchors.join(words.select("node", "length"), "node")
    return materialize(
        anchors.filter(
            covered_words >= col("length") * minhash.similarity - 1e-6
        ).select("node")
    )


def _assign_tiles(members: DataFrame, tile_words: int) -> DataFrame:
    """Hash-partition each bucket into chunks and assign each member to its tiles (pairs of chunks).

    The largest cluster by weight gets the last chunks. These are not compared with each other, so a huge
    cluster sharing a bucket with a few other texts costs only linear work.
    """
    weight = col("length") + TEXT_OVERHEAD
    node_hash = xxhash64("node")
    aggs = [F.sum("weight").alias("weight"), bit_xor("nodes").alias("nodes")]
    clusters = (
        members.withColumns({"weight": weight, "nodes": node_hash})
        .groupBy("bucket", "family")
        .agg(*aggs)
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max(struct("weight", "family")).alias("main"), *aggs
    )
    # Deduplicate buckets with identical members to avoid repeating comparisons.
    buckets = first_per_key(
        buckets.filter(col("weight") > col("main.weight")),
        ["nodes", "main"],
        ["bucket"],
    )
    buckets = buckets.select(
        "bucket",
        col("main.family").alias("main"),
        ceil((col("weight") - col("main.weight")) / tile_words).alias("outer"),
        ceil(col("main.weight") / tile_words).alias("inner"),
    )
    other_chunks = col("outer")
    main_chunks = col("inner")
    in_main = col("family") == col("main")
    chunk = when(in_main, other_chunks + pmod(node_hash, main_chunks)).otherwise(
        pmod(node_hash, other_chunks)
    )
    partners = sequence(
        lit(0), when(in_main, other_chunks).otherwise(other_chunks + main_chunks) - 1
    )
    chunked = members.join(materialize(buckets), "bucket").withColumns(
        {"chunk": chunk, "partner": explode(partners)}
    )
    tile = struct(
        least("chunk", "partner").alias("left"),
        greatest("chunk", "partner").alias("right"),
    )
    sides = [
        (col("chunk") <= col("partner")).alias("left"),
        (col("chunk") >= col("partner")).alias("right"),
    ]
    return chunked.select("bucket", tile.alias("tile"), "node", "family", *sides)


def _link_tile(tile: pa.Table, minhash: OrderMinHash) -> pa.Table:
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    clusters = tile["family"].to_numpy().copy()
    links = []
    if len(left) and len(right) and clusters.min() < clusters.max():
        words = [*map(_unpack_word_hashes, tile["words"])]
        labelled = [label_occurrences(mix_hash64(text)) for text in words]
        lengths = np.array([*map(len, words)])
        max_lengths = np.maximum.outer(lengths[left], lengths[right])
        shared_counts = count_shared_words(
            *([labelled[row] for row in side] for side in (left, right))
        )
        for row, is_candidate in zip(
            left, max_lengths - shared_counts <= minhash.allowed_edits(max_lengths)
        ):
            for other in right[is_candidate & (clusters[right] != clusters[row])]:
                if clusters[other] != clusters[row] and minhash.are_near_copies(
                    words[row], words[other]
                ):
                    links.append((clusters[other], clusters[row]))
                    clusters[clusters == clusters[row]] = clusters[other]
    return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))
