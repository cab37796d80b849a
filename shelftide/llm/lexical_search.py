"""Exact top-k document retrieval for a set of queries, using integer BM25 scores.

No document text or postings are shuffled. Queries are broadcast in blocks of bounded size, with two corpus
passes per block. The first aggregates corpus statistics. In the second, each task indexes its documents one
segment at a time, searches them using presence masks, and emits only its local top k for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    floor,
    monotonically_increasing_id,
    octet_length,
    row_number,
)

from shelftide.llm.arrays import (
    RaggedArray,
    iter_row_slices,
    split_on_whitespace,
    strings_from_utf8,
    utf8_bytes,
)
from shelftide.llm.frames import broadcast_by_value, valid_utf8_text
from shelftide.llm.presence_masks import TopKDocuments, Segment
from shelftide.operators.ordered import OrderedGroups, sum_before
from shelftide.operators.rows import union_all
from shelftide.sources.scratch import materialize

SEGMENT_BYTES = 8 << 20
SEGMENT_DOCUMENTS = 8_192
# Translation table that lowercases A to Z and maps non-alphanumeric ASCII characters to spaces.
TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in percent. All steps except the logarithm use integers and round down."""

    k1_tenths: int = 8
    b_percent: int = 75

    def term_weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def length_factors(
        self, lengths: np.ndarray, num_docs: int, terms: int
    ) -> np.ndarray:
        """Return length normalization factors, 100 at the mean length. The intermediate product may exceed 64 bits."""
        scaled_lengths = [
            self.b_percent * length * num_docs // max(terms, 1)
            for length in lengths.tolist()
        ]
        return np.array(scaled_lengths, np.int64) + 100 - self.b_percent

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_factors)
        )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the `top` documents per row of `queries` (`item_id`, `text`) as `item_id`, `rank`, `doc_id`, `score`.

    Terms are sequences of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Query terms
    are weighted by their frequency in the query. Only positive scores are returned, so a null or empty query gets
    no rows. Null and empty texts match nothing and are excluded from the statistics; long texts are not truncated.

    Document ids are integers. Ties are broken by ascending id, nulls last. Duplicate documents are each ranked,
    and query rows with a duplicate or null `item_id` each get results. If either table is empty, so is the result.
    No other input columns are used or returned. A block holds `block_bytes` of query text, plus at most one query.
    """
    if top < 1:
        raise ValueError("At least one document must be asked for.")
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), valid_utf8_text(text_col).alias("text")
    )
    items = queries.select("item_id", valid_utf8_text("text").alias("text"))
    # The surrogate keys are arbitrary but stable once materialized, and no result depends on their order.
    unique_queries = materialize(
        items.select("text")
        .distinct()
        .withColumn("query", monotonically_increasing_id())
    )
    query_blocks = OrderedGroups(unique_queries, [], ["query"]).annotate(
        block=sum_before(octet_length("text"))
    )
    query_blocks = materialize(
        query_blocks.withColumn("block", floor(col("block") / block_bytes))
    )
    (block_ids,) = query_blocks.agg(collect_set("block")).first()
    candidates = union_all(
        _search_block(
            texts,
            _QueryBlock(query_blocks.filter(col("block") == block_id).toArrow()),
            top,
            scorer,
        )
        for block_id in block_ids or [0]
    )
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return (
        items.join(unique_queries, "text")
        .join(materialize(ranked), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts into a flat array of terms and per-text offsets."""
    data, offsets = utf8_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(TERM_BYTES), np.uint8)
    return split_on_whitespace(strings_from_utf8(RaggedArray(normalized, offsets)))


class _QueryBlock:
    """A block of queries: ids (`numbers`), `vocabulary`, and per-query distinct `terms` and frequencies (`repeats`)."""

    def __init__(self, queries: pa.Table):
        self.numbers = queries["query"].to_numpy()
        terms, offsets = _terms(queries["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        self.vocabulary = encoded.dictionary
        term_ids = RaggedArray(np.asarray(encoded.indices), offsets)
        packed_keys, term_freqs = np.unique(
            term_ids.owners() << 32 | term_ids.values, return_counts=True
        )
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(offsets)))
        self.terms = RaggedArray(packed_keys & 0xFFFFFFFF, offsets)
        self.repeats = RaggedArray(term_freqs, offsets)

    def postings(
        self, texts: pa.Array, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted, packed (term, document) keys for vocabulary terms, their frequencies, and document lengths."""
        terms, offsets = _terms(texts)
        term_ids = RaggedArray(
            np.asarray(pc.index_in(terms, self.vocabulary).fill_null(-1), np.int64),
            offsets,
        )
        packed_keys = (term_ids.values * width + term_ids.owners())[
            term_ids.values >= 0
        ]
        return *np.unique(packed_keys, return_counts=True), term_ids.lengths


def _iter_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield segments bounded in rows and bytes, each with its row count rounded up to whole 64-bit bitmap words."""
    for batch in batches:
        for start in range(0, len(batch), SEGMENT_DOCUMENTS):
            for chunk in iter_row_slices(
                batch[start : start + SEGMENT_DOCUMENTS], "text", SEGMENT_BYTES
            ):
                yield chunk, math.ceil(len(chunk) / 64) * 64


def _compute_corpus_stats(
    texts: DataFrame, block: Broadcast, size: int
) -> tuple[np.ndarray, int, int]:
    """Return document frequencies for the `size` query terms, the non-empty document count and the total term count."""

    def aggregate_partition(batches):
        totals = np.zeros(size + 2, np.int64)
        for chunk, width in _iter_segments(batches):
            packed_keys, _, lengths = block.value.postings(chunk["text"], width)
            totals += np.append(
                np.bincount(packed_keys // width, minlength=size),
                [np.count_nonzero(lengths), lengths.sum()],
            )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["place", "count"]
        )

    stats = (
        texts.select("text")
        .mapInArrow(aggregate_partition, "place bigint, count bigint")
        .groupBy("place")
        .sum("count")
    )
    indices, counts = (column.to_numpy() for column in stats.toArrow().columns)
    totals = np.zeros(size + 2, np.int64)
    totals[indices] = counts
    return totals[:size], *totals[size:].tolist()


def _search_block(
    texts: DataFrame, queries: _QueryBlock, top: int, scorer: Bm25
) -> DataFrame:
    """Return each partition's top-k `doc_id` and `score` rows for each `query` in a block."""
    spark = texts.sparkSession
    vocab_size = len(queries.vocabulary)
    broadcast_queries = broadcast_by_value(spark, queries)
    doc_freqs, num_docs, total_terms = _compute_corpus_stats(
        texts, broadcast_queries, vocab_size
    )
    broadcast_idf = spark.sparkContext.broadcast(
        scorer.term_weights(doc_freqs, num_docs)
    )

    def search_partition(batches):
        block = broadcast_queries.value
        collectors = [TopKDocuments(top) for _ in block.numbers]
        for chunk, width in _iter_segments(batches):
            packed_keys, term_freqs, lengths = block.postings(chunk["text"], width)
            impacts = scorer.impacts(
                term_freqs,
                scorer.length_factors(lengths, num_docs, total_terms)[
                    packed_keys % width
                ],
            )
            doc_keys = np.array(
                [
                    np.asarray(chunk["id"].is_null()),
                    np.asarray(chunk["id"].fill_null(0)),
                ],
                np.int64,
            )
            segment = Segment(packed_keys, impacts, doc_keys, vocab_size, width)
            for row, collector in enumerate(collectors):
                query_terms = block.terms.row(row)
                segment.search(
                    query_terms,
                    broadcast_idf.value[query_terms] * block.repeats.row(row),
                    collector,
                )
        if collectors:
            neg_scores, null_flags, doc_ids = np.hstack(
                [collector.rows for collector in collectors]
            )
            query_ids = np.repeat(
                block.numbers, [collector.rows.shape[1] for collector in collectors]
            )
            yield pa.record_batch(
                [query_ids, pa.array(doc_ids, mask=null_flags > 0), -neg_scores],
                ["query", "doc_id", "score"],
            )

    candidates = materialize(
        texts.mapInArrow(search_partition, "query bigint, doc_id bigint, score bigint")
    )
    broadcast_queries.unpersist()
    broadcast_idf.unpersist()
    return candidates
