"""Benchmark decontamination: BM25 retrieval for every training passage, then n-gram overlap verification.

Spark builds the inverted index. Its terms are word bigrams, which are selective enough for WAND to
prune nearly every passage early. Questions and answers are indexed separately, so that neither dilutes
the other's score. The index is broadcast in shards of bounded size, with one pass over the corpus
per shard, so the search never shuffles text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shelftide.llm.arrays import (
    RaggedArray,
    hashed_words,
    ngrams,
    lengths_to_offsets,
    window_hashes,
)
from shelftide.llm.frames import (
    join_results,
    broadcast_by_value,
    document_key,
    text_or_empty,
    with_text_measures,
)
from shelftide.llm.wand import BlockMaxIndex
from shelftide.operators.ordered import OrderedGroups, sum_before
from shelftide.operators.rows import union_all
from shelftide.sources.scratch import materialize

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
TERM_WORDS = 2
OVERLAP_WORDS = 4
# Items are bucketed by length, each bucket with its own passage stride. Strides grow geometrically.
MIN_STRIDE, STRIDE_GROWTH = 64, 4
# Scores are fixed-point integers; this is the score of an entry against its own text.
FULL_SCORE = 1 << 30

HITS_SCHEMA = "array<struct<item bigint, first_word bigint, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a leak of a benchmark item.

    A passage is retrieved if it reaches `min_score` of the question's or answer's BM25 self-score. It must
    then cover `min_overlap` of the question, or that much of the answer and half as much of the question.
    Sequences shorter than `telling_words` words often match by chance, so a shorter question or answer is
    extended with words from the other, and a shorter item must match in full.
    """

    min_score: float = 0.4
    min_overlap: float = 0.6
    telling_words: int = 6


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array, sorted by `item_id`, to each document.

    `items` has the columns `item_id`, `question` and `answer`. If the answer is null or has no words,
    the last quarter of the question is used instead. Each leak holds the `first_word` offset of the best
    passage, its `bm25` score normalized by the question's or answer's self-score, and the fractions of the
    question and answer covered by the passage's 4-grams. Case, punctuation and spacing are ignored, and
    scripts without spaces are tokenized per character. Passages overlap by at least an item's length, so
    matches are not lost at passage boundaries. Each index shard holds `shard_words` words.

    Items are deduplicated, and only the best leak per document and item id is kept. Items without words are
    ignored. Null and empty texts are never flagged, and nothing is flagged if there are no items.
    Long texts are not truncated, duplicate rows each get a result, and empty input gives empty output.
    Existing columns with the output names are overwritten; all others pass through unchanged.
    """
    items = _prepare_items(items, rule, shard_words)
    entries = _entries(items, rule)
    num_entries, mean_length, shards = entries.agg(
        count("*"), avg(size("terms")), collect_set("shard")
    ).first()
    postings = _build_postings(entries, num_entries, mean_length)
    join_key = document_key(id_col, text_col)
    texts = docs.select(join_key.alias("key"), text_or_empty(text_col).alias("text"))
    hits = union_all(
        _search_shard(
            texts, *(df.filter(col("shard") == shard) for df in (items, postings)), rule
        )
        for shard in shards or [0]
    )
    leak_struct = struct(
        "item_id", "first_word", "bm25", "question_overlap", "answer_overlap"
    )
    rank_key = struct("question_overlap", "answer_overlap", "bm25", -col("first_word"))
    hits_with_ids = hits.join(items.select("item", "item_id"), "item")
    best_hits = hits_with_ids.groupBy("key", "item_id").agg(
        max_by(leak_struct, rank_key).alias("leak")
    )
    leaks = materialize(
        best_hits.groupBy("key").agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    output_cols = {
        "contaminated": col("leaks").isNotNull(),
        "leaks": coalesce("leaks", array()),
    }
    return join_results(docs, join_key, leaks).withColumns(output_cols)


def _prepare_items(items: DataFrame, rule: LeakRule, shard_words: int) -> DataFrame:
    """Return distinct non-empty items with a surrogate key, shard, hashed words and terms, and question length."""

    def tokenize(texts: pa.Array) -> dict:
        words = hashed_words(texts.to_pylist())
        tokens = {
            "words": words,
            "terms": ngrams(words, TERM_WORDS),
            "singles": ngrams(words, 1),
        }
        return {
            name: RaggedArray(values.view(np.int64), offsets).to_arrow()
            for name, (values, offsets) in tokens.items()
        }

    schema = "words array<bigint>, terms array<bigint>, singles array<bigint>"
    items = items.select(
        "item_id", "question", concat_ws(" ", "question", "answer").alias("text")
    ).distinct()
    questions = with_text_measures(items, "question", tokenize, schema)
    items = materialize(
        questions.select("item_id", "text", size("words").alias("asked"))
    )
    items = with_text_measures(items, "text", tokenize, schema).drop("text")
    length = size("words")
    question_length = when(col("asked") < length, col("asked")).otherwise(
        ceil(length * 0.75)
    )
    question_length = least(
        greatest(question_length, lit(max(rule.telling_words, TERM_WORDS))), length
    ).cast("int")
    terms = when(length < TERM_WORDS, col("singles")).otherwise(col("terms"))
    items = items.filter(length > 0).withColumn("terms", terms).drop("singles")
    # The surrogate keys are arbitrary but stable once materialized, and no result depends on their order.
    items = materialize(
        items.withColumns(
            {"asked": question_length, "item": monotonically_increasing_id()}
        )
    )
    items = OrderedGroups(items, [], ["item"]).annotate(shard=sum_before(length))
    return materialize(items.withColumn("shard", floor(col("shard") / shard_words)))


def _entries(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Split each item's `terms` into index entries: `2 * item` for the question, `2 * item + 1` for any answer."""
    length = size("words")
    question_length = col("asked")
    answer_start = (
        least(question_length, length - max(rule.telling_words, TERM_WORDS)) + 1
    )
    question_terms = F.slice(
        "terms", 1, greatest(question_length - TERM_WORDS + 1, lit(1))
    )
    parts = array(
        question_terms,
        when(question_length < length, F.slice("terms", answer_start, length)),
    )
    entries = items.select(
        "item", "shard", posexplode(parts).alias("part", "terms")
    ).dropna()
    return entries.selectExpr("2 * item + part AS entry", "shard", "terms")


def _build_postings(
    entries: DataFrame, num_entries: int, mean_length: float | None
) -> DataFrame:
    """Build postings whose impact is the term's BM25 weight, normalized by the entry's total weight."""
    terms = entries.select(
        "entry", "shard", size("terms").alias("length"), explode("terms").alias("term")
    )
    terms = terms.groupBy("entry", "shard", "length", "term").agg(
        count("*").alias("times")
    )
    doc_freqs = materialize(terms.groupBy("term").agg(count("*").alias("entries")))
    idf = log1p((num_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    saturation = col("times") + K1 * (1 - B + B * col("length") / lit(mean_length))
    weighted = terms.join(doc_freqs, "term").withColumn(
        "weight", idf * col("times") * (K1 + 1) / saturation
    )
    impact = ceil(
        FULL_SCORE * col("weight") / expr("sum(weight) OVER (PARTITION BY entry)")
    )
    return materialize(
        weighted.select("shard", "term", "entry", impact.alias("impact"))
    )


def _search_shard(
    texts: DataFrame, items: DataFrame, postings: DataFrame, rule: LeakRule
) -> DataFrame:
    items = items.select("item", "words", "asked").toArrow().sort_by("item")
    if not items.num_rows:
        null_hits = lit(None).cast(HITS_SCHEMA)
        return texts.limit(0).select("key", inline(null_hits))
    broadcast_index = broadcast_by_value(
        texts.sparkSession, _ShardIndex(items, postings.toArrow(), rule)
    )

    def search_batch(batch: pa.Array) -> dict:
        hits = [[] for _ in range(len(batch))]
        for row, hit in broadcast_index.value.leaks(hashed_words(batch.to_pylist())):
            hits[row].append(hit)
        return {"hits": hits}

    shard_hits = materialize(
        with_text_measures(texts, "text", search_batch, f"hits {HITS_SCHEMA}").select(
            "key", inline("hits")
        )
    )
    broadcast_index.unpersist()
    return shard_hits


class _ShardIndex:
    """A searchable shard of items, with one inverted index per combination of n-gram width and passage stride."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        self._numbers = items["item"].to_numpy()
        self._asked = items["asked"].to_numpy()
        self._words = RaggedArray.from_arrow(items["words"])
        self._rule = rule
        terms, entries, impacts = (
            postings[name].to_numpy() for name in ("term", "entry", "impact")
        )
        item_rows = np.searchsorted(self._numbers, entries // 2)
        lengths, strides = self._words.lengths[
            item_rows
        ], MIN_STRIDE * STRIDE_GROWTH ** np.arange(16)
        widths, strides = (
            np.minimum(lengths, TERM_WORDS),
            strides[np.searchsorted(strides, lengths)],
        )
        self._indexes = {
            (width, stride): BlockMaxIndex(
                terms[mask].view(np.uint64),
                (2 * item_rows + entries % 2)[mask],
                impacts[mask],
            )
            for width, stride in set(zip(widths.tolist(), strides.tolist()))
            for mask in [(widths == width) & (strides == stride)]
        }

    def leaks(self, words: RaggedArray) -> Iterator[tuple[int, tuple]]:
        """Yield the row index and match details of each hit that passes the overlap check."""
        min_overlap = self._rule.min_overlap
        for width, stride in self._indexes:
            for (row, start, item), score in self._retrieve(
                words, width, stride
            ).items():
                passage, item_words = words.row(row)[
                    start : start + 2 * stride
                ], self._words.row(item).view(np.uint64)
                ngram_size = (
                    len(item_words)
                    if len(item_words) < self._rule.telling_words
                    else OVERLAP_WORDS
                )
                question_overlap, answer_overlap = (
                    _overlap_ratio(part, passage, ngram_size)
                    for part in np.split(item_words, [self._asked[item]])
                )
                if question_overlap >= (
                    min_overlap / 2 if answer_overlap >= min_overlap else min_overlap
                ):
                    yield row, (
                        self._numbers[item],
                        start,
                        round(min(score / FULL_SCORE, 1), 6),
                        question_overlap,
                        answer_overlap,
                    )

    def _retrieve(
        self, words: RaggedArray, width: int, stride: int
    ) -> dict[tuple[int, int, int], int]:
        """Return the best entry score per (row, word offset, item). Passages span two strides and slide by one."""
        terms = ngrams(words, width)
        index = self._indexes[width, stride]
        positions, term_ids = index.find_terms(terms.values)
        rows = np.searchsorted(terms.offsets, positions, side="right") - 1
        passage_offsets = lengths_to_offsets(
            np.maximum(-(-words.lengths // stride) - 1, 1)
        )
        stride_ids = passage_offsets[rows] + (positions - terms.offsets[rows]) // stride
        passages = np.concatenate(
            [
                np.minimum(stride_ids, passage_offsets[rows + 1] - 1),
                np.maximum(stride_ids - 1, passage_offsets[rows]),
            ]
        )
        threshold = max(round(self._rule.min_score * FULL_SCORE), 1)
        scores = {}
        for passage, entry, score in index.search(
            passages, np.tile(term_ids, 2), threshold
        ):
            row = np.searchsorted(passage_offsets, passage, side="right") - 1
            hit_key = row, (passage - passage_offsets[row]) * stride, entry // 2
            scores[hit_key] = max(score, scores.get(hit_key, 0))
        return scores


def _overlap_ratio(words: np.ndarray, passage: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of `words` covered by n-grams shared with the passage, or 1.0 if `words` is empty."""
    if not len(words):
        return 1.0
    width = min(ngram_size, len(words))
    matches = np.isin(window_hashes(words, width), window_hashes(passage, width))
    return float(np.mean(np.convolve(matches, np.ones(width)) > 0))
