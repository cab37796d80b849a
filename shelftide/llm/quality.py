"""Per-document quality checks and removal of boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelftide.functions.documents import bind_once
from shelftide.llm.arrays import (
    RaggedArray,
    hashed_words,
    ngrams,
    lengths_to_offsets,
    ranges,
    mix_hash64,
)
from shelftide.llm.frames import join_results, text_or_empty, with_text_measures
from shelftide.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for document quality and per-host boilerplate detection.

    A line is removed if it appears in more than `max_line_documents` of a host's documents, or in at
    least `min_line_documents` that make up more than `max_line_percent` of the host's documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 1_000
    min_line_documents: int = 5
    max_line_percent: float = 1.0
    min_left_percent: int = 30


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate document quality. Adds these columns:

    - `n_words`, `word_chars`: the number of words (split on ASCII whitespace) and their total code points;
    - `n_symbols`: the number of occurrences of `SYMBOLS` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line of the text;
    - `n_repeat_words`: the number of words covered by 8-grams that occur more than once in the text;
    - `base_failed`: whether there are too few words or too many repeated ones;
    - `removed_lines` (zero-based indices), `n_words_left` and `clean_text`;
    - `kept`: not `base_failed`, and the remaining words meet both `min_words` and `min_left_percent`.

    Lines are compared across documents ignoring case, punctuation and spacing, with all numbers treated
    as equal. Lines without letters or digits are never removed. Rows with the same id, host and text
    count as one document; ids and hosts use null-safe equality. A null or empty text has no words
    and is not kept. The aggregations shuffle only hashes; text is shuffled only if `clean_text` is used.

    Long texts are not truncated, duplicate rows each get a result, and empty input gives empty output.
    Input columns with the same names as the added ones are overwritten; all others pass through unchanged.
    """
    text = text_or_empty(text_col)
    join_key = struct(
        col(id_col).alias("id"),
        col(host_col).alias("host"),
        xxhash64(text).alias("text"),
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in MEASURES),
            "line array<bigint>",
            "words array<int>",
        ]
    )
    measures = with_text_measures(
        docs.select(join_key.alias("key"), text.alias("text")),
        "text",
        _compute_quality_measures,
        schema,
    )
    measures = materialize(measures.drop("text").distinct())
    boilerplate = _find_boilerplate_lines(measures, limits)
    results = measures.select("key", *MEASURES).join(boilerplate, "key", "left")

    n_words = col("n_words")
    n_words_left = n_words - coalesce("removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < limits.min_words) | (
        100 * n_words_left < limits.min_left_percent * n_words
    )
    results = results.select(
        "key",
        *MEASURES,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_words_left.alias("n_words_left"),
    )
    annotated_docs = join_results(docs, join_key, materialize(results))
    return annotated_docs.withColumn(
        "clean_text", _remove_lines(text, col("removed_lines"))
    )


def _find_boilerplate_lines(measures: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the indices and total word count of the boilerplate lines in each document that has any."""
    host = xxhash64("key.host").alias("host")
    # Deduplicate lines per document so that a plain count, with map-side aggregation, gives document frequency.
    line_counts = measures.select(
        host, explode(array_distinct(array_compact("line"))).alias("line")
    )
    doc_freq = col("count")
    min_doc_freq = min(limits.min_line_documents, limits.max_line_documents)
    line_counts = materialize(
        line_counts.groupBy("host", "line").count().filter(doc_freq >= min_doc_freq)
    )
    host_counts = materialize(measures.groupBy(host).agg(count("*").alias("documents")))
    exceeds_percent = (doc_freq >= limits.min_line_documents) & (
        100 * doc_freq > limits.max_line_percent * col("documents")
    )
    frequent_lines = line_counts.join(host_counts, "host").filter(
        exceeds_percent | (doc_freq > limits.max_line_documents)
    )

    lines = measures.select("key", host, posexplode(arrays_zip("line", "words")))
    lines = lines.select("key", "host", "pos", "col.*")
    boilerplate = lines.join(
        materialize(frequent_lines.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    return boilerplate.groupBy("key").agg(
        sort_array(collect_list("pos")).alias("removed_lines"),
        F.sum("words").alias("removed_words"),
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(size(line_indices) == 0, text).otherwise(
        bind_once(split(text, "\n"), join_remaining_lines)
    )


def _compute_quality_measures(texts: pa.Array) -> dict:
    strings = texts.to_pylist()
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    line_offsets = np.asarray(doc_lines.offsets)

    tokens = pc.ascii_split_whitespace(lines)
    token_lengths = np.asarray(pc.utf8_length(tokens.flatten())).astype(np.int64)
    is_word = token_lengths > 0
    line_word_offsets = lengths_to_offsets(is_word)[np.asarray(tokens.offsets)]
    line_word_counts = RaggedArray(
        np.diff(line_word_offsets).astype(np.int32), line_offsets
    )
    words = RaggedArray(
        _dictionary_encode(tokens.flatten())[is_word], line_word_offsets[line_offsets]
    )

    has_words = line_word_counts.values > 0
    doc_indices = line_word_counts.owners()[has_words]
    _, first_seen = np.unique(
        doc_indices * len(lines) + _dictionary_encode(lines)[has_words],
        return_index=True,
    )
    return {
        "n_words": words.lengths,
        "word_chars": RaggedArray(token_lengths[is_word], words.offsets).sums(),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in strings],
        "n_dup_lines": np.bincount(
            np.delete(doc_indices, first_seen), minlength=len(strings)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "line": pa.ListArray.from_arrays(line_offsets, _hash_lines(lines)),
        "words": line_word_counts.to_arrow(),
    }


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    """Encode strings as integer ids, one id per distinct string."""
    return np.asarray(strings.dictionary_encode().indices).astype(np.int64)


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    # Salt each word with its row index so that n-grams from different rows do not match.
    ngram_hashes = ngrams(
        RaggedArray(mix_hash64(words.owners() << 32 | words.values), words.offsets),
        REPEAT_WINDOW,
    )
    _, ngram_ids, counts = np.unique(
        ngram_hashes.values, return_inverse=True, return_counts=True
    )
    repeat_starts = ranges(words.offsets[:-1], ngram_hashes.lengths)[
        counts[ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.values), np.int64)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = 1
    return RaggedArray(is_repeated, words.offsets).sums()


def _hash_lines(lines: pa.Array) -> pa.Array:
    """Hash each normalized line, returning null for lines without letters or digits."""
    words = hashed_words(pc.replace_substring_regex(lines, "[0-9]+", "0").to_pylist())
    positions = ranges(np.zeros(len(lines), np.int64), words.lengths).astype(np.uint64)
    hashes = RaggedArray(mix_hash64(words.values + positions), words.offsets).sums()
    return pa.array(hashes.view(np.int64), mask=words.lengths == 0)
