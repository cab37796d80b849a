"""Exact token counts, including for documents too long to encode in a single call.

A long text is split into overlapping chunks, which are encoded in separate tasks. Tokens near the ends of
a chunk may be wrong, so adjacent chunks are merged at a pre-token that both produce within their overlap.

This is exact because a tokenizer splits text into pre-tokens (pieces) from left to right, with only a few
characters of lookahead and no lookbehind, and then encodes each one independently. The first chunk therefore
matches the full text's pre-tokens until shortly before its end. A chunk that shares one of them is aligned
and correct from that point on, so the argument extends to the next boundary by induction. If an overlap has
no common pre-token, for example inside a very long word, the text is re-chunked with a larger overlap.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, octet_length

from shelftide.llm.arrays import RaggedArray, run_offsets, strings_from_utf8, utf8_bytes
from shelftide.llm.frames import (
    join_results,
    broadcast_by_value,
    valid_utf8_text,
    fingerprint,
    text_or_empty,
    with_text_measures,
)
from shelftide.llm.tokenizing import MAX_REMEMBERED_WORDS, TextEncoder
from shelftide.operators.rows import union_all
from shelftide.sources.scratch import materialize

OVERLAP_GROWTH_FACTOR = 16
# Maximum lookahead of a pre-tokenizer regex past the end of a pre-token, e.g. for the contraction 'll.
LOOKAHEAD = 4
MAX_CACHED_WORD_LENGTH = 64
BOUNDARY_SCHEMA = "key binary, seam bigint, start bigint, end bigint, tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, using the tokenizer defined by `tokenizer_json`.

    No special tokens are added, and nothing is truncated or padded. Special-token strings within a text follow
    the tokenizer's default handling. Texts longer than `chunk_chars` bytes are split into chunks of that many
    characters plus the overlap, and are deduplicated before encoding. A pre-token cannot be split, so in the
    worst case a text is encoded as a single chunk.

    A null or empty text has zero bytes and zero tokens. Duplicate rows are preserved, and empty input gives
    empty output. Existing columns with the output names are replaced; others are preserved.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    counter = broadcast_by_value(docs.sparkSession, TokenCounter(tokenizer_json))
    num_bytes = octet_length(text_or_empty(text_col)).cast("bigint")
    key = fingerprint(text_or_empty(text_col))
    short_docs = docs.filter(num_bytes <= chunk_chars)
    long_docs = docs.filter(num_bytes > chunk_chars)

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": counter.value.count(texts)}

    texts = long_docs.select(key.alias("key"), valid_utf8_text(text_col).alias("text"))
    long_doc_counts = join_results(
        long_docs, key, _count_in_chunks(texts, counter, chunk_chars, overlap_chars)
    )
    return (
        with_text_measures(short_docs, text_col, count_batch, "n_tokens bigint")
        .union(long_doc_counts)
        .withColumn("n_bytes", num_bytes)
    )


def _count_in_chunks(
    texts: DataFrame, counter: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Compute `n_tokens` per `key`. Only texts with an unaligned boundary are retried, with a larger overlap."""
    pending, results = texts, []
    while True:
        chunks = _chunks(pending, max(stride, overlap), overlap)
        counts = materialize(
            _merge_chunks(_extract_boundary_pieces(chunks, counter, overlap))
        )
        results.append(counts.filter("aligned").drop("aligned"))
        unaligned = counts.filter("NOT aligned")
        if unaligned.isEmpty():
            return union_all(results)
        pending = texts.join(unaligned, "key", "left_semi")
        overlap = overlap * OVERLAP_GROWTH_FACTOR


def _chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split each distinct text into numbered chunks, distributed across tasks."""

    def split_texts(batches):
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                full_text = text.as_py()
                chunks = [
                    full_text[start : start + stride + overlap]
                    for start in range(0, max(len(full_text) - overlap, 1), stride)
                ]
                chunk_indices = np.arange(len(chunks))
                columns = [
                    pa.repeat(key, len(chunks)),
                    chunk_indices,
                    chunk_indices == len(chunks) - 1,
                    chunks,
                ]
                yield pa.record_batch(columns, ["key", "number", "is_last", "chunk"])

    chunks = texts.mapInArrow(
        split_texts, "key binary, number bigint, is_last boolean, chunk string"
    )
    return chunks.dropDuplicates(["key", "number"])


def _extract_boundary_pieces(
    chunks: DataFrame, counter: Broadcast, overlap: int
) -> DataFrame:
    """Return the pre-tokens in each chunk's overlaps.

    Boundary (`seam`) n precedes chunk n, and the last boundary is the end of the text. `tokens` is the number
    of tokens in the chunk before the pre-token: positive for the chunk left of a boundary, negative for the right.
    """

    def build_batch(
        key: pa.Scalar,
        boundary: int,
        start: np.ndarray,
        end: np.ndarray,
        tokens: np.ndarray,
    ) -> pa.RecordBatch:
        columns = [
            pa.repeat(key, len(start)),
            np.full(len(start), boundary),
            start,
            end,
            tokens,
        ]
        return pa.record_batch(columns, ["key", "seam", "start", "end", "tokens"])

    def encode_chunks(batches) -> Iterator[pa.RecordBatch]:
        margin = counter.value.margin
        for batch in batches:
            for key, *values in zip(*batch.columns):
                chunk_index, is_last, chunk = (value.as_py() for value in values)
                starts, ends, token_offsets = counter.value.pieces(chunk)
                sides = [(chunk_index, 0, -1)] * (chunk_index > 0) + [
                    (chunk_index + 1, len(chunk) - overlap, 1)
                ] * (not is_last)
                for boundary, overlap_start, sign in sides:
                    stable = np.flatnonzero(
                        (starts >= overlap_start + margin)
                        & (ends <= overlap_start + overlap - margin)
                    )
                    yield build_batch(
                        key,
                        boundary,
                        starts[stable] - overlap_start,
                        ends[stable] - overlap_start,
                        sign * token_offsets[stable],
                    )
                if is_last:
                    yield build_batch(
                        key,
                        chunk_index + 1,
                        *np.array([[0, 0], [0, 0], [token_offsets[-1], 0]]),
                    )

    return chunks.mapInArrow(encode_chunks, BOUNDARY_SCHEMA)


def _merge_chunks(pre_tokens: DataFrame) -> DataFrame:
    """Merge chunk counts at each boundary's first common pre-token. A text is `aligned` if every boundary has one."""
    by_span = pre_tokens.repartition("key", "seam").groupBy(
        "key", "seam", "start", "end"
    )
    common_spans = by_span.agg(
        F.count("*").alias("sides"), F.sum("tokens").alias("tokens")
    ).filter("sides = 2")
    boundaries = common_spans.groupBy("key", "seam").agg(
        min_by("tokens", "start").alias("tokens")
    )
    return boundaries.groupBy("key").agg(
        F.sum("tokens").alias("n_tokens"),
        (F.count("*") == F.max("seam")).alias("aligned"),
    )


class TokenCounter(TextEncoder):
    """Counts tokens in texts that fit in one chunk, and locates the pre-tokens of a chunk.

    Within `margin` characters of either end of a chunk, a pre-token may come from a truncated special token.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        added_tokens = config.get("added_tokens") or []
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.margin = LOOKAHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        self._spaces_start_pieces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        )
        self._remembered: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        With a byte-level tokenizer, a space after a word always starts a pre-token, so each word is encoded once.
        """
        if not self._spaces_start_pieces:
            return self.encode(texts).lengths
        data, offsets = utf8_bytes(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        # Neither printable ASCII nor a two-byte character at or above U+00C0 is whitespace.
        prev_byte = data[spaces - 1]
        lead_byte = data[spaces - 2]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            spaces[
                (prev_byte > 0x20) & (prev_byte < 0x7F)
                | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
            ]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_utf8(RaggedArray(data, word_offsets)).dictionary_encode()
        counts = np.fromiter(
            map(self._count_word, words.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return RaggedArray(
            counts[np.asarray(words.indices)], np.searchsorted(word_offsets, offsets)
        ).sums()

    def pieces(self, chunk: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pre-tokens' start and end character offsets, and their token offsets followed by the total."""
        encoding = self.tokenizer.encode(chunk, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        token_offsets = run_offsets(np.array(encoding.word_ids))
        return (
            spans[token_offsets[:-1], 0],
            spans[token_offsets[1:] - 1, 1],
            token_offsets,
        )

    def _count_word(self, word: str) -> int:
        count = self._remembered.get(word)
        if count is None:
            count = len(self._ids_of(word))
            if (
                len(word) <= MAX_CACHED_WORD_LENGTH
                and len(self._remembered) < MAX_REMEMBERED_WORDS
            ):
                self._remembered[word] = count
        return count
