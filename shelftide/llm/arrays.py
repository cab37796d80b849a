"""Vectorized NumPy operations on batches of text: code points, word hashes and n-gram hashes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size to keep temporary arrays small.
SLICE_BYTES = 1 << 19
# Split points for chunking longer texts. None of these characters can be part of a word.
WORD_SEPARATOR = re.compile(r"[\s.,。，、]")
# Code point ranges of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, and three Han blocks.
UNSPACED_SCRIPT_BOUNDS = (
    0xE00,
    0xF00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0x20000,
    0x40000,
)

# The increment and the two multipliers of SplitMix64.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


class RaggedArray(NamedTuple):
    """An array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros((len(non_empty), *sums.shape[1:]), sums.dtype)
        result[non_empty] = sums
        return result

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    @staticmethod
    def from_arrow(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return RaggedArray(
            np.asarray(pc.list_flatten(lists)),
            lengths_to_offsets(np.asarray(pc.list_value_length(lists))),
        )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sums of `lengths`, with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_slices(
    batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive row slices with about `size` bytes each in `column`, which must not contain nulls."""
    bounds = run_offsets(
        lengths_to_offsets(np.asarray(pc.binary_length(batch[column])))[:-1] // size
    )
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply `iter_row_slices` to a string array, replacing nulls with empty strings."""
    return (
        batch["text"]
        for batch in iter_row_slices(
            pa.record_batch({"text": texts.fill_null("")}), "text"
        )
    )


def iter_text_chunks(texts: Sequence[str]) -> Iterator[tuple[slice, list[str]]]:
    """Yield a row slice and one chunk per row, splitting long texts at word separators.

    The first chunk of each subsequent list continues the last row of the previous list.
    """
    first_row, chunks, size = 0, [], 0
    for row, text in enumerate(texts):
        start = 0
        while separator := WORD_SEPARATOR.search(text, start + SLICE_BYTES):
            yield slice(first_row, row + 1), [*chunks, text[start : separator.start()]]
            first_row = row
            chunks = []
            size = 0
            start = separator.start()
        chunks.append(text[start:])
        if (size := size + len(chunks[-1]) + 1) > 2 * SLICE_BYTES:
            yield slice(first_row, row + 1), chunks
            first_row, chunks, size = row, [""], 0
    yield slice(first_row, len(texts)), chunks


def count_values(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their counts across one or more arrays, without holding them all in memory."""
    partial_counts = (np.unique(chunk, return_counts=True) for chunk in chunks)
    values, counts = next(partial_counts)
    for chunk_values, chunk_counts in partial_counts:
        values, inverse = np.unique(
            np.concatenate([values, chunk_values]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return values, counts


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        if len(texts)
        else lengths_to_offsets([])
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: RaggedArray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes. This is the inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(data.offsets.astype(np.int32)),
        pa.py_buffer(data.values),
    ]
    return pa.Array.from_buffers(pa.string(), len(data.offsets) - 1, buffers)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened tokens with their row offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        np.asarray(pc.list_value_length(words).fill_null(0))
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def normalize_code_points(texts: Sequence[str], categories: str = "LMN") -> RaggedArray:
    """Return the lowercased code points of each text, padded with a 0 at both ends.

    Characters outside the Unicode `categories` (by default letters, marks and numbers) also map to 0.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup).tolist():
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
    return RaggedArray(
        lookup[code_points].view(np.uint64),
        lengths_to_offsets([len(text) + 2 for text in texts]),
    )


def collapse_separators(code_points: RaggedArray) -> RaggedArray:
    """Collapse consecutive zeros to a single zero within each row of normalized code points."""
    keep_mask = code_points.values != 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[code_points.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return RaggedArray(
        code_points.values[positions], np.searchsorted(positions, code_points.offsets)
    )


def hashed_words(texts: Sequence[str]) -> RaggedArray:
    """Compute a case-insensitive 64-bit hash per word. Words are runs of letters, marks and numbers.

    In scripts written without spaces, each character counts as a word.
    """
    hashes = []
    lengths = np.zeros(len(texts), np.int64)
    for rows, chunks in iter_text_chunks(texts):
        words = _hash_words(chunks)
        hashes.append(words.values)
        lengths[rows] += words.lengths
    return RaggedArray(np.concatenate(hashes), lengths_to_offsets(lengths))


def _hash_words(texts: Sequence[str]) -> RaggedArray:
    code_points, offsets = normalize_code_points(texts)
    in_word = can_join = code_points != 0
    if code_points.max(initial=0) >= UNSPACED_SCRIPT_BOUNDS[0]:
        can_join = in_word & (
            np.searchsorted(
                UNSPACED_SCRIPT_BOUNDS, code_points.view(np.int64), side="right"
            )
            & 1
            == 0
        )
    starts = np.flatnonzero(in_word[1:] & ~(can_join[1:] & can_join[:-1])) + 1
    # Compute one polynomial hash over the whole batch, then shift each word's terms to start at degree 0.
    powers = np.cumprod(np.full(len(code_points), GOLDEN, np.uint64))
    word_sums = (
        np.add.reduceat(code_points * powers, starts)
        * powers[len(code_points) - starts]
    )
    return RaggedArray(
        mix_hash64(word_sums * np.uint64(pow(GOLDEN, -len(code_points), 2**64))),
        np.searchsorted(starts, offsets),
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of `width` values. The high bits of each hash are well mixed."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for shift in range(width):
        hashes *= np.uint64(FIRST_MULTIPLIER)
        hashes += values[shift : shift + num_windows]
    hashes *= np.uint64(GOLDEN)
    return hashes


def ngrams(rows: RaggedArray, width: int) -> RaggedArray:
    """Hash all n-grams of length `width` that do not cross a row boundary."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray(
        window_hashes(rows.values, width)[ranges(rows.offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


def hashes_to_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each hash to a bucket index using its highest `num_bits` bits."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)
