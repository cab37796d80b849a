"""Token ids for batches of texts, from a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftide.llm.arrays import RaggedArray

MAX_REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 64
WORD_MARK, END_OF_WORD = "~", -1
FINAL_PUNCTUATION = r"([A-Za-z])([.,;:!?]+)$"


class TextEncoder:
    """Encodes whole texts, without added special tokens. Works for every tokenizer."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        rows = [
            np.array(self._ids_of(text or ""), np.int32) for text in texts.to_pylist()
        ]
        return RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.int32())))

    def _ids_of(self, text: str) -> list[int]:
        # One text per call keeps the library from starting threads of its own inside a task.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and remembers it, which is several times faster.

    It gives the same ids as `TextEncoder` for tokenizers that split at white space and drop it, and
    that split punctuation from the letter before it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        return _encode_by_distinct_words(
            texts.cast(pa.string()).fill_null(""), self._encode_punctuated
        )

    def _encode_punctuated(self, words: pa.Array) -> pa.ListArray:
        spaced = pc.replace_substring_regex(words, FINAL_PUNCTUATION, r"\1 \2")
        return _encode_by_distinct_words(spaced, self._look_up).to_arrow()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. Frequent words come early, so the first ones met are remembered."""
        places = np.full(len(words), -1)
        found = pc.index_in(self._words, words)
        places[np.asarray(found.drop_null())] = np.flatnonzero(found.is_valid())
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        new_words = words.take(new)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words.to_pylist())])
        if len(self._words) < MAX_REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(places)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        calls = [
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        ids = np.concatenate([self._ids_with_ends(call) for call in calls or [[]]])
        ends = np.flatnonzero(ids == END_OF_WORD)
        return RaggedArray(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        ).to_arrow()

    def _ids_with_ends(self, words: list[str]) -> np.ndarray:
        """Encode words in one call, with a mark after each. If a word also gives the mark's id, go one by one."""
        ids = np.array(self._ids_of(f" {WORD_MARK} ".join([*words, ""])), np.int32)
        if len(self._mark_ids) == 1 and np.count_nonzero(
            marks := ids == self._mark_ids[0]
        ) == len(words):
            ids[marks] = END_OF_WORD
            return ids
        return np.array(
            [token for word in words for token in (*self._ids_of(word), END_OF_WORD)],
            np.int32,
        )

    @cached_property
    def _mark_ids(self) -> list[int]:
        return self._ids_of(WORD_MARK)


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> RaggedArray:
    """Split texts at white space, encode their distinct words, and put the ids back together."""
    words = pc.ascii_split_whitespace(texts)
    numbered = words.flatten().dictionary_encode()
    ids = RaggedArray.from_arrow(encode(numbered.dictionary).take(numbered.indices))
    return RaggedArray(ids.values, ids.offsets[np.asarray(words.offsets)])
