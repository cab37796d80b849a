"""Adaptive context mixing and range coding for one block of symbols.

The block is split into lanes processed in lockstep, one vectorized NumPy step per position. Each lane has
its own range coder; all share one model, which starts empty and learns from the symbols already coded.
Only integer arithmetic is used, so encoded data is portable across machines.
"""

from __future__ import annotations

import numpy as np

MAX_LANES = 4_096
MIN_LANE_LENGTH = 256
MAX_ALPHABET = 1 << 20

WEIGHT_BITS = 8
PAIR_CONTEXT_BITS = 18
PAIR_MULTIPLIER = 40_503
MAX_VOTES = 7
REFRESH_STEPS = 32

WORD_BITS = np.uint64(32)
WORD = np.uint64(1 << 32)


class ContextMixer:
    """Model the probability of each lane's next symbol as a weighted sum of three predictions.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict a single symbol,
    chosen by a running majority vote over the symbols that followed the same one- or two-symbol context.
    The weights are each order's historical hit rates for the current vote state. In the cumulative
    distribution, each predicted symbol's weight is extra probability mass at the start of its interval.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._slot_bits = (alphabet_size - 1).bit_length() + 4
        self.total_bits = np.uint64(self._slot_bits + WEIGHT_BITS)
        self._counts = np.zeros(alphabet_size, np.int64)
        # Each context entry is packed as predicted symbol * (MAX_VOTES + 1) + vote count.
        self._tables = [
            np.zeros(alphabet_size, np.int32),
            np.zeros(1 << PAIR_CONTEXT_BITS, np.int32),
        ]
        self._contexts = [np.zeros(n_lanes, np.int64), np.zeros(n_lanes, np.int64)]
        self._outcomes = np.ones((2 * (MAX_VOTES + 1) ** 2, 4), np.int64)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the predictions for the current contexts. Call once before coding each position."""
        vote_bits = MAX_VOTES.bit_length()
        self._entries = [
            _take_unchecked(table, context)
            for table, context in zip(self._tables, self._contexts)
        ]
        order1_pred, order2_pred = self._guesses = [
            entry >> vote_bits for entry in self._entries
        ]
        self._votes = [entry & MAX_VOTES for entry in self._entries]
        self._state = (
            (self._votes[0] << vote_bits | self._votes[1]) << 1
            | (order1_pred == order2_pred)
        ).astype(np.int64)
        self._base, *self._lumps = (
            _take_unchecked(weights, self._state) for weights in self._weights
        )

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given points."""
        order1_pred, order2_pred = self._guesses
        order1_starts = self._base * _take_unchecked(
            self._starts, order1_pred
        ) + self._lumps[1] * (order2_pred < order1_pred)
        order2_starts = self._base * _take_unchecked(
            self._starts, order2_pred
        ) + self._lumps[0] * (order1_pred <= order2_pred)
        extra_mass = np.minimum(
            np.maximum(points, order1_starts) - order1_starts, self._lumps[0]
        )
        extra_mass += np.minimum(
            np.maximum(points, order2_starts) - order2_starts, self._lumps[1]
        )
        return _take_unchecked(
            self._symbol_at,
            (points - extra_mass).astype(np.uint32) // self._base.astype(np.uint32),
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's current interval, and update the model with the symbols."""
        indices = symbols.astype(np.int64)
        start = self._base * _take_unchecked(self._starts, indices)
        width = self._base * _take_unchecked(self._widths, indices)
        outcome = self._state
        for order, (prediction, votes, entry) in enumerate(
            zip(self._guesses, self._votes, self._entries)
        ):
            is_hit = prediction == symbols
            start += self._lumps[order] * (prediction < symbols)
            width += self._lumps[order] * is_hit
            outcome = outcome << 1 | is_hit
            # A hit adds a vote and a miss removes one. A miss with zero votes replaces the prediction.
            updated_entry = entry + (is_hit & (votes < MAX_VOTES)) - ~is_hit
            updated_entry += (symbols * (MAX_VOTES + 1) - updated_entry) * (
                ~is_hit & (votes == 0)
            )
            self._tables[order][self._contexts[order]] = updated_entry
        self._contexts = [
            indices,
            (self._contexts[0] * PAIR_MULTIPLIER + indices)
            & ((1 << PAIR_CONTEXT_BITS) - 1),
        ]
        self._recent.append((indices, outcome))
        self._steps += 1
        if self._steps % REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return start.view(np.uint64), width.view(np.uint64)

    def _refresh(self) -> None:
        """Recompute the order-0 intervals and mixing weights from the accumulated counts."""
        for counts, observations in zip(
            (self._counts, self._outcomes.reshape(-1)), zip(*self._recent)
        ):
            counts += np.bincount(np.concatenate(observations), minlength=len(counts))
        self._recent = []
        alphabet_size = len(self._counts)
        smoothed_counts = 8 * self._counts + 1
        self._widths = (
            1
            + smoothed_counts
            * ((1 << self._slot_bits) - alphabet_size)
            // smoothed_counts.sum()
        )
        self._widths[smoothed_counts.argmax()] += (
            1 << self._slot_bits
        ) - self._widths.sum()
        self._starts = np.cumsum(self._widths) - self._widths
        self._symbol_at = np.repeat(
            np.arange(alphabet_size, dtype=np.int32), self._widths
        )
        _, only_order2, only_order1, both_orders = self._outcomes.T
        hit_rates = (
            np.array([only_order1, only_order2 + both_orders])
            * ((1 << WEIGHT_BITS) - 1)
            // self._outcomes.sum(axis=1)
        )
        self._weights = [
            (1 << WEIGHT_BITS) - hit_rates.sum(axis=0),
            *(hit_rates << self._slot_bits),
        ]


def encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    """Compress symbols in the range 0 to `alphabet_size` - 1."""
    if not 0 < alphabet_size <= MAX_ALPHABET:
        raise ValueError(
            f"A block may hold 1 to {MAX_ALPHABET} different symbols, not {alphabet_size}."
        )
    n_lanes, n_steps = _layout(len(symbols))
    padded = np.pad(symbols.astype(np.int32), (0, n_lanes * n_steps - len(symbols)))
    model = ContextMixer(alphabet_size, n_lanes)
    low, range_size = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, 2**64 - 1, np.uint64
    )
    carry = np.zeros(n_lanes, bool)
    # Row r holds each lane's r-th word. The bit above the low 32 is a carry into the previous word.
    words, write_offsets = np.zeros((n_steps + 2, n_lanes), np.uint64), np.arange(
        n_lanes
    )

    def emit_words(lanes: np.ndarray) -> None:
        offsets = _take_unchecked(write_offsets, lanes)
        bits = _take_unchecked(low, lanes)
        words.reshape(-1)[offsets] = (
            bits >> WORD_BITS | _take_unchecked(carry, lanes) * WORD
        )
        write_offsets[lanes], low[lanes], carry[lanes] = (
            offsets + n_lanes,
            bits << WORD_BITS,
            False,
        )
        range_size[lanes] <<= WORD_BITS

    for step_symbols in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        start, width = model.advance(step_symbols)
        range_size >>= model.total_bits
        start *= range_size
        low += start
        carry |= low < start
        range_size *= width
        emit_words(np.flatnonzero(range_size < WORD))
    emit_words(np.arange(n_lanes))
    emit_words(np.arange(n_lanes))
    lengths = write_offsets // n_lanes
    words = words[: lengths.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> WORD_BITS
    is_written = np.arange(len(words))[:, None] < lengths
    return lengths.astype("<u4").tobytes() + words.astype("<u4")[is_written].tobytes()


def decode(data: bytes, n_symbols: int, alphabet_size: int) -> np.ndarray:
    """Decompress `n_symbols` symbols from data produced by `encode`."""
    n_lanes, n_steps = _layout(n_symbols)
    lengths, stream = np.split(np.frombuffer(data, "<u4"), [n_lanes])
    is_written = np.arange(lengths.max())[:, None] < lengths
    words = np.zeros(is_written.shape, np.uint32)
    read_offsets = np.arange(n_lanes) + 2 * n_lanes
    words[is_written] = stream
    model = ContextMixer(alphabet_size, n_lanes)
    code = words[0] * WORD | words[1]
    range_size = np.full(n_lanes, 2**64 - 1, np.uint64)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        range_size >>= model.total_bits
        step_symbols[:] = model.find((code // range_size).view(np.int64))
        start, width = model.advance(step_symbols)
        code -= start * range_size
        range_size *= width
        refill_lanes = np.flatnonzero(range_size < WORD)
        offsets = _take_unchecked(read_offsets, refill_lanes)
        read_offsets[refill_lanes], code[refill_lanes] = (
            offsets + n_lanes,
            _take_unchecked(code, refill_lanes) << WORD_BITS
            | _take_unchecked(words, offsets),
        )
        range_size[refill_lanes] <<= WORD_BITS
    return symbols.T.reshape(-1)[:n_symbols]


def _layout(n_symbols: int) -> tuple[int, int]:
    """Return the number of lanes and the number of symbols per lane."""
    n_lanes = min(max(n_symbols // MIN_LANE_LENGTH, 1), MAX_LANES)
    return n_lanes, -(-n_symbols // n_lanes)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]` for indices known to be in range. Wrap mode is twice as fast as bounds checking."""
    return values.take(indices, mode="wrap")
