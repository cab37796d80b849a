"""Order MinHash text sketches, and banded alignment to verify candidate matches.

Sketches are built from word shingles. Similarity is 1 minus the word-level edit distance divided by
the longer length. The sketch follows Marçais et al. (2019), "Locality-sensitive hashing
for the edit distance"; the alignment uses the diagonal band of Hyyrö (2003) with Myers' bit-vector algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelftide.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix_hash64,
    window_hashes,
)

OVERLAP_COLUMNS = 4_096
# Sketches of a long text are computed in batches to keep the rank matrix below this size.
MAX_RANKS = 1 << 23


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and candidate generation, using `sketches` sketches of `minima` shingles each.

    Changing one word changes five shingles. With 10% of the words changed at random, a two-shingle sketch matches
    with probability 0.18, and all 48 miss for 1 in 10,000 pairs; at 15% for 1 in 60, and at 20% for 1 in 7.
    Adjacent edits affect far fewer shingles.

    Near duplicates must also be anchored: at least a `similarity` fraction of each text's words must be within
    `reach` words of a shared shingle. This can be checked against many texts at once, and rules out texts that
    only quote one passage.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 2
    sketches: int = 48
    reach: int = 5

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes from word hashes. A text shorter than the shingle size gives one shingle."""
        return window_hashes(
            words.astype(np.uint64), min(self.shingle_words, max(len(words), 1))
        )

    def sketch(self, words: RaggedArray) -> RaggedArray:
        """For each text with words, return one hash per sketch of its lowest-ranked labelled shingles in text order."""
        seeds = mix_hash64(np.arange(self.sketches))
        multipliers = seeds.astype(np.uint32)[:, None] | np.uint32(1)
        rows = np.flatnonzero(words.lengths)
        samples = np.zeros((self.minima, len(rows), self.sketches), np.uint64)
        for index, row in enumerate(rows):
            labelled = label_occurrences(self.shingles(words.row(row)))
            batch_size = max(MAX_RANKS // len(labelled), 1)
            for start in range(0, self.sketches, batch_size):
                ranks = (
                    labelled.astype(np.uint32) * multipliers[start : start + batch_size]
                )
                min_indices = []
                for _ in range(min(self.minima, len(labelled))):
                    min_indices.append(ranks.argmin(axis=1))
                    ranks[np.arange(len(ranks)), min_indices[-1]] = 2**32 - 1
                samples[: len(min_indices), index, start : start + batch_size] = (
                    labelled[np.sort(min_indices, axis=0)]
                )
        hashes = seeds
        for sample in samples:
            hashes = mix_hash64(hashes ^ sample)
        return RaggedArray(
            hashes.ravel().view(np.int64),
            lengths_to_offsets((words.lengths > 0) * self.sketches),
        )

    def allowed_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        return np.floor((1 - self.similarity) * max_length + 1e-9).astype(np.int64)

    def are_near_copies(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two word hash sequences are anchored and meet the similarity threshold."""
        labelled = [
            label_occurrences(self.shingles(words)) for words in (first, second)
        ]
        _, *anchors = np.intersect1d(*labelled, assume_unique=True, return_indices=True)
        return all(
            map(self._is_anchored, (len(first), len(second)), anchors)
        ) and self.similar(first, second)

    def _is_anchored(self, length: int, anchors: np.ndarray) -> bool:
        anchors = np.sort(anchors)
        ends = np.minimum(anchors + self.shingle_words + self.reach, length)
        starts = np.maximum(anchors - self.reach, np.append(0, ends)[:-1])
        return (ends - starts).sum() >= length * self.similarity - 1e-6

    def similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two sequences meet the similarity threshold."""
        longer, shorter = sorted((first, second), key=len, reverse=True)
        max_edits = int(self.allowed_edits(len(longer)))
        longer, shorter = _trim_common_affixes(longer, shorter)
        if (
            len(longer) - len(shorter) > max_edits
            or np.isin(longer, shorter, invert=True).sum() > max_edits
        ):
            return False
        return within_edit_distance(
            longer.tolist(), shorter.tolist(), min(max_edits, len(longer))
        )


def _trim_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, which align at no cost and do not affect the edit distance."""
    for _ in ("start", "end"):
        prefix_length = np.append(longer[: len(shorter)] == shorter, False).argmin()
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return longer, shorter


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, so that repeated shingles get distinct hashes."""
    order = np.argsort(shingles, kind="stable")
    runs = run_offsets(shingles[order])
    if len(runs) <= len(shingles):
        shingles = shingles.copy()
        shingles[order] += ranges(np.zeros_like(runs[1:]), np.diff(runs)).astype(
            np.uint64
        )
    return mix_hash64(shingles)


def count_shared_words(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the labelled words shared by each left/right pair of texts, an upper bound on how many can align."""
    sides = [
        RaggedArray(np.concatenate(side), lengths_to_offsets([*map(len, side)]))
        for side in (left, right)
    ]
    common = np.intersect1d(sides[0].values, sides[1].values)
    entries = []
    for side in sides:
        shared = np.flatnonzero(np.isin(side.values, common))
        shared = shared[np.argsort(side.values[shared])]
        entries.append(
            (side.owners()[shared], np.searchsorted(common, side.values[shared]))
        )
    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(common), OVERLAP_COLUMNS):
        indicators = [
            np.zeros((size, min(OVERLAP_COLUMNS, len(common) - start)), np.float32)
            for size in counts.shape
        ]
        for matrix, (rows, columns) in zip(indicators, entries):
            block = slice(*np.searchsorted(columns, [start, start + OVERLAP_COLUMNS]))
            matrix[rows[block], columns[block] - start] = 1
        counts += indicators[0] @ indicators[1].T
    return counts


def within_edit_distance(
    longer: Sequence[int], shorter: Sequence[int], max_edits: int
) -> bool:
    """Return whether the edit distance is at most `max_edits`, which must be at least the length difference.

    Only the diagonals reachable within that limit are computed. Each column of the band is stored as
    two bit vectors, which mark the positive and negative vertical deltas between adjacent rows.
    """
    distance = len(longer) - len(shorter)
    margin = (max_edits - distance) // 2
    lookahead = distance + margin
    band_mask = (1 << lookahead + margin + 1) - 1
    final_diagonal = 1 << lookahead
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    # Maps each symbol to a start row and a bitmask of its occurrences from that row on.
    occurrences: dict[int, tuple[int, int]] = {}

    def get_match_mask(symbol: int, top: int) -> int:
        row, bits = occurrences.get(symbol, (top, 0))
        return bits << row - top if row >= top else bits >> top - row

    for column in range(-lookahead, len(shorter)):
        top, bottom = column - margin, column + lookahead
        if bottom < len(longer):
            prev_mask = get_match_mask(longer[bottom], top)
            occurrences[longer[bottom]] = (
                (top, prev_mask | 1 << bottom - top) if prev_mask else (bottom, 1)
            )
        if column < 0:
            continue
        matches = get_match_mask(shorter[column], top)
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        vert_pos = diag_zero & vert_pos | band_mask ^ (diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
