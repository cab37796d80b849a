"""Top-k retrieval within one corpus segment, grouping documents by the query terms they match.

Each term has a document bitmap. Transposing the bitmaps of the query terms gives a presence mask per
document. The sum of the maximum impacts of a mask's terms is an upper bound on its documents' scores,
so masks are evaluated in descending bound order until a bound falls below the top-k threshold.
"""

from __future__ import annotations

import numpy as np

from shelftide.llm.arrays import RaggedArray, run_offsets

BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
# Masks are evaluated in batches that start at roughly this many documents and double at each step.
FIRST_STEP_DOCUMENTS = 32
# Limits the size of temporary arrays for queries with many terms.
MAX_UNPACKED_BITS = 1 << 22


class TopKDocuments:
    """Track the `top` highest-scoring documents that a task has seen for one query.

    `rows` has one column per document, in rank order: negated score, null-id flag and id.
    """

    def __init__(self, top: int):
        self._top = top
        self.rows = np.zeros((3, 0), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. Ties are broken by id."""
        return -self.rows[0, -1] if self.rows.shape[1] == self._top else 1

    def offer(self, scores: np.ndarray, doc_keys: np.ndarray) -> None:
        candidates = np.hstack(
            [self.rows, np.vstack([-scores, doc_keys])[:, scores >= self.threshold]]
        )
        self.rows = candidates[:, np.lexsort(candidates[::-1])[: self._top]]


class Segment:
    """An inverted index over a subset of documents. A posting key is term id * `width` + document index."""

    def __init__(
        self,
        posting_keys: np.ndarray,
        impacts: np.ndarray,
        doc_keys: np.ndarray,
        terms: int,
        width: int,
    ):
        self._cells = posting_keys
        self._impacts = impacts
        self._identities = doc_keys
        self._width = width
        run_starts = run_offsets(posting_keys // width)[:-1]
        self._highest = np.zeros(terms, np.int64)
        self._highest[posting_keys[run_starts] // width] = np.maximum.reduceat(
            impacts, run_starts
        )
        # The last bitmap stays empty and pads queries to whole bytes.
        self._bitmaps = np.zeros((terms + 1, width // 8), np.uint8)
        run_starts = run_offsets(posting_keys >> 3)[:-1]
        bits = (1 << (posting_keys & 7)).astype(np.uint8)
        self._bitmaps.ravel()[posting_keys[run_starts] >> 3] = np.bitwise_or.reduceat(
            bits, run_starts
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, top_k: TopKDocuments
    ) -> int:
        """Update `top_k` with this segment's candidates and return the number of documents scored."""
        max_scores = weights * self._highest[terms]
        if max_scores.sum() < top_k.threshold:
            return 0
        terms, weights, max_scores = (
            values[max_scores > 0] for values in (terms, weights, max_scores)
        )
        masks = self._masks(terms)
        groups, bounds = _groups_by_bound(masks, max_scores, top_k.threshold)
        start, batch_size = 0, FIRST_STEP_DOCUMENTS
        while start < (
            n_candidate_groups := np.searchsorted(
                -bounds, -top_k.threshold, side="right"
            )
        ):
            end = min(
                np.searchsorted(groups.offsets, groups.offsets[start] + batch_size),
                n_candidate_groups,
            )
            doc_indices = groups.values[groups.offsets[start] : groups.offsets[end]]
            for chunk in np.array_split(
                doc_indices, len(doc_indices) * len(terms) // MAX_UNPACKED_BITS + 1
            ):
                top_k.offer(
                    self._scores(chunk, masks[:, chunk], terms, weights),
                    self._identities[:, chunk],
                )
            start, batch_size = end, 2 * batch_size
        return int(groups.offsets[start])

    def _masks(self, terms: np.ndarray) -> np.ndarray:
        """Build presence masks, one column per document. Bit j of byte i is set if it contains term 8i + j."""
        terms_by_byte = np.pad(terms, (0, -len(terms) % 8), constant_values=-1).reshape(
            -1, 8
        )
        masks = np.zeros((len(terms_by_byte), self._width // 8), np.uint64)
        for bit in range(8):
            masks |= (
                np.unpackbits(
                    self._bitmaps[terms_by_byte[:, bit]], axis=1, bitorder="little"
                ).view(np.uint64)
                << bit
            )
        return masks.view(np.uint8)

    def _scores(
        self,
        doc_indices: np.ndarray,
        masks: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores, looking up only the postings whose mask bits are set."""
        rows, term_indices = np.nonzero(
            np.unpackbits(masks.T, axis=1, bitorder="little")
        )
        impacts = self._impacts[
            np.searchsorted(
                self._cells, terms[term_indices] * self._width + doc_indices[rows]
            )
        ]
        return RaggedArray(
            impacts * weights[term_indices],
            np.searchsorted(rows, np.arange(len(doc_indices) + 1)),
        ).sums()


def _groups_by_bound(
    masks: np.ndarray, max_scores: np.ndarray, threshold: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return the documents and upper bound of each distinct mask that can reach the threshold, highest bound first."""
    byte_bounds = (
        np.pad(max_scores, (0, -len(max_scores) % 8)).reshape(-1, 8) @ BYTE_TO_BITS.T
    )
    bounds = sum(table.take(row) for table, row in zip(byte_bounds, masks))
    doc_indices = np.flatnonzero(bounds >= threshold)
    mask_keys = (
        np.ascontiguousarray(masks[:, doc_indices].T).view(f"S{len(masks)}").ravel()
    )
    order = np.lexsort((mask_keys, -bounds[doc_indices]))
    groups = RaggedArray(doc_indices[order], run_offsets(mask_keys[order]))
    return groups, bounds[groups.values[groups.offsets[:-1]]]
