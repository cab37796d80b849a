"""Inverted index for batched threshold queries using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from shelftide.llm.arrays import hashes_to_buckets, ranges, run_offsets

BLOCK_POSTINGS = 16
FILTER_BITS = 22


class BlockMaxIndex:
    """Index of (term hash, item id, integer impact) postings that tracks the maximum impact per block.

    Each posting is keyed by `term_id * item_count + item_id`. Keys are sorted, so advancing any
    cursor takes a single binary search.
    """

    def __init__(self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._item_count = int(items.max()) + 1
        order = np.lexsort((items, term_ids))
        self._keys = (term_ids * self._item_count + items)[order]
        self._impacts = impacts[order]
        list_offsets = run_offsets(term_ids[order])
        self._list_ends, self._list_bounds = list_offsets[1:], np.maximum.reduceat(
            self._impacts, list_offsets[:-1]
        )

        block_starts = np.flatnonzero(
            ranges(np.zeros_like(list_offsets[1:]), np.diff(list_offsets))
            % BLOCK_POSTINGS
            == 0
        )
        self._block_bounds = np.maximum.reduceat(self._impacts, block_starts)
        # A block ends at its last posting, except a term's final block, which extends to the last item.
        end_keys = self._keys.copy()
        end_keys[list_offsets[1:] - 1] = (
            np.arange(1, len(self._terms) + 1) * self._item_count - 1
        )
        self._block_ends = end_keys[np.append(block_starts[1:], len(end_keys)) - 1]
        self._may_hold = np.zeros(1 << FILTER_BITS, bool)
        self._may_hold[hashes_to_buckets(self._terms, FILTER_BITS)] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashes found in the index."""
        positions = np.flatnonzero(
            self._may_hold[hashes_to_buckets(hashes, FILTER_BITS)]
        )
        term_ids = np.searchsorted(self._terms, hashes[positions])
        found = self._terms.take(term_ids, mode="clip") == hashes[positions]
        return positions[found], term_ids[found]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> list[tuple[int, int, int]]:
        """Return (query, item, score) for every item whose score meets the threshold.

        The score is the sum of the impacts of the query's distinct terms. Each (query, term id) pair
        has its own cursor, and all queries advance together in vectorized steps.
        """
        queries, terms = np.divmod(
            np.unique(queries * len(self._terms) + terms), len(self._terms)
        )
        cursors = self._seek(terms, 0)
        hits = []
        no_pivot = self._item_count
        while len(cursors):
            items = self._keys[cursors] % self._item_count
            order = np.argsort(queries * self._item_count + items, kind="stable")
            queries, terms, items = queries[order], terms[order], items[order]
            pivots = self._pivots(queries, terms, items, threshold)
            queries, terms, items, pivots = (
                values[pivots < no_pivot] for values in (queries, terms, items, pivots)
            )

            offsets = run_offsets(queries)
            up_to_pivot = items <= pivots
            blocks = np.searchsorted(
                self._block_ends, terms * self._item_count + pivots
            )
            is_candidate = (
                _reduce_per_query(
                    np.add, self._block_bounds[blocks] * up_to_pivot, offsets
                )
                >= threshold
            )
            impacts = np.zeros(len(queries), np.int64)
            impacts[is_candidate & up_to_pivot] = self._impact(
                terms[is_candidate & up_to_pivot], pivots[is_candidate & up_to_pivot]
            )
            scores, starts = np.add.reduceat(impacts, offsets[:-1]), offsets[:-1]
            hits += zip(
                *(
                    values[scores >= threshold].tolist()
                    for values in (queries[starts], pivots[starts], scores)
                )
            )

            # If the block upper bounds sum to less than the threshold, no item can qualify before the
            # next block boundary or the next posting list's cursor, so skip ahead.
            boundaries = np.where(
                up_to_pivot, self._block_ends[blocks] % self._item_count + 1, items
            )
            targets = np.where(
                is_candidate,
                pivots + 1,
                _reduce_per_query(np.minimum, boundaries, offsets),
            )
            cursors = self._seek(terms, np.maximum(targets, items))
            is_active = cursors < self._list_ends[terms]
            queries, terms, cursors = (
                queries[is_active],
                terms[is_active],
                cursors[is_active],
            )
        return hits

    def _pivots(
        self, queries: np.ndarray, terms: np.ndarray, items: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Find each query's pivot: the first item, in cursor order, whose cumulative upper bound meets the threshold."""
        offsets = run_offsets(queries)
        bounds = self._list_bounds[terms]
        cumulative = np.cumsum(bounds)
        meets_threshold = (
            cumulative - _reduce_per_query(np.minimum, cumulative - bounds, offsets)
            >= threshold
        )
        return _reduce_per_query(
            np.minimum, np.where(meets_threshold, items, self._item_count), offsets
        )

    def _seek(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._keys, terms * self._item_count + items)

    def _impact(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        positions = np.minimum(self._seek(terms, items), len(self._keys) - 1)
        return self._impacts[positions] * (
            self._keys[positions] == terms * self._item_count + items
        )


def _reduce_per_query(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values per query and repeat the result for each of the query's cursors."""
    return np.repeat(operation.reduceat(values, offsets[:-1]), np.diff(offsets))
