"""A BM25 inverted index with batched block-max WAND search.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). This variant
uses a fixed threshold per item and returns every item whose score meets its threshold.
"""

from __future__ import annotations

import numpy as np

from cohortline.llm.kernels.arrays import RaggedArray, ragged_ranges, is_run_start

K1, B = 1.2, 0.75
# Floating-point sums may round down, so compare them against slightly less than the threshold.
_BOUND_REACHED = 1 - 1e-6
_SCORE_REACHED = 1 - 1e-9


class InvertedIndex:
    """Posting lists built from items, each given as a list of term hashes.

    An item's threshold is the BM25 score of its ``required_terms`` lowest-weighted terms, so any
    query sharing that many terms retrieves it, and fewer suffice if they are rare. Weights are
    normalised by the item's threshold so that all scores can be compared against 1.
    """

    def __init__(
        self, items: RaggedArray, required_terms: np.ndarray, block_size: int = 8
    ):
        distinct_terms, frequencies = items.tally()
        self.size = len(required_terms)
        self.terms, terms, doc_freqs = np.unique(
            distinct_terms.values, return_inverse=True, return_counts=True
        )
        item_indices = distinct_terms.owners
        idf = np.log(1 + (self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norms = K1 * (
            1 - B + B * items.sizes * self.size / max(len(items.values), 1)
        )
        weights = (
            idf[terms]
            * frequencies
            * (K1 + 1)
            / (frequencies + length_norms[item_indices])
        )

        threshold_ranges = ragged_ranges(
            distinct_terms.bounds[:-1], np.minimum(required_terms, distinct_terms.sizes)
        )
        sorted_weights = weights[np.lexsort((weights, item_indices))]
        self.thresholds = np.bincount(
            threshold_ranges.owners, sorted_weights[threshold_ranges.values], self.size
        )

        # Every posting list ends with the sentinel item ``size``, which marks an exhausted cursor.
        sentinels = self._key(np.arange(len(self.terms)), self.size)
        keys = np.concatenate([self._key(terms, item_indices), sentinels])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = self._keys % (self.size + 1)
        self._shares = np.append(
            weights / self.thresholds[item_indices], np.zeros(len(sentinels))
        )[order]

        positions = ragged_ranges(np.zeros_like(doc_freqs), doc_freqs + 1)
        self._list_starts = positions.bounds[:-1]
        self._list_maxima = np.maximum.reduceat(self._shares, self._list_starts)
        block_starts = np.flatnonzero(positions.values % block_size == 0)
        self._block_maxima = np.maximum.reduceat(self._shares, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

        self._shift = np.uint64(64 - min(len(self.terms).bit_length() + 5, 24))
        self._maybe_known = np.zeros(1 << (64 - int(self._shift)), bool)
        self._maybe_known[self.terms >> self._shift] = True

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the hashes that are in the index vocabulary."""
        positions = np.flatnonzero(
            self._maybe_known[(hashes >> self._shift).view(np.int64)]
        )
        terms = np.minimum(
            np.searchsorted(self.terms, hashes[positions]), len(self.terms) - 1
        )
        found = self.terms[terms] == hashes[positions]
        return positions[found], terms[found]

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return the query, item and BM25 score of every hit, given each query's distinct terms.

        Each query has one cursor per term, and all queries advance one step per iteration.
        """
        hits = []
        items = self._items[self._list_starts[terms]]
        while len(queries):
            order = np.argsort(queries * (self.size + 1) + items, kind="stable")
            queries = queries[order]
            terms = terms[order]
            items = items[order]
            pivots = self._pivots(queries, terms, items)
            is_active = (pivots < self.size) & (items < self.size)
            queries, terms, items, pivots = np.stack([queries, terms, items, pivots])[
                :, is_active
            ]

            starts, groups = _find_runs(queries)
            up_to_pivot = items <= pivots
            blocks = np.searchsorted(self._block_last_keys, self._key(terms, pivots))
            upper_bounds = np.add.reduceat(
                self._block_maxima[blocks] * up_to_pivot, starts
            )
            is_candidate = (upper_bounds >= _BOUND_REACHED)[groups]

            to_score = np.flatnonzero(up_to_pivot & is_candidate)
            postings = np.searchsorted(
                self._keys, self._key(terms[to_score], pivots[to_score])
            )
            weights = self._shares[postings] * (
                self._items[postings] == pivots[to_score]
            )
            normalised_scores = np.bincount(groups[to_score], weights, len(starts))
            is_hit = normalised_scores >= _SCORE_REACHED
            hit_indices = starts[is_hit]
            scores = normalised_scores[is_hit] * self.thresholds[pivots[hit_indices]]
            hits.extend(
                zip(
                    queries[hit_indices].tolist(),
                    pivots[hit_indices].tolist(),
                    scores.tolist(),
                )
            )

            # If the upper bound is too low, skip ahead to the next block boundary or cursor.
            boundaries = np.where(
                up_to_pivot, self._block_last_keys[blocks] % (self.size + 1) + 1, items
            )
            targets = np.where(
                is_candidate,
                pivots + 1,
                np.minimum.reduceat(boundaries, starts)[groups],
            )
            seek_keys = self._key(terms, np.minimum(targets, self.size))[up_to_pivot]
            items[up_to_pivot] = self._items[np.searchsorted(self._keys, seek_keys)]
        return hits

    def _pivots(
        self, queries: np.ndarray, terms: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the WAND pivot of each cursor's query.

        The pivot is the first item at which the cumulative posting list maxima meet the threshold.
        """
        starts, groups = _find_runs(queries)
        maxima = self._list_maxima[terms]
        prefix_sums = np.cumsum(maxima)
        meets_threshold = (
            prefix_sums - (prefix_sums - maxima)[starts][groups] >= _BOUND_REACHED
        )
        return np.minimum.reduceat(np.where(meets_threshold, items, self.size), starts)[
            groups
        ]

    def _key(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms * (self.size + 1) + items


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal values, and the run index of each value."""
    is_first = is_run_start(values)
    return np.flatnonzero(is_first), np.cumsum(is_first) - 1
