"""A BM25 inverted index that answers many queries at once with block-max WAND, for use inside tasks.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011). Here the threshold is
fixed and blocks are ranges of entries. So no block has to wait for the one before it, and the cursors of all
queries and blocks move together in array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from regionrisk.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    run_bounds,
    run_start_mask,
)

BLOCK_ENTRIES = 8

_BOUNDS_BATCH_SIZE = 1 << 13
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class CollectionStats(NamedTuple):
    """Of a whole collection: how many entries it has, their mean length, and how many hold each of some `words`."""

    entries: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray

    def holders_of(self, words: np.ndarray) -> np.ndarray:
        order = np.argsort(self.words)
        return self.holders[order[np.searchsorted(self.words, words, sorter=order)]]


class Bm25Index:
    """Posting lists over entries, which come as a ragged array of word hashes with none empty.

    A score is the entry's BM25 for the query as a share of the highest that it can get, so it runs from 0 to 1.
    Given the statistics of a `whole` collection that they belong to, the entries score as in one index of it all.
    """

    def __init__(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        whole: CollectionStats | None = None,
    ):
        self._size = len(lengths)
        self._vocabulary, terms = np.unique(words, return_inverse=True)
        self._postings, counts = np.unique(
            terms * self._size + lengths_to_row_indices(lengths), return_counts=True
        )
        terms, self._entries = np.divmod(self._postings, self._size)

        whole = whole or CollectionStats(
            self._size, lengths.mean(), self._vocabulary, np.bincount(terms)
        )
        holders = whole.holders_of(self._vocabulary)[terms]
        rarity = np.log1p((whole.entries - holders + 0.5) / (holders + 0.5))
        impacts = (
            rarity
            * counts
            * (k1 + 1)
            / (counts + k1 * (1 - b + b * lengths[self._entries] / whole.mean_length))
        )
        self._impacts = impacts / np.bincount(self._entries, impacts)[self._entries]

        # A cell is the part of one term's list that lies in one block.
        self._cell_bounds = run_bounds(terms, self._entries // BLOCK_ENTRIES)
        firsts = self._cell_bounds[:-1]
        self._cell_blocks = self._entries[firsts] // BLOCK_ENTRIES
        self._cell_maxima = np.maximum.reduceat(self._impacts, firsts)
        self._term_cells = run_bounds(terms[firsts])

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """The term of each word hash, or -1 if no entry has the word."""
        places = np.searchsorted(self._vocabulary, words)
        return np.where(self._vocabulary.take(places, mode="clip") == words, places, -1)

    def search(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Every query, entry and score that reaches a positive `threshold`. A query is the set `terms[start:end]`."""
        threshold -= _ROUNDING_TOLERANCE
        blocks = -(-self._size // BLOCK_ENTRIES)
        step = max(_BOUNDS_BATCH_SIZE // blocks, 1)
        for first in range(0, len(starts), step):
            lengths = ends[first : first + step] - starts[first : first + step]
            asked = terms[concat_ranges(starts[first : first + step], lengths)]
            pairs = np.sort(
                ((lengths_to_row_indices(lengths) << 32) + asked)[asked >= 0]
            )
            queries, asked = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)

            spread = self._term_cells[asked + 1] - self._term_cells[asked]
            cells = concat_ranges(self._term_cells[asked], spread)
            searches = np.repeat(queries * blocks, spread) + self._cell_blocks[cells]
            promising = (np.bincount(searches, self._cell_maxima[cells]) >= threshold)[
                searches
            ]
            for found, entries, scores in self._wand(
                searches[promising], cells[promising], threshold
            ):
                yield first + found // blocks, entries, scores

    def _wand(
        self, searches: np.ndarray, cells: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Walk one cursor through each cell, for the searches whose block maxima add up to the threshold."""
        cursors = self._cell_bounds[cells]
        while len(cursors):
            order = np.argsort(
                searches * BLOCK_ENTRIES + self._entries[cursors] % BLOCK_ENTRIES
            )
            searches = searches[order]
            cells = cells[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            maxima = self._cell_maxima[cells]
            bounds = run_bounds(searches)
            heads, sizes = bounds[:-1], np.diff(bounds)

            # The pivot is the first entry that the cursors at or before it could lift to the threshold.
            reach = np.cumsum(maxima)
            reach -= np.repeat(reach[heads] - maxima[heads], sizes)
            pivots = np.minimum.reduceat(
                np.where(reach >= threshold, entries, self._size), heads
            )
            aligned = pivots == entries[heads]
            scores = np.add.reduceat(
                self._impacts[cursors] * (entries == np.repeat(pivots, sizes)), heads
            )
            hits = aligned & (scores >= threshold)
            yield searches[heads[hits]], pivots[hits], scores[hits]

            leaps = np.repeat(pivots + aligned, sizes) - entries
            going_on = np.repeat(pivots < self._size, sizes)
            behind = going_on & (leaps > 0)
            cursors[behind] = np.searchsorted(
                self._postings, self._postings[cursors[behind]] + leaps[behind]
            )
            going_on &= cursors < self._cell_bounds[cells + 1]
            searches = searches[going_on]
            cells = cells[going_on]
            cursors = cursors[going_on]
