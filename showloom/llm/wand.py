"""Threshold retrieval from an inverted index with block-max WAND.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011. Unlike in top-k retrieval, the
threshold is fixed, so every entry that reaches it is returned. Blocks are entry id ranges shared by all terms,
so a query whose block maxima never reach the threshold is pruned before any cursors are created (Dimopoulos,
Nepomnyachiy and Suel, "A candidate filtering mechanism for fast top-k query processing on modern CPUs", 2013).
The remaining queries advance together in vectorized batches.
"""

from typing import NamedTuple

import numpy as np

from showloom.llm.arrays import ranges, run_offsets

_MAX_BLOCKS = 64
_CURSOR_BATCH_SIZE = 1 << 17
_POSTING_MASK = 0xFFFFFFFF


class InvertedIndex(NamedTuple):
    """Postings sorted by term and entry. Each list ends with a posting of the entry `size`, which does not exist.

    One more, empty list follows those of `terms`.
    """

    terms: np.ndarray
    size: int
    # Per posting: a sort key packing its term id and entry id, its impact score, and its list's maximum score.
    keys: np.ndarray
    impacts: np.ndarray
    list_max: np.ndarray
    block_entries: int
    block_max: np.ndarray

    @classmethod
    def of(
        cls, term_hashes: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ) -> "InvertedIndex":
        """Build an index from postings given as parallel arrays of term hashes, entry ids and integer impacts."""
        vocabulary, term_ids = np.unique(term_hashes, return_inverse=True)
        size = int(entry_ids.max(initial=0)) + 1
        n_lists = len(vocabulary) + 1
        block_entries = -(-size // _MAX_BLOCKS)
        block_max = np.zeros((n_lists, size // block_entries + 1), np.uint16)
        np.maximum.at(block_max, (term_ids, entry_ids // block_entries), impacts)
        keys = np.append(term_ids << 32 | entry_ids, np.arange(n_lists) << 32 | size)
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        impacts = np.append(impacts, np.zeros(n_lists, np.uint16))[sort_order]
        return cls(
            vocabulary,
            size,
            keys,
            impacts,
            block_max.max(axis=1)[keys >> 32],
            block_entries,
            block_max,
        )

    def term_numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term is not in the index."""
        term_ids = np.minimum(
            np.searchsorted(self.terms, term_hashes), len(self.terms) - 1
        )
        return np.where(self.terms[term_ids] == term_hashes, term_ids, -1)

    def search(
        self, term_ids: np.ndarray, offsets: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows for all scores at or above `threshold`. Queries are sets of term ids."""
        list_starts = run_offsets(self.keys >> 32)[:-1]
        sizes = np.diff(offsets)
        queries_by_size = np.argsort(sizes)
        results = [np.empty((0, 3), np.int64)]
        for queries in np.array_split(
            queries_by_size, len(term_ids) // _CURSOR_BATCH_SIZE + 1
        ):
            # Pad each row so that at least one cursor points to the empty posting list.
            list_ids = np.full(
                (len(queries), sizes[queries].max(initial=0) + 1), len(self.terms)
            )
            list_ids[np.arange(list_ids.shape[1]) < sizes[queries, None]] = term_ids[
                ranges(offsets[queries], sizes[queries])
            ]
            is_live = self._has_live_block(list_ids, threshold)
            queries = queries[is_live]
            postings = list_starts[list_ids[is_live]]
            cursors = self.keys[postings] << 32 | postings
            while len(queries):
                queries, cursors, hits = self._step(queries, cursors, threshold)
                results.append(hits)
        return np.concatenate(results)

    def scores(self, term_ids: np.ndarray, start: int, end: int) -> np.ndarray:
        """Score one query against every entry in [start, end), without applying a threshold."""
        starts, ends = (
            np.searchsorted(self.keys, term_ids << 32 | entry_id)
            for entry_id in (start, end)
        )
        postings = ranges(starts, ends - starts)
        entry_offsets = (self.keys[postings] & _POSTING_MASK) - start
        return np.bincount(entry_offsets, self.impacts[postings], end - start).astype(
            np.int64
        )

    def _has_live_block(self, list_ids: np.ndarray, threshold: int) -> np.ndarray:
        """Check, for each row of term ids, whether the summed block maxima reach the threshold in any block."""
        upper_bounds = np.zeros((len(list_ids), self.block_max.shape[1]), np.uint32)
        for term_ids in list_ids.T:
            upper_bounds += self.block_max.take(term_ids, axis=0)
        return (upper_bounds >= threshold).any(axis=1)

    def _step(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's pivot, then score or skip it. Cursors are packed as `entry_id << 32 | posting_index`."""
        cursors.sort(axis=1)
        meets_threshold = (
            np.cumsum(self.list_max[cursors & _POSTING_MASK], axis=1, dtype=np.int32)
            >= threshold
        )
        pivots = cursors[np.arange(len(cursors)), meets_threshold.argmax(axis=1)] >> 32
        is_active = meets_threshold[:, -1] & (pivots < self.size)
        queries = queries[is_active]
        cursors = cursors[is_active]
        pivots = pivots[is_active]

        # Only lists with a cursor at or before the pivot can contain it, or any entry before the next cursor.
        up_to_pivot = cursors < (pivots + 1 << 32)[:, None]
        counts = up_to_pivot.sum(axis=1)
        rows = np.repeat(np.arange(len(cursors)), counts)
        postings = cursors[up_to_pivot] & _POSTING_MASK
        term_ids = self.keys[postings] >> 32
        blocks = pivots // self.block_entries
        is_candidate = (
            np.bincount(rows, self.block_max[term_ids, blocks[rows]], len(cursors))
            >= threshold
        )
        skip_targets = np.minimum(
            (blocks + 1) * self.block_entries,
            cursors[np.arange(len(cursors)), counts] >> 32,
        )

        target_keys = (
            term_ids << 32 | np.where(is_candidate, pivots, skip_targets)[rows]
        )
        postings += self.keys[postings] < target_keys
        seek_indices = np.flatnonzero(self.keys[postings] < target_keys)
        postings[seek_indices] = np.searchsorted(self.keys, target_keys[seek_indices])
        is_match = is_candidate[rows] & (self.keys[postings] == target_keys)
        scores = np.bincount(
            rows[is_match], self.impacts[postings[is_match]], len(cursors)
        ).astype(np.int64)
        postings += is_match
        cursors[up_to_pivot] = self.keys[postings] << 32 | postings
        return (
            queries,
            cursors,
            np.column_stack([queries, pivots, scores])[scores >= threshold],
        )
