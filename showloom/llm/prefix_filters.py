"""Candidate filtering and verification for a Jaccard similarity join, applied to the sets within one task.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008. Each set's tokens
are sorted by ascending frequency. Tokens unique to one set would sort first and can never match, so they are
omitted and only count towards its `size`. Positions are therefore expressed as `rest`: the number of remaining
tokens, including the current one.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from showloom.llm.arrays import (
    list_values,
    lengths_to_offsets,
    ranges,
    row_numbers,
    row_sums,
)

# The threshold checks accept either NumPy arrays or Spark columns.
Values = TypeVar("Values")

SIMILAR_PAIRS_SCHEMA = "left long, right long, overlap long, jaccard double"

# Equivalent to a suffix filter recursion depth of 3.
_SUFFIX_PARTS = 8


class Threshold(NamedTuple):
    """A minimum Jaccard similarity, stored as the fraction part / whole so bounds use exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap: Values, size: Values, other_size: Values) -> Values:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.whole + self.part) >= (size + other_size) * self.part

    def in_prefix(self, rest: Values, size: Values) -> Values:
        """Return whether a token is in its set's prefix, i.e. could be the first one shared with a similar set."""
        return rest * self.whole >= size * self.part


def find_similar_pairs(
    sets: pa.Table,
    threshold: Threshold,
    groups: np.ndarray | None,
    pair_filter: Callable[[int, np.ndarray], np.ndarray],
) -> pa.Table:
    """Find similar pairs that pass `pair_filter` in `sets` (`set_id`, `size`, `tokens`), sorted by ascending size.

    If `groups` gives a component label for each row, pairs already in the same component are skipped. The result
    yields the same connected components as the full set of similar pairs.
    """
    index = _PrefixIndex(sets, threshold)
    components = np.arange(len(sets)) if groups is None else groups.copy()
    edges = []
    for row in index.rows_with_candidates():
        candidates, probe_starts, candidate_starts = index.candidates(row, components)
        pending = np.flatnonzero(pair_filter(row, candidates))
        # Start small: in a near-duplicate cluster, the first match usually connects the row to all its candidates.
        batch_size = 1
        while len(
            pending := pending[components[candidates[pending]] != components[row]]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            filtered = candidates[
                batch[
                    index.passes_suffix_filter(
                        row, probe_starts[batch], candidate_starts[batch]
                    )
                ]
            ]
            overlaps = index.overlaps(row, filtered)
            is_similar = threshold.is_met(
                overlaps, index.sizes[row], index.sizes[filtered]
            )
            for other, overlap in zip(filtered[is_similar], overlaps[is_similar]):
                if components[other] != components[row]:
                    edges.append((row, other, overlap))
                    if groups is not None:
                        components[components == components[row]] = components[other]

    left, right, overlap = np.array(edges, np.int64).reshape(-1, 3).T
    ids = sets["set_id"].to_numpy()
    union = index.sizes[left] + index.sizes[right] - overlap
    return pa.table(
        {
            "left": ids[left],
            "right": ids[right],
            "overlap": overlap,
            "jaccard": overlap / union,
        }
    )


class _PrefixIndex:
    """An inverted index of prefix tokens. Each posting is a position in the concatenated tokens of all sets."""

    def __init__(self, sets: pa.Table, threshold: Threshold) -> None:
        tokens, self.offsets = list_values(sets["tokens"])
        vocabulary, self.ranks = np.unique(tokens, return_inverse=True)
        self.threshold = threshold
        self.sizes = sets["size"].to_numpy()
        self.owners = row_numbers(self.offsets)
        self.marks = np.zeros(len(vocabulary), bool)
        self.by_owner = self.owners * len(vocabulary) + self.ranks
        self.rest = self.offsets[self.owners + 1] - np.arange(len(tokens))

        # A set is only probed by sets at least as large, so indexing a shorter prefix is enough.
        sizes = self.sizes[self.owners]
        token_keys = self.ranks * len(sets) + self.owners
        indexed = np.flatnonzero(threshold.is_met(self.rest, sizes, sizes))
        self.postings = indexed[np.argsort(token_keys[indexed])]

        # Length filter: each probe scans its token's postings from the smallest eligible set up to its own set.
        probes = np.flatnonzero(threshold.in_prefix(self.rest, sizes))
        min_rows = np.searchsorted(
            self.sizes * threshold.whole, sizes[probes] * threshold.part
        )
        starts = np.searchsorted(
            token_keys[self.postings], self.ranks[probes] * len(sets) + min_rows
        )
        counts = np.searchsorted(token_keys[self.postings], token_keys[probes]) - starts
        self.probes = probes[counts > 0]
        self.firsts = starts[counts > 0]
        self.counts = counts[counts > 0]
        self.probe_offsets = np.searchsorted(self.probes, self.offsets)

    def rows_with_candidates(self) -> list[int]:
        return np.flatnonzero(np.diff(self.probe_offsets)).tolist()

    def candidates(
        self, row: int, components: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct earlier rows passing the prefix and positional filters, with their first match positions."""
        probe_slice = slice(*self.probe_offsets[row : row + 2])
        probes = np.repeat(self.probes[probe_slice], self.counts[probe_slice])
        hits = self.postings[ranges(self.firsts[probe_slice], self.counts[probe_slice])]
        unconnected = np.flatnonzero(components[self.owners[hits]] != components[row])
        candidates, first_idx = np.unique(
            self.owners[hits[unconnected]], return_index=True
        )
        probes = probes[unconnected[first_idx]]
        hits = hits[unconnected[first_idx]]
        max_overlap = np.minimum(self.rest[probes], self.rest[hits])
        can_match = self.threshold.is_met(
            max_overlap, self.sizes[row], self.sizes[candidates]
        )
        return candidates[can_match], probes[can_match], hits[can_match]

    def passes_suffix_filter(
        self, row: int, probe_starts: np.ndarray, other_starts: np.ndarray
    ) -> np.ndarray:
        """Split both sets at the same pivot tokens and bound the overlap of each part by its smaller side."""
        others = self.owners[other_starts]
        end = self.offsets[row + 1]
        pivots = np.linspace(
            self.offsets[row], end, _SUFFIX_PARTS, endpoint=False
        ).astype(np.int64)
        other_pivots = np.searchsorted(
            self.by_owner, others[:, None] * len(self.marks) + self.ranks[pivots]
        )
        probe_lengths = np.diff(np.maximum(pivots, probe_starts[:, None]), append=end)
        other_lengths = np.diff(
            np.maximum(other_pivots, other_starts[:, None]),
            append=self.offsets[others + 1, None],
        )
        max_overlap = np.minimum(probe_lengths, other_lengths).sum(axis=1)
        return self.threshold.is_met(max_overlap, self.sizes[row], self.sizes[others])

    def overlaps(self, row: int, others: np.ndarray) -> np.ndarray:
        probe_ranks = self.ranks[self.offsets[row] : self.offsets[row + 1]]
        lengths = self.offsets[others + 1] - self.offsets[others]
        self.marks[probe_ranks] = True
        is_shared = self.marks[self.ranks[ranges(self.offsets[others], lengths)]]
        self.marks[probe_ranks] = False
        return row_sums(is_shared, lengths_to_offsets(lengths))
