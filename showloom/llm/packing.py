"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by best-fit decreasing, and a local
search then moves and swaps pieces between its underfull bins. Every step increases the sum of squared bin loads,
shifting tokens from emptier bins to fuller ones until bins become empty. A pool holds thousands of sequences, and
packing pools independently wastes only about one sequence per pool.
"""

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from showloom.llm.arrays import binary_array, lengths_to_offsets
from showloom.llm.frames import column, store, make_text_udf, with_struct_fields
from showloom.llm.tokenizing import SLICE_BYTES, make_shared_encoder

_ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents into one row per piece of `capacity` tokens; only a document's last piece can be shorter.

    `end_id` is appended to every document, so a null or empty text yields one single-token piece. Replaces `text`
    with `piece` (zero-based index), `start` (token offset in the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers.
    """
    encode = make_shared_encoder(docs.sparkSession, tokenizer_path, end_id)
    encode_udf = make_text_udf(
        lambda texts: {"ids": binary_array(*encode(texts))}, "ids binary", SLICE_BYTES
    )
    encoded = with_struct_fields(docs, encode_udf(col("text"))).drop("text")
    n_tokens = (F.length("ids") / _ID_BYTES).cast("long")
    pieces = transform(
        sequence(lit(0).cast("long"), n_tokens - 1, lit(capacity)),
        lambda start, index: struct(
            index.alias("piece"),
            start.alias("start"),
            least(n_tokens - start, lit(capacity)).alias("length"),
            substring(
                "ids", (start * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES
            ).alias("ids"),
        ),
    )
    passthrough_cols = encoded.drop("piece", "start", "length", "ids").columns
    return encoded.select(*map(column, passthrough_cols), inline(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Fails unless every `length` is from 1 to `capacity`.

    The pieces of a sequence are contiguous from offset 0 and total at most `capacity` tokens. Duplicate rows are
    all packed. `pool_pieces` bounds per-task memory.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = struct(*map(column, pieces.columns)).alias("row")
    indexed = store(
        pieces.select(
            monotonically_increasing_id().alias("item"), col("length").cast("long"), row
        )
    )
    n_pools = indexed.count() // pool_pieces + 1

    def pack_pool(pool_key: tuple, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        lengths = items["length"].fill_null(0).to_numpy()
        bins = refine_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)
        sequence_ids, offsets = np.empty((2, len(items)), np.int64)
        for bin_index, members in enumerate(bins):
            sequence_ids[members], offsets[members] = (
                bin_index * n_pools + pool_key[0].as_py(),
                lengths_to_offsets(lengths[members])[:-1],
            )
        return pa.table(
            {"item": items["item"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pools = indexed.select(
        "item", "length", pmod(xxhash64("item"), lit(n_pools)).alias("pool")
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "item long, sequence_id long, offset long"
    )
    return indexed.join(assignments, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` and the `offsets` and `doc_ids` of its pieces."""
    members = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate(
        "members.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", ids, "members.offset", "members.doc_id")
        .toDF("sequence_id", "ids", "offsets", "doc_ids")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least space. Return item indexes per bin."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    bins, open_bins = [], []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if (best_fit := bisect_left(open_bins, (length, 0))) < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def refine_packing(
    bins: list[list[int]], lengths: np.ndarray, capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins while that increases the sum of squared loads, and drop empty bins.

    Each pass visits bins from emptiest to fullest and applies their best swaps, exchanging one or two items for up
    to two others. The search stops when no swap improves the objective or the bin count reaches its lower bound.
    """
    min_bins = -(-lengths.sum() // capacity)
    while len(bins) > min_bins:
        candidates = _SwapCandidates(bins, lengths, capacity)
        n_swaps = sum(
            candidates.drain(source)
            for source in np.argsort(candidates.fills, kind="stable").tolist()
        )
        bins = [members for members in candidates.bins if members]
        if not n_swaps:
            break
    return bins


class _SwapCandidates:
    """Item subsets that underfull bins can swap out during one pass, sorted by total length.

    Modifying a bin invalidates its candidates for the rest of the pass.
    """

    def __init__(
        self, bins: list[list[int]], lengths: np.ndarray, capacity: int
    ) -> None:
        self.bins = list(bins)
        self.lengths = lengths.tolist()
        self.capacity = capacity
        self.fills = np.array(
            [sum(self.lengths[item] for item in members) for members in bins]
        )
        self.unchanged = np.ones(len(bins), bool)
        underfull = np.flatnonzero(self.fills < capacity).tolist()
        self.offers = sorted(
            (size, target, subset)
            for target in underfull
            for size, subset in self._lots(target).items()
        )
        self.sizes, self.takers = (
            np.array([candidate[:2] for candidate in self.offers], np.int64)
            .reshape(-1, 2)
            .T
        )

    def drain(self, source: int) -> int:
        """Repeatedly apply the best swap that reduces the load of bin `source`. Return the number of swaps."""
        n_swaps = 0
        while 0 < self.fills[source] < self.capacity and self._exchange(source):
            n_swaps += 1
        return n_swaps

    def _exchange(self, source: int) -> bool:
        subsets = self._lots(source)
        sizes = np.array(sorted(subsets))
        # For each candidate, find the most tokens its bin can gain by swapping it for a subset of the source bin.
        target_loads = self.fills[self.takers]
        source_sizes = sizes[
            np.searchsorted(sizes, self.sizes + self.capacity - target_loads, "right")
            - 1
        ]
        load_deltas = np.maximum(source_sizes - self.sizes, 0) * (
            self.unchanged[self.takers] & (self.takers != source)
        )
        gains = load_deltas * (target_loads - self.fills[source] + load_deltas)
        if gains[best := gains.argmax()] <= 0:
            return False
        _, target, target_items = self.offers[best]
        for bin_index, outgoing, incoming in (
            (source, subsets[source_sizes[best]], target_items),
            (target, target_items, subsets[source_sizes[best]]),
        ):
            self.bins[bin_index] = [
                item for item in self.bins[bin_index] if item not in outgoing
            ] + list(incoming)
        self.fills[[source, target]] += -load_deltas[best], load_deltas[best]
        self.unchanged[[source, target]] = False
        return True

    def _lots(self, bin_index: int) -> dict[int, tuple[int, ...]]:
        """Return a bin's subsets of up to two items, keyed by total length. Ties go to the subset with fewer items."""
        by_length = {}
        for item in self.bins[bin_index]:
            by_length.setdefault(self.lengths[item], []).append(item)
        items = [item for same_length in by_length.values() for item in same_length[:2]]
        pairs = {
            self.lengths[first] + self.lengths[second]: (first, second)
            for first, second in combinations(items, 2)
        }
        return pairs | {self.lengths[item]: (item,) for item in items} | {0: ()}
