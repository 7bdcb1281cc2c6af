"""Small NumPy kernels that operators run inside tasks, each on a bounded chunk of the data."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vectors multiplied per block, kept small so that their products fit in the CPU cache.
_STRIP_ROWS = 64

# Processing a chunk takes several times its size in memory.
_CHUNK_BYTES = 32 * 1024 * 1024


def iter_chunks(batches: Iterator[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Yield tables of `max_rows` rows, or fewer once the byte limit is reached, followed by any remaining rows."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= max_rows or buffer.nbytes >= _CHUNK_BYTES:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
    if buffer is not None and len(buffer):
        yield buffer


def lowest_reachable(
    src: np.ndarray, dst: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Return, for each node, the lowest-priority node reachable over the undirected edges (`src`, `dst`)."""
    by_priority = np.argsort(priorities)
    ranks = np.argsort(by_priority)
    src, dst = ranks[src], ranks[dst]
    parent = np.arange(len(priorities))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return by_priority[parent[ranks]]


def top_k_neighbours(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top k candidates per query `item` by positive dot product, rounded to six decimals.

    Both tables hold sparse vectors as `tokens` and `values`. Self-matches are excluded, and ties go to the smaller
    `neighbour`.
    """
    candidates = candidates.sort_by("item")
    self_indices = (
        pc.index_in(queries["item"], candidates["item"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    top_indices, top_scores = np.zeros((2, len(queries), k), np.int64)
    for rows, products in (
        _dot_products(queries, candidates) if len(queries) and len(candidates) else ()
    ):
        scaled_scores = np.rint(products * 1e6).astype(np.int32)
        block_rows = np.arange(len(rows))
        is_candidate = self_indices[rows] >= 0
        scaled_scores[is_candidate, self_indices[rows][is_candidate]] = 0
        for rank in range(k):
            top_indices[rows, rank] = best_indices = scaled_scores.argmax(axis=1)
            top_scores[rows, rank] = scaled_scores[block_rows, best_indices]
            scaled_scores[block_rows, best_indices] = 0
    is_match = top_scores > 0
    items = queries["item"].take(np.nonzero(is_match)[0])
    neighbours = candidates["item"].take(top_indices[is_match])
    return pa.table(
        {
            "item": items,
            "neighbour": neighbours,
            "similarity": top_scores[is_match] / 1e6,
        }
    )


def keep_top_k(matches: pa.Table, k: int) -> pa.Table:
    """Keep the k rows with the highest `similarity` for each `item`. Ties go to the smaller `neighbour`."""
    matches = matches.sort_by(
        [
            ("item", "ascending"),
            ("similarity", "descending"),
            ("neighbour", "ascending"),
        ]
    )
    items = matches["item"].combine_chunks().dictionary_encode().indices.to_numpy()
    return matches.filter(np.arange(len(items)) - np.searchsorted(items, items) < k)


def _dot_products(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each block of left vectors and their dot products with all right vectors."""
    columns, tokens, values = _to_coo(right)
    order = np.argsort(tokens, kind="stable")
    columns, values = columns[order], values[order]
    vocabulary, offsets, doc_freqs = np.unique(
        tokens[order], return_index=True, return_counts=True
    )

    # Frequent tokens use a dense matrix multiplication; rare ones use an inverted index.
    is_common = doc_freqs > len(right) // 40 + 1
    dense_indices = np.cumsum(is_common) - 1
    common = np.repeat(is_common, doc_freqs)
    right_dense = np.zeros((is_common.sum(), len(right)))
    right_dense[np.repeat(dense_indices, doc_freqs)[common], columns[common]] = values[
        common
    ]

    for start in range(0, len(left), _STRIP_ROWS):
        block = left[start : start + _STRIP_ROWS]
        rows, tokens, left_values = _to_coo(block)
        token_ids = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
        in_vocabulary = vocabulary[token_ids] == tokens
        common = in_vocabulary & is_common[token_ids]
        rare = in_vocabulary & ~is_common[token_ids]
        left_dense = np.zeros((len(block), len(right_dense)))
        left_dense[rows[common], dense_indices[token_ids[common]]] = left_values[common]
        products = left_dense @ right_dense
        counts = doc_freqs[token_ids[rare]]
        postings = np.repeat(
            offsets[token_ids[rare]] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        flat_indices = np.repeat(rows[rare] * len(right), counts) + columns[postings]
        np.add.at(
            products.ravel(),
            flat_indices,
            np.repeat(left_values[rare], counts) * values[postings],
        )
        yield start + np.arange(len(block)), products


def _to_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to coordinate (COO) format: the row, token and value of every entry."""
    tokens, values = (vectors[name].combine_chunks() for name in ("tokens", "values"))
    rows = np.repeat(np.arange(len(vectors)), tokens.value_lengths().to_numpy())
    return rows, tokens.flatten().to_numpy(), values.flatten().to_numpy().astype(float)
