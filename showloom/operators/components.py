"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from showloom.operators.kernels import iter_chunks, lowest_reachable
from showloom.session import has_rows
from showloom.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (`node`, `neighbour`) of an undirected graph in both directions."""
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label every `node` that has an edge, even a self-loop, with its `component`, identified by one of its nodes.

    Each pass finds the components within each chunk of edges and picks a representative for each. Representatives
    of the same node are linked, and those links form the next pass's graph. They are picked by a reseeded hash
    every pass, so the graph shrinks by a constant factor whatever its shape, and even a long chain takes a
    logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    A retried task must produce the same chunks, so `edges` must have a deterministic order, as rows from files do.
    """
    # A node has one row per chunk that contains it, regardless of its degree.
    window = Window.partitionBy("node").orderBy("representative")
    merge_cols = {
        "component": first("representative").over(window),
        "is_first": row_number().over(window) == 1,
    }
    passes = []
    while True:
        merged = materialize(
            _find_local_representatives(
                edges, len(passes), edges_per_chunk
            ).withColumns(merge_cols)
        )
        passes.append(merged.where("is_first").select("node", "component"))
        links = merged.where(col("representative") != col("component")).select(
            "representative", "component"
        )
        if not has_rows(links):
            break
        edges = symmetrize_edges(links.toDF("node", "neighbour").distinct())
        # Rebalancing co-locates a node's edges, but splits the skewed partitions of high-degree nodes.
        edges = edges.hint("rebalance", "node").sortWithinPartitions(
            "node", "neighbour"
        )

    labels = passes.pop()
    for previous_labels in reversed(passes):
        merged = previous_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_local_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node in each chunk to the node with the smallest hash reachable within that chunk."""

    def contract_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array(chunk["node"].chunks + chunk["neighbour"].chunks)
            .dictionary_encode()
            .chunks
        )
        nodes = endpoints[-1].dictionary
        node_indices = np.concatenate([part.indices for part in endpoints])
        hashes = np.empty(len(nodes), np.int64)
        hashes[node_indices] = np.concatenate(
            chunk["node_hash"].chunks + chunk["neighbour_hash"].chunks
        )
        # Arrow's memory pool retains its hash table's memory, which NumPy cannot reuse until it is released.
        pa.default_memory_pool().release_unused()
        roots = lowest_reachable(*np.split(node_indices, 2), hashes)
        return pa.table({"node": nodes, "representative": nodes.take(roots)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, edges_per_chunk):
            yield from contract_chunk(chunk).to_batches()

    node_type = dict(edges.dtypes)["node"]
    hashes = [
        xxhash64(lit(seed), end).alias(f"{end}_hash") for end in ("node", "neighbour")
    ]
    hashed = edges.select("node", "neighbour", *hashes)
    return hashed.mapInArrow(
        contract_partition, f"node {node_type}, representative {node_type}"
    )
