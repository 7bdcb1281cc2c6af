"""Per-partition computations on a graph whose nodes are partitioned by `lane`.

A bundle is a block of edges with source (`near`) nodes in one partition and destination (`far`) nodes in another, or
in the same one. It is stored as one row per side: its partition (`lane`), the `other` partition, whether it is the
source side (`is_near`), its endpoint `keys`, and `runs`, the number of edges per destination. The source side lists
one key per edge, grouped by run; the destination side is run-length encoded, with one key per run.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIDE_ORDER = [("other", "ascending"), ("is_near", "ascending")]


def bundle_edges(edges: pa.Table) -> pa.Table:
    """Deduplicate the edges of one source partition (`lane`) and build both bundle sides per `other` partition."""
    edges = edges.group_by(edges.column_names, use_threads=False).aggregate([])
    edges = edges.sort_by([(name, "ascending") for name in ("other", "far", "near")])
    dst_nodes = edges["far"].combine_chunks().dictionary_encode()
    dst_indices = dst_nodes.indices.to_numpy()
    dst_partitions, starts = np.unique(edges["other"].to_numpy(), return_index=True)
    src_partitions = edges["lane"].to_numpy()[starts]
    is_src = np.ones(len(starts), bool)

    run_offsets = np.append(dst_indices[starts], len(dst_nodes.dictionary))
    runs = pa.ListArray.from_arrays(
        run_offsets, np.bincount(dst_indices).astype(np.int32)
    )
    src_keys = pa.ListArray.from_arrays(
        np.append(starts, len(edges)), edges["near"].combine_chunks()
    )
    dst_keys = pa.ListArray.from_arrays(run_offsets, dst_nodes.dictionary)
    sides = [src_partitions, dst_partitions, is_src, src_keys, runs], [
        dst_partitions,
        src_partitions,
        ~is_src,
        dst_keys,
        runs,
    ]
    return pa.concat_tables(
        pa.table(side, ["lane", "other", "is_near", "keys", "runs"]) for side in sides
    )


class Lane:
    """One graph partition, with node `keys` and `degrees` computed from all of its bundle sides."""

    def __init__(self, sides: pa.Table) -> None:
        self._sides = sides.sort_by(_SIDE_ORDER)
        endpoints = self._sides["keys"].combine_chunks().flatten().dictionary_encode()
        runs = self._sides["runs"].combine_chunks()
        run_lengths = runs.flatten().to_numpy()
        is_src = np.repeat(
            self._sides["is_near"].to_numpy(), runs.value_lengths().to_numpy()
        )
        self._offsets = runs.offsets
        self._nodes = endpoints.indices.to_numpy()
        self._runs = np.repeat(
            np.arange(len(run_lengths)), np.where(is_src, run_lengths, 1)
        )
        self.keys = endpoints.dictionary
        self.degrees = np.bincount(
            self._nodes, np.where(is_src, 1, run_lengths)[self._runs]
        ).astype(np.int64)

    def send(self, scores: np.ndarray | float) -> pa.Table:
        """Build a message for each bundle's opposite side, with score / degree summed per run in `shares`."""
        contributions = np.bincount(self._runs, (scores / self.degrees)[self._nodes])
        return pa.table(
            {
                "lane": self._sides["other"],
                "other": self._sides["lane"],
                "is_near": ~self._sides["is_near"].to_numpy(),
                "shares": pa.ListArray.from_arrays(self._offsets, contributions),
            }
        )

    def receive(self, messages: pa.Table) -> np.ndarray:
        """Sum the incoming contributions (`shares`) from all partitions for each node."""
        contributions = (
            messages.sort_by(_SIDE_ORDER)["shares"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        return np.bincount(self._nodes, contributions[self._runs])
