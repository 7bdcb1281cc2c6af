"""Corpus-wide counts of the n-grams in each block.

This is a count by key joined back to its input, optimized for roughly one distinct key per word of the corpus.
One row per key would take several times the size of the text, so keys are batched into compressed packets. Each
block computes partial counts, sends each hash range to its reducer, and receives the global counts in request
order. Responses therefore need no keys, and most of their counts are 1.

With more than `fan_out` hash ranges, packets pass through levels of combiners that merge and repartition them.
This keeps packets large and limits skew: even a key present in every block reaches each group only about
`fan_out` times.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from showloom.llm.arrays import distinct, lengths_to_offsets, run_offsets
from showloom.llm.blocks import Blocks
from showloom.llm.frames import store

# Distinct 64-bit hashes in ascending order, and the count of each.
KeyCounts = tuple[np.ndarray, np.ndarray]

# A packet is one row holding the keys of one counter (`tally`) whose high bits equal `prefix`.
_PARTIAL_COUNTS_SCHEMA = (
    "tally long, prefix long, sender long, keys binary, counts binary"
)
_GLOBAL_COUNTS_SCHEMA = "tally long, prefix long, sender long, counts binary, total long, distinct_keys long"
_PARTIAL_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "tally": pa.int64(),
        "prefix": pa.int64(),
        "sender": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


def aggregate_corpus_counts(
    blocks: Blocks,
    count_keys: Callable[[pa.Table], Sequence[KeyCounts]],
    key_bits: int,
    fan_out: int = 1024,
) -> DataFrame:
    """Sum each counter across all blocks. The result is keyed by `block`; read it with `decode_global_counts`.

    Keys are truncated to `key_bits` bits within a hash range, and a range has about as many keys as a block. With
    a million keys, collisions inflate one count in 4,000 at 32 bits and one in 300 million at 48 bits. Keys are
    never undercounted. Summed over a counter's rows, `total` gives its total count and `distinct_keys` gives the
    number of keys with a nonzero count.
    """
    range_bits = (blocks.total_bytes // blocks.block_bytes).bit_length()
    level_bits = max(fan_out.bit_length() - 1, 1)
    unused_bits = np.uint64(max(64 - range_bits - key_bits, 0))

    def count_block(block_id: int, docs: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _partition_counts(
                counter_id,
                block_id,
                keys >> unused_bits << unused_bits,
                counts,
                min(level_bits, range_bits),
            )
            for counter_id, (keys, counts) in enumerate(count_keys(docs))
        )

    def aggregate_level(packets: DataFrame, prefix_bits: int) -> DataFrame:
        if prefix_bits >= range_bits:
            return store(
                packets.groupBy("tally", "prefix").applyInArrow(
                    _reduce_counts, _GLOBAL_COUNTS_SCHEMA
                )
            )
        extra_bits = min(level_bits, range_bits - prefix_bits)

        def combine_counts(group_key: tuple, partial_counts: pa.Table) -> pa.Table:
            keys, counts, _ = _merge_partial_counts(partial_counts)
            return _partition_counts(
                group_key[0].as_py(),
                group_key[2].as_py(),
                keys,
                counts,
                prefix_bits + extra_bits,
            )

        combiner_id = pmod(xxhash64("sender"), lit(1 << range_bits - prefix_bits))
        combiner_groups = store(packets.withColumn("relay", combiner_id)).groupBy(
            "tally", "prefix", "relay"
        )
        responses = aggregate_level(
            combiner_groups.applyInArrow(combine_counts, _PARTIAL_COUNTS_SCHEMA),
            prefix_bits + extra_bits,
        )
        response_groups = responses.withColumn(
            "parent", shiftright("prefix", extra_bits)
        ).groupBy("tally", "parent", "sender")
        return store(
            combiner_groups.cogroup(response_groups).applyInArrow(
                _propagate_global_counts, _GLOBAL_COUNTS_SCHEMA
            )
        )

    return aggregate_level(
        blocks.map(count_block, _PARTIAL_COUNTS_SCHEMA), level_bits
    ).withColumnRenamed("sender", "block")


def decode_global_counts(answers: pa.Table, counter_id: int = 0) -> np.ndarray:
    """Decode a block's responses into the corpus-wide count of each key in the given counter."""
    responses = answers.filter(answers["tally"].to_numpy() == counter_id).sort_by(
        "prefix"
    )
    return np.concatenate(
        [np.empty(0, np.uint64), *map(_decode, responses["counts"])]
    ).view(np.int64)


def _partition_counts(
    counter_id: int, sender: int, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> pa.Table:
    prefixes = keys >> np.uint64(1) >> np.uint64(63 - prefix_bits)
    packets = [
        {
            "tally": counter_id,
            "prefix": int(prefixes[start]),
            "sender": sender,
            "keys": _encode(np.diff(keys[start:end], prepend=np.uint64(0))),
            "counts": _encode(counts[start:end]),
        }
        for start, end in pairwise(run_offsets(prefixes))
    ]
    return pa.Table.from_pylist(packets, _PARTIAL_COUNTS_ARROW_SCHEMA)


def _merge_partial_counts(
    packets: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each packet's indices into those keys."""
    packet_keys = [np.cumsum(_decode(deltas)) for deltas in packets["keys"]]
    keys, inverse = distinct(np.concatenate(packet_keys))
    counts = np.zeros(len(keys), np.uint64)
    np.add.at(
        counts,
        inverse,
        np.concatenate([_decode(packed) for packed in packets["counts"]]),
    )
    return (
        keys,
        counts,
        np.split(
            inverse, lengths_to_offsets([len(part) for part in packet_keys])[1:-1]
        ),
    )


def _reduce_counts(packets: pa.Table) -> pa.Table:
    _, counts, key_indices = _merge_partial_counts(packets)
    return _build_count_responses(
        packets,
        counts,
        key_indices,
        total=counts.sum(),
        distinct_keys=np.count_nonzero(counts),
    )


def _propagate_global_counts(packets: pa.Table, answers: pa.Table) -> pa.Table:
    sums = {name: answers[name].to_numpy().sum() for name in ("total", "distinct_keys")}
    return _build_count_responses(
        packets,
        decode_global_counts(answers, packets["tally"][0].as_py()),
        _merge_partial_counts(packets)[2],
        **sums
    )


def _build_count_responses(
    packets: pa.Table, counts: np.ndarray, key_indices: list[np.ndarray], **sums: int
) -> pa.Table:
    """Build one response per packet. Only the first carries `sums`, to avoid double counting."""
    return pa.table(
        {name: packets[name] for name in ("tally", "prefix", "sender")}
        | {"counts": [_encode(counts[indices]) for indices in key_indices]}
        | {
            name: [int(value)] + [0] * (len(packets) - 1)
            for name, value in sums.items()
        }
    )


def _encode(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that mostly zero planes take almost no space."""
    byte_planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(byte_planes.size)
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join(chunks) + stream.flush()


def _decode(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()
