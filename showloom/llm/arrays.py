"""NumPy views of Arrow batches, and array utilities shared by the operators.

A ragged array is a flat array of values with `offsets`: row i is values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers.

    Presorting the high bits, with the index packed into the low bits, is several times faster than a direct
    argsort and leaves nearly sorted input for the final pass.
    """
    index_bits = np.uint64(len(values).bit_length())
    rebased = (values - values.min(initial=values.max(initial=0))).astype(
        np.uint64, copy=False
    )
    high_bits = (
        rebased
        << np.uint64(64 - int(rebased.max(initial=1)).bit_length())
        >> index_bits
        << index_bits
    )
    packed = np.sort(high_bits | np.arange(len(values), dtype=np.uint64))
    order = (packed & (np.uint64(1) << index_bits) - np.uint64(1)).view(np.int64)
    return order[np.argsort(values[order], kind="stable")]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices that reconstruct the input."""
    order = stable_argsort(values)
    sorted_values = values[order]
    inverse = np.empty(len(values), np.int64)
    offsets = run_offsets(sorted_values)
    inverse[order] = row_numbers(offsets)
    return sorted_values[offsets[:-1]], inverse


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive rows into slices whose total size, excluding the last row, is at most `limit`."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged byte array. Nulls become empty rows."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each row's raw bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each byte offset, including the end offset, as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    windows = uint64_windows(data)
    hashes = (
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_counts)
    offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        windows[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
    )
    hashes[long_slices] += row_sums(
        mix64(tail_chunks ^ mix64(offsets)), lengths_to_offsets(tail_counts)
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
