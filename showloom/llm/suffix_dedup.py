"""Exact substring deduplication with suffix arrays and longest previous factors, keeping first occurrences.

The longest previous factor (LPF) of a position is the length of the longest substring that starts both there and
at an earlier position. In suffix order, the best earlier match is the nearest suffix on either side with a smaller
position (Crochemore and Ilie, "Computing longest previous factor in linear time and applications", 2008).

We only need to know whether the LPF reaches `min_length`, so suffixes are sorted to that depth and the corpus
suffix array is partitioned into independent buckets. Suffixes are bucketed by anchor (minimizer): the substring
of half that length with the lowest hash in their first `min_length` bytes. Suffixes that share this prefix have
the same anchor. Adjacent suffixes usually do too, so they are shuffled together as one text segment.

1. Count anchors across the corpus. A suffix with a unique anchor cannot match another and is not shuffled.
2. Shuffle the remaining segments by bucket, and build the suffix, LCP and LPF arrays for each bucket.
3. Shuffle the duplicate spans back to their blocks and remove them from the texts.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from showloom.llm import arrays
from showloom.llm.blocks import BLOCK_BYTES, Blocks
from showloom.llm.counts import KeyCounts, aggregate_corpus_counts, decode_global_counts
from showloom.llm.frames import Columns, apply_preserving_columns, store

# A segment is a byte range in a block's texts. Confirmed duplicates only need `block`, `start` and `end`.
_SEGMENTS_SCHEMA = "block long, start long, end long, bucket long, crowded boolean, doc_id long, tie int, bytes binary"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)

SUFFIXES_PER_BUCKET = 500_000

# Positions hashed per batch, sized to keep the working arrays in the CPU cache.
_STRIDE = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 16


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` UTF-8 bytes that also starts earlier in the corpus.

    Adds `n_bytes` (the text length), `removed` (the maximal removed byte spans) and `kept` (the remaining bytes).

    Occurrences are ordered by document id, then byte offset, and may overlap. Matches never cross document
    boundaries and are computed on the original input. Ties on id are broken by a hash of the text; among
    identical rows, only one keeps its text. Null, empty and short texts are unchanged.
    `bucket_suffixes` and `block_bytes` bound per-task memory and do not affect the result.
    """
    blocks = Blocks.of(docs, block_bytes)
    return blocks.annotate(
        _find_duplicate_spans(blocks, min_length, bucket_suffixes),
        _remove_byte_spans,
        _RESULT_SCHEMA,
    )


def remove_duplicate_spans(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove duplicate spans from `text` and drop documents that become empty as a result.

    Partial multi-byte characters at span boundaries are also removed. Texts without duplicates (including nulls)
    and all other columns are unchanged.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        blocks = Blocks.of(df)
        spans = _find_duplicate_spans(blocks, min_length, SUFFIXES_PER_BUCKET)
        return blocks.annotate(
            spans, _remove_text_spans, "text string, is_left boolean"
        ).where("is_left")

    return apply_preserving_columns(docs, deduplicate)


def _find_duplicate_spans(
    blocks: Blocks, min_length: int, bucket_suffixes: int
) -> DataFrame:
    """Return the byte spans (`start`, `end`) to remove from each `block`. Spans may overlap."""
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    n_buckets = blocks.total_bytes // bucket_suffixes + 1
    skew_limit = max(bucket_suffixes // min_length, 2)
    anchor_counts = aggregate_corpus_counts(
        blocks, lambda docs: [_Runs.of(docs, min_length).tally()], key_bits=32
    )
    segments = blocks.map_with(
        anchor_counts,
        lambda block, docs, counts: _build_candidate_segments(
            block, docs, decode_global_counts(counts), min_length, n_buckets, skew_limit
        ),
        _SEGMENTS_SCHEMA,
    )

    # Salt hot suffixes to limit skew. The earliest occurrence in each salted group advances to the next round.
    spans, n_salts = None, blocks.count
    while spans is None or n_salts > 1:
        n_salts = -(-max(n_salts, 1) // skew_limit)
        salt = when(col("crowded"), pmod(xxhash64("block"), lit(n_salts))).otherwise(0)
        results = store(
            segments.withColumn("group", (col("bucket") + salt) % n_buckets)
            .groupBy("group")
            .applyInArrow(
                lambda bucket: _find_bucket_duplicates(
                    bucket.drop_columns("group"), min_length
                ),
                _SEGMENTS_SCHEMA,
            )
        )
        matches = results.where(col("bytes").isNull()).select("block", "start", "end")
        spans = matches if spans is None else spans.union(matches)
        segments = results.where(col("bytes").isNotNull())
    return spans


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Return the order and LCPs with predecessors."""
    suffixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    lcp = np.zeros(len(order), np.int32)
    for batch_start in range(1, len(order), _STRIDE):
        batch = suffixes[order[batch_start - 1 : batch_start + _STRIDE]]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :depth])
        lcp[batch_start : batch_start + _STRIDE] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Compute the LPF array in suffix order from suffix positions and LCPs. Values below `min_length` become 0."""
    lcp = np.where(lcp >= min_length, lcp, 0)
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    nearest = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        nearest[active] = nearest[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths


class _Runs(NamedTuple):
    """A block's text bytes and its runs of adjacent suffixes that share the same anchor occurrence."""

    data: np.ndarray
    offsets: np.ndarray
    depth: int
    anchors: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, depth: int) -> "_Runs":
        data, offsets = arrays.text_bytes(docs["text"])
        anchors, bounds = _anchor_runs(data, depth)
        # Runs span the concatenated texts, so exclude suffixes with fewer than `depth` bytes left in their document.
        long_enough = np.diff(offsets) >= depth
        valid_starts = offsets[:-1][long_enough]
        valid_ends = offsets[1:][long_enough] - depth + 1
        first_run = np.searchsorted(bounds, valid_starts, "right") - 1
        run_count = np.searchsorted(bounds, valid_ends) - first_run
        runs = arrays.ranges(first_run, run_count)
        starts = np.maximum(bounds[runs], np.repeat(valid_starts, run_count))
        ends = np.minimum(bounds[runs + 1], np.repeat(valid_ends, run_count))
        return cls(data, offsets, depth, anchors[runs], starts, ends - starts)

    def tally(self) -> KeyCounts:
        """Count distinct segments per anchor, with a minimum of 2 for any anchor that repeats."""
        keys, key_idx, counts = np.unique(
            self.anchors, return_inverse=True, return_counts=True
        )
        distinct_counts = np.zeros(len(keys), np.int64)
        for runs in _split_into_batches(np.flatnonzero(counts[key_idx] > 1)):
            hashes = arrays.hash_slices(
                self.data, self.starts[runs], self.suffixes[runs] + self.depth - 1
            )
            np.add.at(
                distinct_counts,
                key_idx[runs[np.unique(hashes, return_index=True)[1]]],
                1,
            )
        return keys, np.maximum(distinct_counts, np.minimum(counts, 2))


def _anchor_runs(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes of at least `depth` bytes into runs by anchor. Return the anchor hashes and run offsets."""
    anchor_length = (depth + 1) // 2
    n_suffixes = max(len(data) - depth + 1, 0)
    step = min(anchor_length, 8)
    windows = arrays.uint64_windows(data)
    position_bits = np.uint64((_STRIDE + depth).bit_length())
    positions, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch_start in range(0, n_suffixes, _STRIDE):
        batch_end = min(batch_start + _STRIDE, n_suffixes) + depth - step
        hashes = arrays.mix64(
            windows[batch_start:batch_end] << np.uint64(64 - 8 * step)
        )
        width = step
        while shift := min(width, anchor_length - width):
            hashes = (
                hashes[:-shift] * (arrays.GOLDEN_RATIO_64 + np.uint64(2 * width))
                + hashes[shift:]
            )
            width += shift
        # Pack the position into the low bits so each window's minimum hash also encodes its location.
        minima = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = anchor_length
        while shift := min(width - anchor_length + 1, depth - width):
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        changes = arrays.run_offsets(minima)[:-1]
        positions.append(
            batch_start
            + (minima[changes] % (np.uint64(1) << position_bits)).astype(np.int64)
        )
        starts.append(batch_start + changes)
    positions, starts = np.concatenate(positions), np.concatenate(starts)
    run_idx = arrays.run_offsets(positions)[:-1]
    anchors = [
        arrays.hash_slices(data, batch, np.full(len(batch), anchor_length))
        for batch in _split_into_batches(positions[run_idx])
    ]
    return np.concatenate(anchors), np.append(starts[run_idx], n_suffixes)


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.array_split(values, len(values) // _SEGMENT_BATCH_SIZE + 1)


def _build_candidate_segments(
    block: int,
    docs: pa.Table,
    counts: np.ndarray,
    depth: int,
    n_buckets: int,
    skew_limit: int,
) -> pa.Table:
    """Return a block's segments with repeated anchors. Later identical segments are marked as duplicates locally.

    An anchor in more than `skew_limit` segments (e.g. in a very common line) is a hot key that would overload its
    bucket. Its suffixes are shuffled individually instead, bucketed by a hash of all `depth` bytes.
    """
    runs = _Runs.of(docs, depth)
    counts = counts[np.unique(runs.anchors, return_inverse=True)[1]]
    tie_breaks = arrays.hash_slices(
        runs.data, runs.offsets[:-1], np.diff(runs.offsets)
    ).astype(np.int32)
    doc_ranks = np.argsort(_corpus_order(docs["doc_id"], tie_breaks))
    run_rows = np.searchsorted(runs.offsets, runs.starts, "right") - 1
    candidates = np.flatnonzero(counts > 1)
    candidates = candidates[np.argsort(doc_ranks[run_rows[candidates]], kind="stable")]
    n_segments = np.where(counts > skew_limit, runs.suffixes, 1)

    tables = []
    duplicate_spans = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for batch_slice in arrays.slices_by_size(
        n_segments[candidates], _SEGMENT_BATCH_SIZE
    ):
        batch = candidates[batch_slice]
        run_idx = np.repeat(batch, n_segments[batch])
        starts = arrays.ranges(runs.starts[batch], n_segments[batch])
        is_hot = counts[run_idx] > skew_limit
        ends = starts + depth + np.where(is_hot, 0, runs.suffixes[run_idx] - 1)
        encoded = _extract_byte_slices(runs.data, starts, ends).dictionary_encode()
        is_first = np.zeros(len(starts), bool)
        is_first[np.unique(encoded.indices, return_index=True)[1]] = True
        duplicate_spans.append(_merge_spans(starts[~is_first], ends[~is_first]))

        run_idx = run_idx[is_first]
        starts = starts[is_first]
        ends = ends[is_first]
        is_hot = is_hot[is_first]
        keys = runs.anchors[run_idx]
        keys[is_hot] = arrays.hash_slices(
            runs.data, starts[is_hot], np.full(is_hot.sum(), depth)
        )
        payload = {
            "crowded": is_hot,
            "doc_id": docs["doc_id"].take(run_rows[run_idx]),
            "tie": tie_breaks[run_rows[run_idx]],
        }
        tables.append(
            _build_segment_table(
                block,
                starts,
                ends,
                keys % np.uint64(n_buckets),
                **payload,
                bytes=encoded.dictionary,
            )
        )
    starts, ends = _merge_spans(*map(np.concatenate, zip(*duplicate_spans)))
    return pa.concat_tables(
        [
            *tables,
            _build_segment_table(
                block, starts, ends, arrays.mix64(starts + block) % np.uint64(n_buckets)
            ),
        ]
    )


def _find_bucket_duplicates(bucket: pa.Table, depth: int) -> pa.Table:
    """Return a bucket's duplicate spans, plus the first occurrence of each hot suffix."""
    is_pending = bucket["bytes"].is_valid().to_numpy()
    confirmed, segments = bucket.filter(~is_pending), bucket.filter(is_pending)
    if not len(segments):
        return confirmed
    tie_breaks, blocks, starts = (
        segments[name].to_numpy() for name in ("tie", "block", "start")
    )
    segment_order = _corpus_order(segments["doc_id"], tie_breaks, blocks, starts)
    segments, blocks, starts = (
        segments.take(segment_order),
        blocks[segment_order],
        starts[segment_order],
    )

    data, offsets = arrays.text_bytes(segments["bytes"])
    positions = arrays.ranges(offsets[:-1], np.diff(offsets) - depth + 1)
    suffix_order, lcp = build_suffix_array(data, positions, depth)
    is_dup = np.zeros(len(data), bool)
    is_dup[positions[suffix_order]] = (
        longest_previous_factors(suffix_order, lcp, depth) >= depth
    )

    extends_run = is_dup & np.roll(is_dup, 1)
    extends_run[offsets[:-1]] = False
    first_pos = np.flatnonzero(is_dup & ~extends_run)
    last_pos = np.flatnonzero(is_dup & ~np.roll(extends_run, -1))
    segment_idx = np.searchsorted(offsets, first_pos, "right") - 1
    shift = starts[segment_idx] - offsets[segment_idx]
    spans = _build_segment_table(
        blocks[segment_idx], first_pos + shift, last_pos + depth + shift, 0
    )
    first_occurrences = segments.filter(
        segments["crowded"].to_numpy() & ~is_dup[offsets[:-1]]
    )
    return pa.concat_tables([confirmed, spans, first_occurrences])


def _remove_byte_spans(docs: pa.Table, spans: pa.Table) -> Columns:
    data, offsets = arrays.text_bytes(docs["text"])
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    # Offset spans by their row index so they cannot merge across document boundaries.
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = _merge_spans(starts + rows, ends + rows, touching=True)
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    rows = arrays.row_numbers(span_offsets)
    starts, ends = starts - rows, ends - rows

    run_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "removed": arrays.list_array(removed_spans, span_offsets),
        "kept": arrays.binary_array(
            kept_bytes, offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _remove_text_spans(docs: pa.Table, spans: pa.Table) -> Columns:
    """Remove spans and decode each remaining fragment separately, so partial characters cannot form a new one."""

    def drop_partial_chars(
        kept_bytes: bytes, removed_spans: list[dict[str, int]]
    ) -> bytes:
        removed_totals = accumulate(
            span["end"] - span["start"] for span in removed_spans
        )
        bounds = [
            0,
            *(
                span["end"] - n_removed
                for span, n_removed in zip(removed_spans, removed_totals)
            ),
            len(kept_bytes),
        ]
        return "".join(
            kept_bytes[start:end].decode(errors="ignore")
            for start, end in pairwise(bounds)
        ).encode()

    deduped = _remove_byte_spans(docs, spans)
    texts = list(
        map(
            drop_partial_chars,
            deduped["kept"].to_pylist(),
            deduped["removed"].to_pylist(),
        )
    )
    keep_mask = (deduped["n_bytes"] == 0) | np.array(list(map(bool, texts)))
    return {
        "text": pa.array(texts, pa.string(), mask=docs["text"].is_null().to_numpy()),
        "is_left": keep_mask,
    }


def _corpus_order(doc_ids: pa.ChunkedArray, *tie_breaks: np.ndarray) -> np.ndarray:
    return np.lexsort(
        [
            *reversed(tie_breaks),
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(),
        ]
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, touching: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. If `touching` is true, also merge adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1] + touching
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    lengths = ends - starts
    max_length = lengths.max()
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )[starts]
    return arrays.binary_array(
        windows[np.arange(max_length) < lengths[:, None]],
        arrays.lengths_to_offsets(lengths),
    )


def _build_segment_table(
    block: int | np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    bucket: int | np.ndarray,
    **payload: object,
) -> pa.Table:
    span_columns = {"block": block, "start": starts, "end": ends, "bucket": bucket}
    payload_types = {
        "crowded": pa.bool_(),
        "doc_id": pa.int64(),
        "tie": pa.int32(),
        "bytes": pa.binary(),
    }
    return pa.table(
        {
            name: np.broadcast_to(values, starts.shape).astype(np.int64)
            for name, values in span_columns.items()
        }
        | (
            payload
            or {
                name: pa.nulls(len(starts), dtype)
                for name, dtype in payload_types.items()
            }
        )
    )
