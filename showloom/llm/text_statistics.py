"""Language-agnostic text statistics that distinguish prose from tables, lists, noise and repetition."""

import string

import numpy as np
import pyarrow as pa

from showloom.llm import arrays
from showloom.llm.words import split_words

# Byte classes whose relative frequency is computed for each text.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_ends": b".!?",
    "pauses": b",;:'\"()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "long_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)

_SHORT_WORD, _LONG_WORD = 3, 20


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per full text and one column per entry in `STATISTICS`. Empty texts yield zeros.

    Ratios are square-root transformed to spread out small values.
    """
    data, offsets = arrays.text_bytes(texts)
    words = split_words(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    word_rows = arrays.row_numbers(words.offsets)

    def sum_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    def sqrt_ratio(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.sqrt(values / np.maximum(totals, 1))

    byte_counts = np.bincount(
        arrays.row_numbers(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    stats = {
        name: sqrt_ratio(byte_counts[:, list(chars)].sum(axis=1), n_bytes)
        for name, chars in _BYTE_CLASSES.items()
    }

    rows, counts = _count_hashes_per_row(words.hashes, word_rows)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, counts)
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    same_row = word_rows[2:] == word_rows[:-2]
    trigram_rows, trigram_counts = _count_hashes_per_row(
        arrays.hash_windows(words.hashes, 3)[same_row], word_rows[2:][same_row]
    )
    stats |= {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(
            sum_by_row(word_rows, words.lengths) / np.maximum(n_words, 1)
        ),
        "short_words": sqrt_ratio(
            sum_by_row(word_rows, words.lengths <= _SHORT_WORD), n_words
        ),
        "long_words": sqrt_ratio(
            sum_by_row(word_rows, words.lengths >= _LONG_WORD), n_words
        ),
        "doubled_words": sqrt_ratio(
            sum_by_row(word_rows[1:], repeats_previous), n_words
        ),
        "commonest_word": sqrt_ratio(top_word_counts, n_words),
        "repeated_words": sqrt_ratio(sum_by_row(rows, counts - 1), n_words),
        "repeated_triples": sqrt_ratio(
            sum_by_row(trigram_rows, trigram_counts - 1), n_words
        ),
    }

    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    ends = np.sort(np.append(offsets[1:], newlines))
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_rows = np.searchsorted(offsets, starts, "right") - 1
    n_lines = sum_by_row(line_rows)
    last_bytes = data[np.maximum(ends - 1 - (data[ends - 1] == ord("\r")), starts)]
    rows, counts = _count_hashes_per_row(
        arrays.hash_slices(data, starts, ends - starts), line_rows
    )
    stats |= {
        "log_line_length": np.log1p(n_bytes / np.maximum(n_lines, 1)),
        "repeated_lines": sqrt_ratio(sum_by_row(rows, counts - 1), n_lines),
        "unfinished_lines": sqrt_ratio(
            sum_by_row(line_rows, ~np.isin(last_bytes, list(b".!?\"'"))), n_lines
        ),
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _count_hashes_per_row(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    runs = arrays.run_offsets(keys)
    return keys[runs[:-1]] >> 40, np.diff(runs)
