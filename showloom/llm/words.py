"""Split batches of text into words, which downstream operators identify by their 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showloom.llm.arrays import hash_slices, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
_SPACE = ord(" ")

# Non-ASCII whitespace and punctuation from the Latin-1, General Punctuation and CJK punctuation blocks.
_OTHER_PUNCTUATION = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"


class Words(NamedTuple):
    """A ragged array of words with one row per text."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    # The underlying byte buffer and each word's start offset within it.
    data: np.ndarray
    starts: np.ndarray

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` characters of each word. Shorter words are hashed in full."""
        char_starts = np.flatnonzero(self.data & 0xC0 != 0x80)
        ends = char_starts.take(
            np.searchsorted(char_starts, self.starts) + prefix_length, mode="clip"
        )
        return hash_slices(
            self.data, self.starts, np.minimum(ends - self.starts, self.lengths)
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts into words on the separator bytes, lowercasing ASCII letters."""
    data, text_offsets = text_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        text_offsets,
        _SPACE,
    )
    boundaries = np.flatnonzero(np.diff(normalized != _SPACE)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return Words(
        hash_slices(normalized, starts, lengths), lengths, offsets, normalized, starts
    )


def split_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Apply Unicode lowercasing, then split texts into words on whitespace and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    return split_words(normalized, WHITE_SPACE + _PUNCTUATION)
