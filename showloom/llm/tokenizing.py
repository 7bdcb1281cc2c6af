"""Encode text using a tokenizer file from the `tokenizers` library.

The library spends most of its time re-encoding repeated words. If a tokenizer is known never to merge across word
boundaries, texts are split at those boundaries and each distinct piece is encoded once per worker. The token ids
are identical to those from encoding the full text.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from showloom.llm import arrays

# Tokenizer steps that process each side of a word boundary independently. The pattern is the standard split into
# contractions, letters, single digits and other symbols.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# In UTF-8, whitespace starts with a byte up to 0x20 or with one of these lead bytes.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ENDS_WORD = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_VISIBLE = np.isin(np.arange(256), range(0x21, 0x7F))
_MARKS = b".,;:!?"
_IS_BOUNDARY_CANDIDATE = bytes(byte in b" \n" + _MARKS for byte in range(256))

# Bytes of text to encode per batch.
SLICE_BYTES = 3 << 20

_MAX_CACHED_PIECES = 1_500_000

# Code points below this cover the Latin, Greek and Cyrillic letters, none of which combines with adjacent letters.
_SIMPLE_LETTERS_END = 0x530


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_shared_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that encodes texts as a ragged array of little-endian 32-bit token ids.

    Appends `end_id` to each text and adds no other special tokens. Null text is treated as empty.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    # Workers retain broadcast values between tasks, so storing the encoder there preserves its cache.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        token_ids, offsets = broadcast_state.value["encoder"].encode(texts)
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    return encode


class Encoder:
    """A tokenizer with a bounded cache of token ids, keyed by the 64-bit hash of each text piece."""

    def __init__(
        self, definition: str, cached_pieces: int = _MAX_CACHED_PIECES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = (
            _spelling(self._tokenizer)
            if _respects_word_boundaries(json.loads(definition))
            else None
        )
        self._cached_pieces = cached_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of token ids."""
        if self._spelling is None:
            id_lists = [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return arrays.list_values(pa.array(id_lists, pa.list_(pa.int32())))

        data, text_offsets = arrays.text_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = arrays.binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._starts[cache_indices][piece_indices]
        lengths = self._lengths[cache_indices][piece_indices]
        offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return self._ids[arrays.ranges(starts, lengths)], offsets

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and inserting any cache misses."""
        if (
            len(self._keys) > self._cached_pieces
            or len(self._ids) > 8 * self._cached_pieces
        ):
            self._forget()
        data, offsets = arrays.text_bytes(pieces)
        keys = arrays.hash_slices(data, offsets[:-1], np.diff(offsets))
        sort_order = np.argsort(keys)
        positions = np.searchsorted(self._keys, keys[sort_order])
        is_miss = self._keys[positions] != keys[sort_order]
        miss_indices = sort_order[is_miss]

        token_ids, offsets = arrays.list_values(
            self._encode_pieces(pieces.take(miss_indices).cast(pa.string()))
        )
        self._keys = np.insert(self._keys, positions[is_miss], keys[miss_indices])
        self._starts = np.insert(
            self._starts, positions[is_miss], len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, positions[is_miss], np.diff(offsets))
        self._ids = np.append(self._ids, token_ids)

        cache_indices = np.empty_like(positions)
        cache_indices[sort_order] = positions + np.cumsum(is_miss) - is_miss
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Words made up of known letters skip pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        char_map = self._spelling
        word_mask = pc.match_substring_regex(
            pieces, rf"\A ?[{''.join(map(chr, char_map)).strip()}]+\z"
        )
        id_lists = (
            (
                [token.id for token in tokenize(piece.translate(char_map))]
                if is_word
                else encode(piece, add_special_tokens=False).ids
            )
            for piece, is_word in zip(
                pieces.to_numpy(False), word_mask.to_numpy(False).tolist()
            )
        )
        return pa.array(id_lists, pa.list_(pa.int32()), size=len(pieces))

    def _forget(self) -> None:
        """Reset the cache to one empty sentinel entry with the maximum key, which keeps searches in bounds."""
        self._keys = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._lengths, self._ids = (
            np.zeros(1, np.int32),
            np.zeros(1, np.int32),
            np.zeros(0, "<i4"),
        )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a word's leading space and each letter within a word to their normalized, pre-tokenized forms."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    probes = {
        code: pre_tokenize(f"x{chr(code)}x")
        for code in range(_SIMPLE_LETTERS_END)
        if chr(code).isalpha()
    }
    letter_map = {
        code: words[0][1:-1] for code, words in probes.items() if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" x")[0][:-1], **letter_map}


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points over all byte offsets, including the end offset.

    Text can be split before a word's leading space, between a word and the following punctuation or newline, and
    after a single newline.
    """
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(_IS_BOUNDARY_CANDIDATE), bool)
        )
        + 1
    )
    before = data[candidates - 1]
    current = data[candidates]
    after = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        current == ord(" "), _STARTS_WORD[after], _ENDS_WORD[before]
    )
    newlines = np.flatnonzero(current == ord("\n"))
    is_boundary[
        candidates[
            newlines[_IS_VISIBLE[before[newlines]] & _STARTS_WORD[after[newlines]]]
        ]
        + 1
    ] = True
    return is_boundary


def _respects_word_boundaries(definition: dict) -> bool:
    """Check whether the tokenizer configuration is known to encode each piece of a text independently."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def needs_context(token: dict) -> bool:
        splits = _find_word_boundaries(
            np.frombuffer(f"a{token['content']}a".encode(), np.uint8)
        )[2:-2]
        return (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or any(splits)
        )

    normalizers = get_steps("normalizer", "normalizers")
    splitters = get_steps("pre_tokenizer", "pretokenizers")
    last = {"use_regex": True, **splitters[-1]} if splitters else {}
    if (
        last.get("type") != "ByteLevel"
        or last["add_prefix_space"]
        or definition["model"].get("dropout")
    ):
        return False
    if any(map(needs_context, definition.get("added_tokens", []))):
        return False
    if splitters[0] == _WORD_PRE_TOKENIZER:
        return (
            len(splitters) == 2
            and not last["use_regex"]
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        )
    return len(splitters) == 1 and last["use_regex"] and not normalizers
