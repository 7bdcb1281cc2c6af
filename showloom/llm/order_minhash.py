"""Order MinHash: locality-sensitive document fingerprints for edit distance.

Standard MinHash treats a text as a set, so it ignores repetition and reordering. Here every k-mer is tagged with its
occurrence number, each hash function selects the few smallest, and the selected k-mers are hashed in the order
they appear in the text (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance", 2019). Two texts match on a tuple only if they contain its k-mers in the same order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, length, lit, sequence, substring

from showloom.llm.arrays import GOLDEN_RATIO_64, hash_windows, mix64, run_offsets
from showloom.llm.frames import Columns, make_text_udf

# A fingerprint stores 32 bits of each tuple's hash as hexadecimal digits.
_TUPLE_DIGITS = 8

# Number of k-mers ranked per chunk, sized to keep the working matrix in the CPU cache.
_STRIDE = 2048


@dataclass(frozen=True)
class OrderMinHash:
    """Build fingerprints of `tuples` tuples, each containing `tuple_size` k-mers of `kmer_length` code points."""

    kmer_length: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    def signature(self, text: str) -> np.ndarray:
        """Return the signature of a text as one hash per tuple."""
        kmers = self.kmers(text)
        selected_positions = np.sort(
            self.smallest(
                mix64(kmers + GOLDEN_RATIO_64 * _occurrence_numbers(kmers)).astype(
                    np.uint32
                )
            ),
            axis=1,
        )
        hashes = np.zeros(self.tuples, np.uint64)
        for positions in selected_positions.T:
            hashes = mix64(hashes) + kmers[positions]
        return hashes.astype(np.uint32)

    def kmers(self, text: str) -> np.ndarray:
        """Return the hash of the k-mer at each position."""
        code_points = np.zeros(
            max(len(text), self.kmer_length + self.tuple_size - 1), np.uint64
        )
        code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        return hash_windows(code_points, self.kmer_length)

    def multipliers(self) -> np.ndarray:
        """Return one multiplier per hash function. Each is odd, so it permutes the 32-bit integers."""
        return mix64(np.arange(self.tuples) + self.seed * self.tuples).astype(
            np.uint32
        ) | np.uint32(1)

    def smallest(self, elements: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` lowest-ranked elements for each hash function."""
        multipliers = self.multipliers()[:, None]
        hash_indexes = np.arange(self.tuples)
        candidates = []
        for start in range(0, len(elements), _STRIDE):
            ranks = multipliers * elements[start : start + _STRIDE]
            for _ in range(min(self.tuple_size, ranks.shape[1])):
                min_positions = ranks.argmin(axis=1)
                ranks[hash_indexes, min_positions] = 0xFFFFFFFF
                candidates.append(start + min_positions)
        candidates = np.column_stack(candidates)
        bottom_k = np.argsort(
            multipliers * elements[candidates], axis=1, kind="stable"
        )[:, : self.tuple_size]
        return candidates[hash_indexes[:, None], bottom_k]


def compute_fingerprint(text: Column, sketch: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the fingerprint of each full text as a hex string. Identical texts have identical fingerprints.

    Null is treated as an empty text. A text that is too short for one tuple is padded, so it matches only itself.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                sketch.signature(text).astype(">u4").tobytes().hex()
                for text in texts.to_pylist()
            ]
        }

    return make_text_udf(fingerprint_batch, "fingerprint string")(text)["fingerprint"]


def with_fingerprints(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`."""
    return docs.withColumn("fingerprint", compute_fingerprint(col("text"), sketch))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints, from 0 to 1, or null if either is null."""
    # Slicing binary takes constant time, whereas slicing a string has to scan its characters.
    left, right = left.cast("binary"), right.cast("binary")
    starts = sequence(lit(1), length(left), lit(_TUPLE_DIGITS))
    matches = F.filter(
        starts,
        lambda start: substring(left, start, _TUPLE_DIGITS)
        == substring(right, start, _TUPLE_DIGITS),
    )
    return array_size(matches) * _TUPLE_DIGITS / length(right)


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    """Count earlier occurrences of the k-mer at each position, by sorting with the position in the low bits."""
    position_bits = np.uint64(len(kmers).bit_length())
    positions = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers << position_bits | positions)
    run_bounds = run_offsets(sorted_keys >> position_bits)
    occurrences = np.empty(len(kmers), np.uint64)
    run_starts = np.repeat(positions[run_bounds[:-1]], np.diff(run_bounds))
    occurrences[
        (sorted_keys & (np.uint64(1) << position_bits) - np.uint64(1)).view(np.int64)
    ] = (positions - run_starts)
    return occurrences
