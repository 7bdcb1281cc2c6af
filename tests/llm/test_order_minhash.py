"""Tests for Order MinHash against a reference implementation, and for its sensitivity to edits."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from showloom.llm.arrays import GOLDEN_RATIO_64, mix64
from showloom.llm.order_minhash import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
)

HIGH_PRECISION_SKETCH = OrderMinHash(tuples=1000)


def reference_signature(text, sketch):
    kmers = sketch.kmers(text)
    kmer_counts = Counter()
    occurrence_indices = []
    for position in range(len(kmers)):
        kmer = text[position : position + sketch.kmer_length]
        occurrence_indices.append(kmer_counts[kmer])
        kmer_counts[kmer] += 1
    elements = mix64(
        kmers + GOLDEN_RATIO_64 * np.array(occurrence_indices, np.uint64)
    ).tolist()
    signature = []
    for multiplier in sketch.multipliers().tolist():
        ranked = sorted(
            range(len(kmers)),
            key=lambda position: elements[position] * multiplier % 2**32,
        )
        tuple_hash = np.zeros(1, np.uint64)
        for position in sorted(ranked[: sketch.tuple_size]):
            tuple_hash = mix64(tuple_hash) + kmers[position]
        signature.append(int(tuple_hash[0]) % 2**32)
    return signature


def signature_similarity(left, right, sketch=HIGH_PRECISION_SKETCH):
    return (sketch.signature(left) == sketch.signature(right)).mean()


@pytest.mark.parametrize(
    "text",
    ["", "é", "ab" * 50, generate_text(1, 900), generate_text(2, 400)[:2052]],
    ids=len,
)
def test_signatures_match_reference_implementation(text):
    sketch = OrderMinHash(kmer_length=4, tuple_size=3, tuples=16)
    assert sketch.signature(text).tolist() == reference_signature(text, sketch)


def test_similarity_decreases_with_more_edits():
    text = generate_text(1, 400)
    similarities = [
        signature_similarity(text, replace_random_words(text, 1, num_edits))
        for num_edits in (0, 5, 25, 100, 400)
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.85 and similarities[-1] < 0.01


def test_similarity_is_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    assert (
        signature_similarity(
            first + second, second + first, OrderMinHash(tuple_size=1, tuples=1000)
        )
        > 0.98
    )
    assert signature_similarity(first + second, second + first) == pytest.approx(
        0.5, abs=0.06
    )
    assert signature_similarity(first * 2, first * 4) < 0.3


def test_only_equal_texts_have_equal_fingerprints(spark):
    rows = with_fingerprints(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (20, "\0"), (21, "one")])
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})
    assert {len(row.fingerprint) for row in rows} == {512}


def test_similarity_is_fraction_of_matching_tuples(spark):
    base, edited = "0" * 32, "0" * 15 + "1" + "0" * 16
    pairs_df = table(
        spark,
        [(base, base), (base, edited), (base, None), (None, base)],
        "one string, other string",
    )
    assert collect_sorted(
        pairs_df.select(fingerprint_similarity(col("one"), col("other")))
    ) == [(None,), (None,), (0.75,), (1.0,)]
