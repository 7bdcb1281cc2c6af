"""Tests for word splitting, document blocks and corpus-wide counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from showloom.llm.arrays import distinct, row_sums, stable_argsort
from showloom.llm.blocks import Blocks
from showloom.llm.counts import aggregate_corpus_counts, decode_global_counts
from showloom.llm.words import split_normalized_words, split_words
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb\0é \n ", max_size=40), max_size=6),
    st.integers(0, 2),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, offset):
    actual = split_words(pa.array(texts, pa.string())[offset:])
    expected = [tokenize_words(text) for text in texts[offset:]]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(2**63, 2**63 + 5)))
def test_stable_argsort_and_distinct_match_numpy(numbers):
    values = np.array(numbers, np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
    assert all(
        map(np.array_equal, distinct(values), np.unique(values, return_inverse=True))
    )


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [text for _, text in EDGE_CASE_DOCUMENTS]]
)
def test_stem_length_is_measured_in_characters(texts):
    truncated = [" ".join(word[:4] for word in tokenize_words(text)) for text in texts]
    stems = split_words(pa.array(texts, pa.string())).stems(4)
    assert (
        stems.tolist() == split_words(pa.array(truncated, pa.string())).hashes.tolist()
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(
        pa.array(["«Été», dit-il… “Oui”!", "été dit il oui"])
    )
    assert words.offsets.tolist() == [0, 4, 8]
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_block_size_is_bounded_when_all_rows_are_duplicates(spark):
    blocks = Blocks.of(
        create_documents_df(spark, [(1, "y" * 936)] * 300), block_bytes=10_000
    )
    sizes_df = blocks.map(
        lambda _, docs: pa.table({"documents": [len(docs)]}), "documents long"
    )
    assert tuple(sizes_df.agg(F.max("documents"), F.sum("documents")).first()) == (
        10,
        300,
    )


@pytest.mark.parametrize("fan_out", [4, 1024])
def test_every_block_receives_global_counts(spark, fan_out):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((seed, generate_text(seed, 100)) for seed in range(100, 200)),
    ]
    blocks = Blocks.of(create_documents_df(spark, rows), block_bytes=12_000)

    def count_words(docs):
        return [np.unique(split_words(docs["text"]).hashes, return_counts=True)]

    def compute_weights(docs, encoded_counts):
        words = split_words(docs["text"])
        return {
            "weight": row_sums(
                decode_global_counts(encoded_counts)[
                    np.unique(words.hashes, return_inverse=True)[1]
                ],
                words.offsets,
            )
        }

    counts_df = aggregate_corpus_counts(
        blocks, count_words, key_bits=48, fan_out=fan_out
    )
    word_counts = Counter(word for _, text in rows for word in tokenize_words(text))
    expected = [
        (doc_id, text, sum(map(word_counts.get, tokenize_words(text))))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        blocks.annotate(counts_df, compute_weights, "weight long")
    ) == sort_rows(expected)
    assert tuple(counts_df.agg(F.sum("total"), F.sum("distinct_keys")).first()) == (
        word_counts.total(),
        len(word_counts),
    )
