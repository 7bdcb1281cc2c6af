"""Tests for sequence packing: the local search in isolation, and the round trip from texts to sequences."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    refine_packing,
    pack_pieces,
)
from showloom.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import sort_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    table,
)


def fills(bins, lengths):
    return np.array([lengths[item_indices].sum() for item_indices in bins])


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(values):
    lengths = np.array(values, np.int64)
    initial_bins = best_fit_decreasing(lengths, 30)
    refined_bins = refine_packing(initial_bins, lengths, 30)
    assert sorted(sum(refined_bins, [])) == list(range(len(values)))
    assert all(0 < load <= 30 for load in fills(refined_bins, lengths))
    assert len(refined_bins) <= len(initial_bins)
    assert (fills(refined_bins, lengths) ** 2).sum() >= (
        fills(initial_bins, lengths) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("values", "capacity", "greedy", "best"),
    [
        ([5, 4, 4, 3, 2, 2], 10, 3, 2),
        ([4, 4, 3, 3, 3, 3] * 30, 10, 70, 60),
        ([3, 3, 2, 2, 2, 2], 7, 3, 2),
    ],
)
def test_local_search_uses_fewer_bins_than_best_fit(values, capacity, greedy, best):
    lengths = np.array(values)
    initial_bins = best_fit_decreasing(lengths, capacity)
    assert (
        len(initial_bins),
        len(refine_packing(initial_bins, lengths, capacity)),
    ) == (greedy, best)


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_fit_decreasing(np.array([3, length]), 10)


def test_duplicate_rows_are_distributed_across_pools(spark):
    packed_rows = pack_pieces(
        table(spark, [(1, 5)] * 1000, "doc_id long, length long"),
        capacity=20,
        pool_pieces=100,
    ).collect()
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 1000
    assert len({row.sequence_id for row in packed_rows}) <= 250 + 11


def test_sequences_preserve_all_document_tokens(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, generate_text(n, n % 70)) for n in range(20, 400)),
    ]
    rows += [(500, "a " * 255), (501, "a " * 256)]
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, rows), path, end_id=1, capacity=256
        ),
        256,
        pool_pieces=400,
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        actual.append(
            (
                row.doc_id,
                row.piece,
                row.start,
                sequences[row.sequence_id][row.offset :][: row.length],
            )
        )
    assert sort_rows(actual) == sort_rows(expected)
    assert max(sequence_lengths.values()) <= 256
    assert len(sequences) <= sum(sequence_lengths.values()) / 256 * 1.02
