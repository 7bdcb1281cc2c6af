"""Test suffix-array deduplication against a brute-force substring search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showloom.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeats,
    build_suffix_array,
    remove_duplicate_spans,
)
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text


def brute_force_dedup(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return sort_rows(results)


def collect_results(result_df):
    rows = result_df.collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    starts = np.arange(len(values) - depth + 1)
    suffix_array, lcp = build_suffix_array(np.array(values, np.uint8), starts, depth)
    expected = [
        max(
            [
                n
                for n in range(depth + 1)
                for j in range(i)
                if values[i : i + n] == values[j : j + n]
            ],
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    passage = generate_text(1, 60)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (30, f"{generate_text(2, 20)} {passage} {generate_text(3, 20)} {passage}"),
        (20, f"{generate_text(4, 5000)} {passage}"),
        (None, passage),
        # Both halves of a 100-byte string, then the full string: matches must not cross document boundaries.
        (40, "p" * 50),
        (41, "q" * 50),
        (42, "p" * 50 + "q" * 50),
        (43, "p" * 50 + "q" * 49),
        (44, "p" * 50 + "q" * 50),
        (45, "p" * 50 + "q" * 50),
        (50, "z" * 101),
        (51, "ab" * 40_000),
    ]
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows))
    ) == brute_force_dedup(rows, 100)


@pytest.mark.parametrize("length", [1, 7, 24])
def test_small_blocks_and_skewed_anchors_do_not_affect_results(spark, length):
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("abcé", k=rng.randrange(40)))

    rows = [
        (doc_id, f"{generate_noise()}a line that all of them have{generate_noise()}")
        for doc_id in rng.sample(range(999), 300)
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows),
        length,
        bucket_suffixes=6 * length + 20,
        block_bytes=1500,
    )
    assert collect_results(result_df) == brute_force_dedup(rows, length)


def test_span_removal_respects_character_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    passage = generate_text(1, 30)
    # The two characters after the passage share their first UTF-8 byte, and the two before it share their last.
    rows = [
        (1, f"é{passage}é"),
        (2, f"A©{passage}èB"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted(remove_duplicate_spans(create_documents_df(spark, rows))) == [
        rows[0],
        (2, "AB"),
        (4, None),
        (5, ""),
    ]
