"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showloom.llm.jaccard_join import JaccardJoin, remove_near_duplicates
from showloom.llm.prefix_filters import Threshold, find_similar_pairs
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    tokenize_words,
)


def shingles(text, width):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    }


def brute_force_groups(rows, width=5, percent=80):
    sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in similar_pairs(sets, percent):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = [
        [doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label]
        for label in labels
    ]
    return sort_rows(
        (doc_id, len(shingle_set), min(set(ids) - {None}, default=None), len(ids))
        for (doc_id, _), shingle_set, ids in zip(rows, sets, groups)
    )


def generate_near_duplicates(seed):
    """Generate documents by lightly editing and truncating a few base texts, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + i, rng.choice([12, 60, 120])) for i in range(6)]
    while len(texts) < 300:
        words = replace_random_words(
            rng.choice(texts), len(texts), rng.randrange(3)
        ).split(" ")
        texts.append(" ".join(words[rng.randrange(len(words) // 10 + 1) :]))
    return list(zip(rng.sample(range(100, 999), 300), texts))


def collect_groups(join):
    return collect_sorted(
        join.groups(), "doc_id", "n_shingles", "component_id", "group_size"
    )


def sets_to_arrow_table(sets):
    tokens = pa.array(map(sorted, sets), pa.list_(pa.int64()))
    return pa.table(
        {
            "set_id": np.arange(len(sets)),
            "size": [len(token_set) for token_set in sets],
            "tokens": tokens,
        }
    )


def any_pair(_, others):
    return np.ones(len(others), bool)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=20),
    st.sampled_from([30, 50, 80, 100]),
)
def test_prefix_filters_return_each_similar_pair_exactly_once(sets, percent):
    sets.sort(key=len)
    edges = find_similar_pairs(
        sets_to_arrow_table(sets), Threshold.of(percent / 100), None, any_pair
    )
    assert sorted(zip(edges["right"].to_pylist(), edges["left"].to_pylist())) == sorted(
        similar_pairs(sets, percent)
    )


def test_near_duplicate_group_yields_only_spanning_tree_edges():
    sets = [set(range(100)) - {i} for i in range(100)]
    assert (
        len(
            find_similar_pairs(
                sets_to_arrow_table(sets), Threshold.of(0.8), np.arange(100), any_pair
            )
        )
        == 99
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "ONE"),
        (10, "one two"),
        # A document with 100 shingles, followed by subsets of 80 and 79.
        (20, " ".join(words)),
        (21, "\n".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    actual = collect_groups(JaccardJoin(create_documents_df(spark, rows)))
    assert actual == brute_force_groups(rows)
    assert {(21, 80, 20, 2), (22, 79, 22, 1), (3, 0, 3, 1), (None, 1, 4, 2)} <= set(
        actual
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 90)])
def test_groups_and_pairs_match_brute_force_with_small_cells(
    spark, as_if_large, width, percent
):
    rows = generate_near_duplicates(width)
    join = JaccardJoin(
        create_documents_df(spark, rows),
        width,
        percent / 100,
        cell_tokens=600,
        block_bytes=20_000,
    )
    assert collect_groups(join) == brute_force_groups(rows, width, percent)

    set_ids = dict(join.members().collect())
    pairs = similar_pairs([shingles(text, width) for _, text in rows], percent)
    expected = {
        tuple(sorted([set_ids[rows[i][0]], set_ids[rows[j][0]]])) for i, j in pairs
    }
    actual = sorted(
        tuple(sorted(pair)) for pair in join.pairs().select("left", "right").collect()
    )
    assert actual == sorted(pair for pair in expected if pair[0] != pair[1])


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    assert collect_sorted(remove_near_duplicates(create_documents_df(spark, rows))) == [
        rows[1],
        (7, None),
        (8, None),
    ]
