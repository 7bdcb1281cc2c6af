"""Tests for block-max WAND against exhaustive scoring, and for benchmark leak detection in synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_size, lit

from showloom.llm.arrays import lengths_to_offsets
from showloom.llm.decontamination import to_cloze_items, build_bm25_postings, find_leaks
from showloom.llm.wand import InvertedIndex
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(1001, 20)
ANSWER = generate_text(1002, 8)
LONG = generate_text(1003, 300)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG, None),
    (3, "Which river runs through the town of Norvale?", "Lune"),
    (4, None, None),
    (None, "", generate_text(1004, 15)),
]
CONTAMINATION_CASES = {
    100: (f"{generate_text(1, 500)} {QUESTION} {ANSWER} {generate_text(2, 500)}", [1]),
    101: (
        f"{generate_text(3, 20_000)} {QUESTION.replace('k', 'K').replace(' ', ', ')}?\nAnswer: {ANSWER}.",
        [1],
    ),
    102: (replace_random_words(f"{QUESTION} {ANSWER}", 5, 2), [1]),
    103: (
        f"{generate_text(4, 77)} {' '.join(LONG.split()[100:170])} {generate_text(5, 9)} {generate_text(1004, 15)}",
        [None, 2],
    ),
    104: ("Quiz. WHICH RIVER runs through the town of Norvale? The Lune!", [3]),
    # Reordered words and a short question without its answer do not count as leaks.
    105: (" ".join(sorted(f"{QUESTION} {ANSWER}".split())), []),
    106: ("Which river runs through the town of Norvale? Nobody knows.", []),
}


@pytest.mark.parametrize(
    ("entries", "threshold"), [(1, 10), (40, 60), (700, 1), (700, 150)]
)
def test_wand_matches_exhaustive_scoring(entries, threshold):
    rng = np.random.default_rng(entries)
    impacts = rng.integers(1, 60, (50, entries)) * (
        rng.random((50, entries)) < 1 / np.arange(1, 51)[:, None]
    )
    terms, entry_ids = np.nonzero(impacts)
    index = InvertedIndex.of(
        terms.astype(np.uint64), entry_ids, impacts[terms, entry_ids].astype(np.uint16)
    )
    queries = rng.random((200, len(index.terms))) < rng.random((200, 1))
    actual = index.search(
        np.nonzero(queries)[1], lengths_to_offsets(queries.sum(axis=1)), threshold
    )
    scores = queries @ impacts[index.terms]
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert expected and sorted(actual.tolist()) == expected


def test_impacts_are_proportional_to_bm25_weights(spark):
    chunks = [[1, 1, 2, 3], [1, 4], [1, 2, 5]]
    items_df = table(
        spark,
        [(0, n, words) for n, words in enumerate(chunks)],
        "shard int, item long, words array<long>",
    )
    weights = {}
    for term, term_freq in Counter(chunks[0]).items():
        doc_freq = sum(term in chunk for chunk in chunks)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        weights[term] = (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 4 / 3))
        )
    impacts = dict(
        build_bm25_postings(items_df, 32)
        .where("item = 0")
        .select("term", "impact")
        .collect()
    )
    for term, weight in weights.items():
        assert impacts[term] / sum(impacts.values()) == pytest.approx(
            weight / sum(weights.values()), abs=1e-4
        )


@pytest.mark.parametrize("shard_words", [150, 1_000_000])
def test_detects_injected_items_without_false_positives(spark, shard_words):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, text) for doc_id, (text, _) in CONTAMINATION_CASES.items()),
    ]
    result = find_leaks(
        create_documents_df(spark, rows),
        table(spark, ITEMS, ITEM_SCHEMA),
        shard_words=shard_words,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert [leak.item_id for leak in row.leaks] == CONTAMINATION_CASES.get(
            row.doc_id, (None, [])
        )[1]
        assert row.is_contaminated == bool(row.leaks)
    leaks = {row.doc_id: row.leaks for row in result}
    assert tuple(leaks[100][0]) == tuple(leaks[101][0]) == (1, 1.0, 1.0, 1.0)
    assert leaks[103][1][2:] == (pytest.approx(70 / 300), None)


def test_sharding_preserves_duplicate_rows_and_conflicting_columns(spark):
    contaminated_text = f"{QUESTION} {ANSWER} {LONG} {generate_text(1004, 15)}"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, generate_text(1, 50)),
        (None, contaminated_text),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["digest", "leak", "leaks"], lit("own"))
    )
    result_df = find_leaks(docs_df, table(spark, ITEMS, ITEM_SCHEMA), shard_words=100)
    assert result_df.columns == [
        "doc_id",
        "text",
        "digest",
        "leak",
        "leaks",
        "is_contaminated",
    ]
    expected = [
        (doc_id, text, "own", "own", 3 * (text == contaminated_text))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        result_df.select(*result_df.columns[:4], array_size("leaks"))
    ) == sort_rows(expected)


def test_detects_items_across_passage_boundaries(spark):
    rows = [
        (
            n,
            f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(-n, n % 3 * 20)}",
        )
        for n in range(100)
    ]
    result_df = find_leaks(
        create_documents_df(spark, rows), table(spark, ITEMS, ITEM_SCHEMA)
    )
    assert collect_sorted(result_df.selectExpr("leaks[0].score").distinct()) == [(1.0,)]


@pytest.mark.parametrize("shard_words", [300, 1_000_000])
def test_detects_13_gram_overlap_at_every_item_offset(spark, shard_words):
    # The item and the documents that quote it are synthetic.
    words = generate_text(1005, 90).split()
    items_df = table(
        spark, [*ITEMS, (5, " ".join(words[:60]), " ".join(words[60:]))], ITEM_SCHEMA
    )
    excerpts = [
        words[start : start + length]
        for length in range(12, 21)
        for start in range(len(words) - length + 1)
    ]
    texts = [
        " ".join(["before"] * (n % 70) + excerpt + ["after"] * (n % 3 * 20))
        for n, excerpt in enumerate(excerpts)
    ]
    result = find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        items_df,
        shard_words=shard_words,
    ).collect()
    leaked_items = {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in result
        if row.is_contaminated
    }
    expected = {n: [5] for n, excerpt in enumerate(excerpts) if len(excerpt) >= 13}
    assert len(leaked_items) == len(expected) and leaked_items == expected
    assert all(0 < leak.score < 1 for row in result for leak in row.leaks)


def test_ngram_match_reports_all_items_and_does_not_span_documents(spark):
    # The items and the documents that quote them are synthetic.
    ngram = [f"shared{n}" for n in range(13)]
    items = [
        (item, " ".join(ngram + [f"own{item}x{n}" for n in range(19)]), None)
        for item in (1, 2)
    ]
    rows = [(1, " ".join(ngram)), (2, " ".join(ngram[:6])), (3, " ".join(ngram[6:]))]
    result = find_leaks(
        create_documents_df(spark, rows).coalesce(1), table(spark, items, ITEM_SCHEMA)
    ).collect()
    score = pytest.approx(
        13 * math.log(1.2) / (13 * math.log(1.2) + 19 * math.log(2)), abs=1e-3
    )
    leaks = {row.doc_id: [tuple(leak) for leak in row.leaks] for row in result}
    assert leaks == {
        1: [(1, score, 13 / 32, None), (2, score, 13 / 32, None)],
        2: [],
        3: [],
    }


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_leaks(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted(result_df, "is_contaminated") == [(False,)] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_cloze_items_use_last_third_of_text_as_answer(spark):
    texts_df = table(
        spark,
        [(1, "a b\nc d e f"), (2, "a"), (3, ""), (4, None)],
        "item_id long, text string",
    )
    assert collect_sorted(to_cloze_items(texts_df)) == [
        (1, "a b c d", "e f"),
        (2, "a", ""),
        (3, "", ""),
        (4, None, None),
    ]
