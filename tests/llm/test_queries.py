"""Tests for the built-in corpus queries on the sample tables."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from showloom.llm import queries
from showloom.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import (
    assert_matches_spec,
    assert_same_rows,
    data_folder,
    collect_sorted,
)
from tests.llm.corpus import tokenize_words
from tests.llm.test_ngram_lm import ReferenceModel


def column(scale, table, key_column, value_column):
    rows = pq.read_table(f"{data_folder(scale)}/{table}.parquet").sort_by(key_column)
    return dict(zip(rows[key_column].to_pylist(), rows[value_column].to_pylist()))


def load_texts(scale="sf0.001"):
    return column(scale, "documents", "doc_id", "text")


def encode_documents(tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in load_texts().items()
    }
    return {
        doc_id: np.array([*token_ids, eos_id], "<u4")
        for doc_id, token_ids in ids_by_doc.items()
    }


def assign_fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.repeated_passages]
)
def test_query_matches_spec(spark, query):
    assert_matches_spec(
        query(spark, data_folder("sf0.001")), query.__name__, data_folder("sf0.001")
    )


def test_token_file_digests(spark):
    expected, start = [], 0
    for doc_id, ids in encode_documents("byte_bpe_50k.json", 0).items():
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted(queries.token_file_digests(spark, data_folder("sf0.001")))
        == expected
    )


def test_packed_pieces(spark):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in encode_documents("word_bpe_49k.json", 1).items()
        for start in range(0, len(ids), 4096)
    ]
    actual = collect_sorted(queries.packed_pieces(spark, data_folder("sf0.001")))
    assert [row[:5] for row in actual] == expected
    assert len({row[5] for row in actual}) <= sum(row[3] for row in actual) // 4096 + 2


def test_language_model_scores(spark):
    model = ReferenceModel(
        [text for doc_id, text in load_texts().items() if assign_fold(doc_id, 10)], 3
    )
    scored_rows = queries.language_model_scores(spark, data_folder("sf0.001")).collect()
    assert_same_rows(
        scored_rows,
        [
            (doc_id, not assign_fold(doc_id, 10), *model.scores(text))
            for doc_id, text in load_texts().items()
        ],
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_benchmark_leaks_match_10_gram_overlap(spark):
    def extract_ngrams(text):
        words = tokenize_words(text)
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column("sf0.01", "benchmark", "item_id", "text").values())
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in load_texts("sf0.01").items()
    ]
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, data_folder("sf0.01")),
            "doc_id",
            "is_contaminated",
        )
        == expected
    )


def test_toxicity_scores_agree_with_labels(spark):
    labels = column("sf0.01", "labels", "doc_id", "toxic")
    scored_rows = queries.toxicity_scores(spark, data_folder("sf0.01")).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.is_toxic) for row in scored_rows
    )
    assert len(scored_rows) == len(load_texts("sf0.01"))
    assert confusion_matrix[1, True] >= 9 * (
        confusion_matrix[1, False] + confusion_matrix[0, True]
    )


def test_quality_scores_predict_held_out_labels(spark):
    labels = column("sf0.01", "labels", "doc_id", "quality")
    scored_rows = queries.quality_scores(spark, data_folder("sf0.01")).collect()
    assert sorted(row[:2] for row in scored_rows) == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in load_texts("sf0.01")
    ]
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.97
