"""Tests for the quality classifier and its components. The low-quality texts are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from showloom.llm import quality_model
from showloom.llm.quality_model import fit_quality_model, fit_isotonic, score_quality
from showloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    table,
)


def example(doc_id):
    text = "\n".join(
        generate_text(doc_id * 100 + line, 5 + doc_id % 23).capitalize() + "."
        for line in range(2 + doc_id % 5)
    )
    corrupted_texts = {
        0: text.replace(" ", " | "),
        1: text.replace(" ", "### "),
        2: " ".join(text.split()[:3] * 30),
    }
    return (
        doc_id,
        corrupted_texts.get(doc_id % 7, text),
        int(doc_id % 7 not in corrupted_texts),
    )


def create_examples_df(spark, doc_ids):
    return table(
        spark, list(map(example, doc_ids)), "doc_id long, text string, label int"
    )


def test_computes_statistics_for_short_text():
    empty, blank, actual = compute_text_statistics(
        pa.array(["", "\n", "Go go go 12.\n\nab | c\nab | c"])
    )
    assert not empty.any() and np.count_nonzero(blank) == 2
    ratios = {name: value**2 for name, value in zip(STATISTICS, actual)}
    expected = {
        "digits": 2 / 27,
        "symbols": 2 / 27,
        "doubled_words": 0.2,
        "commonest_word": 0.3,
    }
    expected |= {
        "repeated_words": 0.5,
        "repeated_triples": 0.1,
        "repeated_lines": 1 / 3,
        "unfinished_lines": 2 / 3,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text in EDGE_CASE_DOCUMENTS])
    assert (
        compute_text_statistics(texts)
        == [compute_text_statistics(texts[i : i + 1])[0] for i in range(len(texts))]
    ).all()


@given(
    st.lists(st.tuples(st.integers(0, 10), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    labels, counts = np.array(bins).T / [[10], [1]]
    num_bins = len(bins)
    expected = [
        max(
            min(
                np.average(labels[a:b], weights=counts[a:b])
                for b in range(i + 1, num_bins + 1)
            )
            for a in range(i + 1)
        )
        for i in range(num_bins)
    ]
    knots, probabilities = fit_isotonic(np.arange(num_bins), labels, counts)
    assert (np.diff(knots) > 0).all() and (np.diff(probabilities) >= -1e-12).all()
    assert set(np.round(probabilities, 9)) == set(np.round(expected, 9))


def test_distributed_fit_approximates_gaussian_kernel_ridge_regression(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(quality_model, "_ROWS_PER_PARTITION", 50)
    monkeypatch.setattr(quality_model, "_MOST_BROADCAST_LABELS", 0)
    train_df = create_examples_df(spark, range(200))
    model = fit_quality_model(train_df, train_df, bandwidth=5.0, penalty=0.5)
    _, texts, labels = zip(*map(example, range(200)))
    statistics = compute_text_statistics(pa.array(texts))
    fourier_features = model.features.of(statistics)
    assert fourier_features.T @ (
        labels - fourier_features @ model.weights
    ) == pytest.approx(0.5 * model.weights, abs=1e-8)

    scaled = statistics / np.maximum(statistics.std(axis=0, ddof=1), 0.01)
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / (2 * 5.0**2))
    assert (
        np.abs(fourier_features[:, :-1] @ fourier_features[:, :-1].T - kernel).mean()
        < 0.05
    )


def test_held_out_scores_are_calibrated(spark):
    train_df = create_examples_df(spark, range(400))
    # About 10% of the labels are flipped, so the optimal probabilities are 0.1 and 0.9.
    noisy_labels_df = train_df.selectExpr(
        "doc_id", "if(pmod(hash(doc_id), 10) = 0, 1 - label, label) AS label"
    )
    scored_df = score_quality(
        create_examples_df(spark, range(1000, 1400)),
        fit_quality_model(train_df, noisy_labels_df),
    )
    assert scored_df.where("predicted = label").count() >= 0.97 * 400
    mean_scores = dict(scored_df.groupBy("label").avg("score").collect())
    assert mean_scores == pytest.approx({0: 0.1, 1: 0.9}, abs=0.06)


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 1)], [(1, 0), (6, 1), (7, 1), (7, 0), (8, None), (None, 1), (999, 1)]],
)
def test_scores_are_between_0_and_1_for_edge_case_texts_and_labels(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    scored_rows = score_quality(
        docs_df,
        fit_quality_model(docs_df, table(spark, labels, "doc_id long, label int")),
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert labels or {row.score for row in scored_rows} == {0.5}
