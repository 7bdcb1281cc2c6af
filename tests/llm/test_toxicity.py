"""Test the toxicity classifier chain on held-out documents. All abusive text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from showloom.llm import toxicity
from showloom.llm.linear import Sparse, fit_logistic
from showloom.llm.toxicity import fit_chain, score_toxicity, seeded_categories
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    VOCABULARY,
    create_documents_df,
    generate_text,
    table,
)

CORPUS_SCHEMA = "doc_id long, text string, rude boolean, menacing boolean"
CATEGORIES = {"rude": "rude", "menacing": "menacing", "severe": "rude AND menacing"}


def build_category_columns():
    return {name: expr(label) for name, label in CATEGORIES.items()}


def create_corpus_df(spark, doc_ids):
    rows = []
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        is_rude = rng.random() < 0.25
        is_menacing = rng.random() < 0.25
        length = rng.choice([20, 100, 600])
        abusive_words = rng.choices(
            ["Blockhead!", "dolt", "oaf,", "lout"], k=is_rude * (length // 50 + 2)
        )
        abusive_words += rng.choices(
            ["smite", "thrash", "WALLOP"], k=is_menacing * (length // 50 + 2)
        )
        rows.append(
            (
                doc_id,
                " ".join([generate_text(doc_id + 10**6, length), *abusive_words]),
                is_rude,
                is_menacing,
            )
        )
    return table(spark, rows, CORPUS_SCHEMA)


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 4))
    labels = rng.random(300) < 1 / (1 + np.exp(-dense @ [2, -1, 0, 0.5]))
    features = Sparse(*np.zeros((3, 0), int), (300, 0)).with_columns(dense)
    model = fit_logistic(features, labels, np.ones(300), penalty=2.0)
    assert (
        np.abs(
            dense.T @ (model.probabilities(features) - labels) + 2.0 * model.weights
        ).max()
        < 0.1
    )


def test_predicts_every_category_on_held_out_documents(spark):
    train_df = create_corpus_df(spark, range(1500))
    chain = fit_chain(train_df, train_df, build_category_columns(), max_rows=600)
    scored_df = score_toxicity(create_corpus_df(spark, range(2000, 2400)), chain)
    accuracy_exprs = [
        avg(((col("categories")[name] >= 0.5) == label).cast("int"))
        for name, label in build_category_columns().items()
    ]
    assert (
        min(
            scored_df.agg(
                *accuracy_exprs, avg(expr("int(is_toxic = (rude OR menacing))"))
            ).first()
        )
        >= 0.98
    )
    # The last classifier depends on the predictions of both earlier ones.
    assert chain.links["severe"].model.weights[-2:].min() > 1
    assert collect_sorted(
        score_toxicity(create_documents_df(spark, EDGE_CASE_DOCUMENTS), chain)
        .select("is_toxic")
        .distinct()
    ) == [(False,)]


def test_flags_unseen_abusive_variant_but_not_benign_word_with_abusive_stem(spark):
    abusive_terms = [f"dolt{suffix} louts" for suffix in VOCABULARY[:60]] + [
        f"dolt{suffix}" for suffix in VOCABULARY[60:120]
    ]
    abusive_terms += ["louts"] * 60
    rows = [
        (i, f"{generate_text(i, 40)} {term}", i < len(abusive_terms))
        for i, term in enumerate(abusive_terms + ["loutre"] * 400)
    ]
    train_df = table(spark, rows, "doc_id long, text string, rude boolean")
    chain = fit_chain(train_df, train_df, {"rude": col("rude")})
    test_rows = [
        (i, f"{generate_text(i + 1000, 40)} {word}")
        for i, word in enumerate(["Doltish", "louts", "loutre", "dol"])
    ]
    scored_df = score_toxicity(create_documents_df(spark, test_rows), chain)
    assert collect_sorted(scored_df.where("is_toxic"), "doc_id") == [(0,), (1,)]


def test_later_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(rates, upstream_probabilities, labels, train_mask, penalty):
        link = original_fit_link(
            rates, upstream_probabilities, labels, train_mask, penalty
        )
        fit_calls.append(
            (
                upstream_probabilities,
                train_mask,
                link.probabilities(rates, upstream_probabilities),
            )
        )
        return link

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    train_df = create_corpus_df(spark, range(200))
    fit_chain(
        train_df, train_df, {"rude": col("rude"), "menacing": col("menacing")}, folds=3
    )
    _, *folds, (upstream_probabilities, _, _) = fit_calls
    assert (sum(~train_mask for _, train_mask, _ in folds) == 1).all()
    for _, train_mask, probabilities in folds:
        assert (
            upstream_probabilities[~train_mask, 0] == probabilities[~train_mask]
        ).all()


def test_seed_words_split_one_label_into_categories(spark):
    rows = [
        ("You IDIOT.", 1),
        ("idiotic trash", 1),
        ("take out the trash", 0),
        ("idiot", None),
    ]
    labels = seeded_categories(col("toxic"))
    result_df = table(spark, rows, "text string, toxic int").select(
        labels["insult"], labels["contempt"], labels["toxic"]
    )
    assert collect_sorted(result_df) == [
        (None, None, None),
        (False, False, False),
        (False, True, True),
        (True, False, True),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (4, None), (7, 0), (7, 0), (None, 1), (999, 1)]]
)
def test_toxicity_is_zero_without_positive_examples(spark, labels):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    chain = fit_chain(
        docs,
        table(spark, labels, "doc_id long, toxic int"),
        seeded_categories(col("toxic")),
    )
    assert collect_sorted(score_toxicity(docs, chain), "toxicity", "is_toxic") == [
        (0.0, False)
    ] * len(EDGE_CASE_DOCUMENTS)
