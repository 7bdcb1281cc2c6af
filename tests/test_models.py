"""Tests for the classification models, evaluated on a year held out from training."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from showloom.analytics import models
from showloom.operators import classification
from showloom.session import create_summary_df
from showloom.sources.datasets import read_raw_titles
from tests import plain
from tests.helpers import (
    data_folder,
    collect_plan_metrics,
    create_df,
    sort_rows,
    collect_sorted,
    title,
)

EARLIER = {"date_added": "May 1, 2019"}
LATEST = {"date_added": "May 1, 2020"}


def accuracy(rows):
    is_correct = [
        label == predicted for _, subset, label, predicted in rows if subset == "test"
    ]
    assert len(is_correct) >= 500
    return sum(is_correct) / len(is_correct)


def test_renewal_model_auc_is_well_above_chance(spark):
    evaluation = models.evaluate_second_season_model(
        read_raw_titles(spark, data_folder("sf0.01"))
    )
    rows = evaluation.predictions.collect()
    renewed_scores, ended_scores = (
        [row.score for row in rows if row.renewed == label] for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in renewed_scores for neg in ended_scores
    )
    assert evaluation.quality == pytest.approx(
        u_statistic / len(renewed_scores) / len(ended_scores), abs=0.001
    )
    assert evaluation.quality > 0.7
    assert all(0 <= row.score <= 1 for row in rows)


def test_rating_model_beats_majority_class_baseline(spark):
    evaluation = models.missing_rating_model(
        read_raw_titles(spark, data_folder("sf0.01"))
    )
    rows = evaluation.predictions.collect()
    rating_counts = Counter(row.rating for row in rows if row.subset == "test")
    assert evaluation.quality == pytest.approx(accuracy(rows))
    assert (
        evaluation.quality > max(rating_counts.values()) / rating_counts.total() + 0.1
    )


def test_genre_model_exceeds_accuracy_threshold(spark):
    evaluation = models.missing_genre_model(
        read_raw_titles(spark, data_folder("sf0.01"))
    )
    assert evaluation.quality == pytest.approx(
        accuracy(evaluation.predictions.collect())
    )
    assert evaluation.quality > 0.7


def test_all_unlabelled_and_held_out_edge_case_rows_get_predictions(spark, odd_folder):
    rows = plain.read_raw_rows(odd_folder)
    latest_year = max(filter(None, map(plain.year_added, rows)))
    labels_by_model = {
        models.missing_rating_model: (
            "Unknown",
            [plain.trimmed(row["rating"]) or "Unknown" for row in rows],
        ),
        models.missing_genre_model: (
            None,
            [next(iter(plain.items(row["listed_in"])), None) for row in rows],
        ),
    }
    for model, (missing_label, labels) in labels_by_model.items():
        cases = []
        for row, label in zip(rows, labels):
            subset = (
                "missing"
                if label == missing_label
                else "test" if plain.year_added(row) == latest_year else None
            )
            cases.append((row["show_id"], subset, label))
        predictions = model(read_raw_titles(spark, odd_folder)).predictions.collect()
        assert sort_rows(row[:3] for row in predictions) == sort_rows(
            case for case in cases if case[1]
        )
        assert {row[3] for row in predictions} <= {
            label for _, subset, label in cases if not subset
        }


def test_held_out_labels_and_non_feature_columns_do_not_affect_scores(spark):
    def make_show(show_id, seasons, genre, **overrides):
        return title(
            show_id,
            show_type="TV Show",
            duration=f"{seasons} Seasons",
            listed_in=genre,
            **overrides,
        )

    def predict_scores(seasons):
        train = [
            make_show("old", 3, "Sagas", **EARLIER),
            make_show("old", 1, "Capers", **EARLIER),
        ] * 20
        test = [
            make_show("a", seasons, "Sagas", **LATEST),
            make_show("b", 1, "Sagas", release_year=1950, **LATEST),
        ]
        test += [
            make_show("c", seasons, "Capers", **LATEST),
            make_show("d", 1, None, director="New", **LATEST),
        ]
        predictions_df = models.evaluate_second_season_model(
            create_df(spark, train + test)
        ).predictions
        return dict(collect_sorted(predictions_df, "show_id", "score"))

    scores = predict_scores(seasons=1)
    assert scores == predict_scores(seasons=5)
    assert scores["a"] == scores["b"] > scores["d"] > scores["c"]


def test_empty_training_set_yields_null_predictions_and_neutral_score(spark):
    raw_df = create_df(
        spark, [title("s1", show_type="TV Show"), title("s2", rating=None)]
    )
    assert collect_sorted(models.missing_rating_model(raw_df).predictions) == [
        ("s1", "test", "PG", None),
        ("s2", "missing", "Unknown", None),
    ]
    assert collect_sorted(models.evaluate_second_season_model(raw_df).predictions) == [
        ("s1", True, 0.5)
    ]


def test_predicts_majority_class_without_dates_or_features(spark):
    null_fields = {"date_added": None, "show_type": None, "description": None}
    rows = [
        title("s1", listed_in=genre, **null_fields)
        for genre in ("Capers", "Sagas", "Sagas", None)
    ]
    evaluation = models.missing_genre_model(create_df(spark, rows))
    assert (collect_sorted(evaluation.predictions), evaluation.quality) == (
        [("s1", "missing", None, "Sagas")],
        None,
    )


def test_every_label_can_be_predicted(spark):
    examples = [
        {"listed_in": f"Genre {n}", "description": f"A tale of sign{n}"}
        for n in range(200)
    ]
    rows = [
        title("s1", **values, **year)
        for values in examples
        for year in (EARLIER, EARLIER, LATEST)
    ]
    assert models.missing_genre_model(create_df(spark, rows)).quality == 1


def test_high_cardinality_director_feature_is_not_truncated(spark, as_if_large):
    shows = [
        {
            "show_type": "TV Show",
            "director": f"D{n}",
            "duration": f"{1 + n % 2} Seasons",
        }
        for n in range(40_000)
    ]
    rows = [
        title("s1", **values, **year) for values in shows for year in (EARLIER, LATEST)
    ]
    predictions_df = models.evaluate_second_season_model(
        create_df(spark, rows)
    ).predictions
    (_, ended_score), (_, renewed_score) = collect_sorted(
        predictions_df.select("renewed", "score").distinct()
    )
    assert ended_score < 0.5 < renewed_score


def predict_among_fifty_labels(spark):
    rows = [
        (n, f"label{n % 50}", ["the", f"third{n % 3}", f"sign{n % 50}", f"own{n}"])
        for n in range(600)
    ]
    train_df = create_summary_df(
        spark, rows, "number long, label string, words array<string>"
    )
    return classification.NaiveBayes.fit(train_df, "label", [col("words")]).predict(
        train_df, "number"
    )


def test_predict_does_not_shuffle_every_row_label_score(spark, as_if_large):
    predictions_df = predict_among_fifty_labels(spark)
    assert (
        sum(collect_plan_metrics(predictions_df, "Exchange", "shuffleRecordsWritten"))
        < 600 * 10
    )
    assert collect_sorted(predictions_df, "number", "prediction") == [
        (n, f"label{n % 50}") for n in range(600)
    ]


def test_vocabulary_over_broadcast_limit_is_not_truncated(
    spark, as_if_large, monkeypatch
):
    expected = collect_sorted(predict_among_fifty_labels(spark))
    monkeypatch.setattr(classification, "_MOST_BROADCAST_WEIGHTS", 220, raising=False)
    predictions_df = predict_among_fifty_labels(spark)
    assert (
        sum(collect_plan_metrics(predictions_df, "Exchange", "shuffleRecordsWritten"))
        < 600 * 25
    )
    assert collect_sorted(predictions_df) == expected


def test_shuffle_size_does_not_grow_with_labels_per_word(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(classification, "_MOST_BROADCAST_WEIGHTS", 50)
    words = [f"word{n}" for n in range(60)]
    test_rows = [(n, [*words[n % 50 : n % 50 + 10], f"own{n}"]) for n in range(2500)]
    test_df = create_summary_df(spark, test_rows, "number long, words array<string>")

    def measure_shuffle_bytes(num_labels):
        train_rows = [(f"label{n}", words) for n in [1, *range(num_labels)]]
        train_df = create_summary_df(
            spark, train_rows, "label string, words array<string>"
        )
        predictions_df = classification.NaiveBayes.fit(
            train_df, "label", [col("words")]
        ).predict(test_df, "number")
        assert collect_sorted(predictions_df, "number", "prediction") == [
            (n, "label1") for n in range(2500)
        ]
        return sum(collect_plan_metrics(predictions_df, "Exchange", "dataSize"))

    assert measure_shuffle_bytes(num_labels=50) < 1.2 * measure_shuffle_bytes(
        num_labels=2
    )
