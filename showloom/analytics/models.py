"""Classifiers trained on earlier years and evaluated on a holdout set of the latest year added."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from showloom.functions import titles
from showloom.functions.lists import first_item
from showloom.functions.text import blank_to_default, first_number
from showloom.operators.classification import NaiveBayes, area_under_roc
from showloom.schema import TV_SHOW, UNKNOWN
from showloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and holdout metric. `quality` is None if the metric is undefined on the holdout set."""

    predictions: DataFrame
    quality: float | None


def evaluate_second_season_model(raw: DataFrame) -> Evaluation:
    """Predict the probability of a second season for the latest year's TV shows and evaluate with ROC AUC.

    The features are a show's genres, directors, countries and rating.
    """
    shows_df = raw.where((col("show_type") == TV_SHOW) & col("duration").rlike("[0-9]"))
    shows_df = _with_holdout_flag(
        shows_df.withColumn("renewed", first_number("duration", "double") >= 2)
    )
    features = [
        titles.genres(),
        titles.directors(),
        titles.countries(),
        array(blank_to_default("rating", UNKNOWN)),
    ]
    model = NaiveBayes.fit(shows_df.where(~col("held_out")), "renewed", features)

    renewal_prob = when(col("prediction") == "true", col("confidence")).otherwise(
        1 - col("confidence")
    )
    score = coalesce(renewal_prob, lit(0.5)).alias("score")
    predictions_df = model.predict(shows_df.where("held_out"), "show_id", "renewed")
    scored_df = materialize(predictions_df.select("show_id", "renewed", score))
    auc = area_under_roc(scored_df, "renewed", "score")
    logger.info("Renewal model, area under the ROC curve on the held-out year: %s", auc)
    return Evaluation(scored_df, auc)


def missing_rating_model(raw: DataFrame) -> Evaluation:
    """Predict a rating for titles rated `Unknown` and measure accuracy on the latest year's rated titles.

    The features are a title's type, countries and genres. Description words are largely redundant with genres
    and would double-count that signal, so they are used only for titles without genres.
    """
    description_words = when(first_item("listed_in").isNull(), titles.words())
    features = [
        _singleton_array(col("show_type")),
        titles.countries(),
        titles.genres(),
        description_words,
    ]
    df = raw.withColumn("rating", blank_to_default("rating", UNKNOWN))
    return _predict_missing_labels(df, "rating", col("rating") == UNKNOWN, features)


def missing_genre_model(raw: DataFrame) -> Evaluation:
    """Predict a primary genre for titles without one and measure accuracy on the latest year's labelled titles.

    The primary genre is the first one listed. The features are the title's type and description words.
    """
    df = raw.withColumn("genre", first_item("listed_in"))
    return _predict_missing_labels(
        df,
        "genre",
        isnull("genre"),
        [_singleton_array(col("show_type")), titles.words()],
    )


def _predict_missing_labels(
    df: DataFrame, label_col: str, is_missing: Column, features: Sequence[Column]
) -> Evaluation:
    """Predict `label_col` for the `missing` and `test` subsets, training on all other rows."""
    df = _with_holdout_flag(df).withColumn(
        "subset", when(is_missing, "missing").when(col("held_out"), "test")
    )
    model = NaiveBayes.fit(df.where(isnull("subset")), label_col, features)
    inference_df = df.where(isnotnull("subset"))
    predictions_df = materialize(
        model.predict(inference_df, "show_id", "subset", label_col).drop("confidence")
    )

    is_correct = col(label_col).eqNullSafe(col("prediction")).cast("double")
    (accuracy,) = (
        predictions_df.where(col("subset") == "test").agg(avg(is_correct)).first()
    )
    logger.info("Suggested %s, accuracy on the held-out year: %s", label_col, accuracy)
    return Evaluation(
        predictions_df.withColumnRenamed("prediction", f"predicted_{label_col}"),
        accuracy,
    )


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    """Add a `held_out` flag for rows added in the latest year. The flag is null if `year_added` is null."""
    (latest_year,) = (
        titles.with_year_added(df.select("date_added").distinct())
        .agg(F.max("year_added"))
        .first()
    )
    return titles.with_year_added(df).withColumn(
        "held_out", col("year_added") == lit(latest_year)
    )


def _singleton_array(value: Column) -> Column:
    return when(value.isNotNull(), array(value))
