"""Analytics queries over the `raw_titles` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showloom.analytics import models, network, sketches
from showloom.sources.datasets import read_raw_titles


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of directors and cast members linked by shared titles."""
    return network.collaboration_groups(read_raw_titles(spark, data_dir))


def talent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of directors and cast members in the collaboration graph."""
    return network.talent_rank(read_raw_titles(spark, data_dir))


def approx_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct director and cast member counts, per year added and cumulatively."""
    return sketches.people_counts(read_raw_titles(spark, data_dir))


def approx_gap_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of release-to-catalogue gaps and movie runtimes per genre."""
    return sketches.gap_runtime_quantiles(read_raw_titles(spark, data_dir))


def approx_frequent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently credited directors and cast members, with approximate counts."""
    return sketches.frequent_people(read_raw_titles(spark, data_dir))


def second_season_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a second season for the latest year's TV shows."""
    return models.evaluate_second_season_model(
        read_raw_titles(spark, data_dir)
    ).predictions


def missing_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age ratings for unrated titles and for the latest-year holdout set."""
    return models.missing_rating_model(read_raw_titles(spark, data_dir)).predictions


def missing_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict primary genres for titles without one and for the latest-year holdout set."""
    return models.missing_genre_model(read_raw_titles(spark, data_dir)).predictions
