"""Entry points that run the studies on `raw_titles` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showloom.reports.studies import people, production, series
from showloom.sources.datasets import read_raw_titles
from showloom.sources.warehouse import Warehouse


def genre_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split between movies and TV shows per genre and year added."""
    return production.genre_type_mix(read_raw_titles(spark, data_dir))


def rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age rating distribution per year added, separately for movies and TV shows."""
    return production.rating_trends(read_raw_titles(spark, data_dir))


def country_release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per release year for the top ten countries, separately for movies and TV shows."""
    return production.country_release_trends(read_raw_titles(spark, data_dir))


def catalog_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create or replace the `catalog_cube` table of title counts and return its rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace(
        "catalog_cube", production.catalog_cube(read_raw_titles(spark, data_dir))
    )


def top_directors_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by title count, separately for movies and TV shows."""
    return people.top_directors_per_type(read_raw_titles(spark, data_dir))


def genre_director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by distinct director count."""
    return people.genre_director_influence(read_raw_titles(spark, data_dir))


def top_cast_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cast members by title count for each production country."""
    return people.top_cast_per_country(read_raw_titles(spark, data_dir))


def second_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of one-season, two-season and renewed shows: overall, per genre and per director."""
    return series.second_season_rates(read_raw_titles(spark, data_dir))


def continuation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie sequel rates and TV show renewal rates per genre, age rating, country and year added."""
    return series.continuation_rates(read_raw_titles(spark, data_dir))


def sequel_runtime_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in running time between consecutive movies in each franchise."""
    return series.sequel_runtime_creep(read_raw_titles(spark, data_dir))
