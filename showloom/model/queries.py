"""Build the star schema tables directly from `raw_titles` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showloom.model import star
from showloom.sources.datasets import read_raw_titles


def fact_showlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, duration, release year and parsed date added for each title."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.FACTS]


def dim_showtitle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed name, director and description for each title that has a name."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.TITLES]


def dim_agerating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age rating for each title, with missing values filled."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.RATINGS]


def dim_showcountry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each title's list of production countries."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.COUNTRIES]


def dim_showgenre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each title's genre list."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.GENRES]


def dim_showcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each title's cast list."""
    return star.RawStar(read_raw_titles(spark, data_dir))[star.CAST]


def enrich_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with derived columns for duration value, duration unit, year added and month added."""
    return star.with_derived_fact_columns(fact_showlist(spark, data_dir))


def flag_sequels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named title with a flag for likely sequels and its franchise name."""
    return star.with_sequel_flags(dim_showtitle(spark, data_dir))
