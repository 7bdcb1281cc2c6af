"""Star schema report queries over `raw_titles` in a data directory, using the default selection."""

from pyspark.sql import DataFrame, SparkSession

from showloom.model.star import RawStar, Star
from showloom.reports.star import (
    countries,
    directors,
    gaps,
    genres,
    overview,
    saved,
    seasons,
)
from showloom.reports.star.selection import SelectedStar
from showloom.sources.datasets import read_dataset, read_raw_titles


def _load_star(spark: SparkSession, data_dir: str) -> Star:
    return RawStar(read_raw_titles(spark, data_dir))


def _load_selected_star(spark: SparkSession, data_dir: str) -> SelectedStar:
    return SelectedStar(_load_star(spark, data_dir))


def star_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: release year bounds, ratings and total title count."""
    return overview.filter_options(_load_star(spark, data_dir))


def star_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every selection saved in `star_selections`."""
    return saved.selection_kpis(
        _load_star(spark, data_dir), read_dataset(spark, data_dir, "star_selections")
    )


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue KPIs: counts of titles, movies, TV shows, countries, genres and directors."""
    return overview.kpis(_load_selected_star(spark, data_dir))


def additions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by year added and type."""
    return overview.additions_by_year(_load_selected_star(spark, data_dir))


def type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and percentages of movies and TV shows."""
    return overview.type_split(_load_selected_star(spark, data_dir))


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of titles by year added."""
    return overview.cumulative_growth(_load_selected_star(spark, data_dir))


def additions_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year, pivoted to one column per month."""
    return overview.additions_calendar(_load_selected_star(spark, data_dir))


def titles_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table: enriched fact rows with rating, title and director."""
    return overview.details(_load_selected_star(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 production countries by title count."""
    return countries.top_countries(_load_selected_star(spark, data_dir))


def top_countries_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 production countries by title count, split into movies and TV shows."""
    return countries.top_countries_by_type(_load_selected_star(spark, data_dir))


def country_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year for the top 12 countries."""
    return countries.country_year_matrix(_load_selected_star(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 directors by title count."""
    return directors.top_directors(_load_selected_star(spark, data_dir))


def director_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year for the top 10 directors."""
    return directors.director_year_matrix(_load_selected_star(spark, data_dir))


def director_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directors by the year their first title was added."""
    return directors.director_debuts(_load_selected_star(spark, data_dir))


def director_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of directors with more than one title."""
    return directors.director_repeat_rate(_load_selected_star(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent genres."""
    return genres.top_genres(_load_selected_star(spark, data_dir))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year for the top 5 genres."""
    return genres.genre_trends(_load_selected_star(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and percentage for each age rating."""
    return genres.rating_distribution(_load_selected_star(spark, data_dir))


def genre_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the top 12 genres against the top 8 ratings."""
    return genres.genre_rating_matrix(_load_selected_star(spark, data_dir))


def release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's release gap (year added minus release year) and gap bin."""
    return gaps.release_gaps(_load_selected_star(spark, data_dir))


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by release gap bin and type."""
    return gaps.gap_distribution(_load_selected_star(spark, data_dir))


def average_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean release gap in years, by year added and type."""
    return gaps.average_gap(_load_selected_star(spark, data_dir))


def gap_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by release gap bin and year added."""
    return gaps.gap_year_matrix(_load_selected_star(spark, data_dir))


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median release gap in years and the percentages of same-year and library titles."""
    return gaps.gap_summary(_load_selected_star(spark, data_dir))


def tv_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TV show's season count and season group."""
    return seasons.tv_seasons(_load_selected_star(spark, data_dir))


def season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TV shows by number of seasons."""
    return seasons.season_distribution(_load_selected_star(spark, data_dir))


def season_group_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TV shows added per year with one, two, three, or four or more seasons."""
    return seasons.season_group_trends(_load_selected_star(spark, data_dir))


def season_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the top 10 TV genres against season counts up to 8."""
    return seasons.season_genre_matrix(_load_selected_star(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of shows with one season and with three or more, and the maximum season count."""
    return seasons.season_summary(_load_selected_star(spark, data_dir))


def sequel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count standalone titles versus sequels and series for each type."""
    return seasons.sequel_split(_load_selected_star(spark, data_dir))
