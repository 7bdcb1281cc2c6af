"""Entry points that run the wide-view reports on `raw_titles` in a data directory, with the default selection."""

from pyspark.sql import DataFrame, SparkSession

from showloom.reports.view import catalog, countries, saved, series, talent, timelines
from showloom.reports.view.rows import RawView, WideView
from showloom.reports.view.selection import SelectedView
from showloom.sources.datasets import read_dataset, read_raw_titles


def _load_view(spark: SparkSession, data_dir: str) -> WideView:
    return RawView(read_raw_titles(spark, data_dir))


def _load_selected_view(spark: SparkSession, data_dir: str) -> SelectedView:
    return SelectedView(_load_view(spark, data_dir))


def view_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: types, genres and the min and max year added."""
    return catalog.filter_options(_load_view(spark, data_dir))


def view_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI counts for each selection saved in `view_selections`."""
    return saved.selection_kpis(
        _load_view(spark, data_dir), read_dataset(spark, data_dir, "view_selections")
    )


def view_selection_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and returning directors for each year range saved in `view_selections`."""
    return saved.selection_directors(
        _load_view(spark, data_dir), read_dataset(spark, data_dir, "view_selections")
    )


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles, movies and TV shows."""
    return catalog.kpis(_load_selected_view(spark, data_dir))


def releases_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per release year."""
    return catalog.releases_over_time(_load_selected_view(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per age rating."""
    return catalog.rating_counts(_load_selected_view(spark, data_dir))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows of the catalogue."""
    return catalog.listing(_load_selected_view(spark, data_dir))


def added_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per year added and type."""
    return timelines.added_timeline(_load_selected_view(spark, data_dir))


def released_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles that have a year added, per release year and type, starting from the earliest year added."""
    return timelines.released_timeline(_load_selected_view(spark, data_dir))


def added_vs_released(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added and titles released per year and type, as series on a shared time axis."""
    return timelines.added_vs_released(_load_selected_view(spark, data_dir))


def top_countries_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by title count, separately for movies and TV shows."""
    return countries.top_countries_per_type(_load_selected_view(spark, data_dir))


def country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles of every type for countries in the top ten for movies or TV shows."""
    return countries.country_comparison(_load_selected_view(spark, data_dir))


def country_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre distribution of the top ten countries, as percentages."""
    return countries.country_genre_mix(_load_selected_view(spark, data_dir))


def new_vs_returning_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of credits for new and returning directors per year."""
    return talent.new_vs_returning_directors(_load_selected_view(spark, data_dir))


def franchise_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movie franchises by number of sequels."""
    return series.franchise_distribution(_load_selected_view(spark, data_dir))


def top_sequel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent sequel counts, sorted by ascending sequel count for charting."""
    return series.top_sequel_counts(_load_selected_view(spark, data_dir))


def view_season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TV shows by number of seasons, excluding those with no year added."""
    return series.season_distribution(_load_selected_view(spark, data_dir))


def lowest_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest season counts, sorted in ascending order for charting."""
    return series.lowest_season_counts(_load_selected_view(spark, data_dir))
