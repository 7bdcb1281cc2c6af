"""Distributions of movie sequel counts and TV show season counts. Types are matched case-insensitively."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col

from showloom.functions.text import equals_ignoring_case, first_number
from showloom.functions.titles import franchise_base
from showloom.operators.counting import count_by, sum_by
from showloom.operators.ranking import flag_top_k_keys, top_k_order
from showloom.reports.view.selection import SelectedView
from showloom.schema import MOVIE, TV_SHOW

_MAX_CHART_BARS = 5


def franchise_distribution(selected: SelectedView) -> DataFrame:
    """Count franchises by number of sequels and flag the five most frequent sequel counts.

    Movies without a title are grouped into a single franchise.
    """
    movies = selected.added_in_range("show_type", "title").where(
        equals_ignoring_case("show_type", MOVIE)
    )
    franchise_sizes = sum_by(movies, franchise_base("title"), amount="titles")
    counts = count_by(
        franchise_sizes, (col("titles") - 1).alias("sequel_count"), name="franchises"
    )
    order = top_k_order("franchises", "sequel_count")
    return flag_top_k_keys(
        counts, counts, "sequel_count", order, _MAX_CHART_BARS, "in_top_five"
    )


def top_sequel_counts(selected: SelectedView) -> DataFrame:
    """Return the rows of `franchise_distribution` flagged for the chart, sorted by ascending sequel count."""
    return (
        franchise_distribution(selected)
        .where("in_top_five")
        .drop("in_top_five")
        .orderBy("sequel_count")
    )


def season_distribution(selected: SelectedView) -> DataFrame:
    """Count TV shows by number of seasons and flag the five lowest season counts."""
    shows = selected.added_in_range("show_type", "duration").where(
        equals_ignoring_case("show_type", TV_SHOW)
    )
    parsed_seasons = shows.select(
        first_number("duration").alias("seasons"), col("titles").alias("shows")
    ).dropna()
    counts = sum_by(parsed_seasons, "seasons", amount="shows")
    order = [asc("seasons"), asc("shows")]
    return flag_top_k_keys(
        counts, counts, "seasons", order, _MAX_CHART_BARS, "in_lowest_five"
    )


def lowest_season_counts(selected: SelectedView) -> DataFrame:
    """Return the rows of `season_distribution` flagged for the chart, sorted by ascending season count."""
    return (
        season_distribution(selected)
        .where("in_lowest_five")
        .drop("in_lowest_five")
        .orderBy("seasons")
    )
