"""Genre and age rating reports. An empty string counts as a genre."""

from pyspark.sql import DataFrame

from showloom.model.star import GENRES, RATINGS
from showloom.operators.counting import count_by, sum_by, with_percentage
from showloom.operators.matrices import densify_matrix
from showloom.operators.ranking import top_k
from showloom.reports.star.selection import SelectedStar, filter_dated


def top_genres(selected: SelectedStar, size: int = 15) -> DataFrame:
    """Return the most frequent genres."""
    return top_k(
        count_by(selected.rows(GENRES), "genre", name="titles"), "genre", "titles", size
    )


def genre_trends(selected: SelectedStar, size: int = 5) -> DataFrame:
    """Count titles added per year for the top genres, ranked on dated titles only."""
    counts = filter_dated(selected.counts(GENRES, "genre", "year_added"))
    matrix = densify_matrix(counts, "genre", "year_added", "titles", top_rows=size)
    return matrix.select("year_added", "genre", "titles")


def rating_distribution(selected: SelectedStar) -> DataFrame:
    """Count titles by selected rating, with percentages relative to the total for the selected ratings."""
    ratings = selected.chosen_ratings(selected.rows(RATINGS))
    return with_percentage(count_by(ratings, "rating", name="titles"), "titles")


def genre_rating_matrix(
    selected: SelectedStar, max_genres: int = 12, max_ratings: int = 8
) -> DataFrame:
    """Count titles for the top genres and top ratings, both ranked by their number of genre-rating pairs."""
    rating_counts = selected.chosen_ratings(
        selected.star.count_ratings(selected.selection.condition())
    )
    counts = sum_by(
        selected.star.join(GENRES, rating_counts), "genre", "rating", amount="titles"
    )
    return densify_matrix(
        counts,
        "genre",
        "rating",
        "titles",
        top_rows=max_genres,
        top_columns=max_ratings,
        keep_empty_rows=True,
    )
