"""Reports by production country. The view deduplicates each title's countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, explode

from showloom.operators.counting import sum_by, with_percentage
from showloom.operators.matrices import densify_matrix
from showloom.operators.ranking import top_k_per_group
from showloom.reports.view.selection import SelectedView
from showloom.schema import SHOW_TYPES
from showloom.sources.scratch import materialize_summary


def top_countries_per_type(selected: SelectedView, size: int = 10) -> DataFrame:
    """Return the top countries by title count, separately for movies and TV shows."""
    return _rank_countries_per_type(_count_by_type_and_country(selected), size)


def country_comparison(selected: SelectedView, size: int = 10) -> DataFrame:
    """Count titles of every type for the top movie or TV show countries, ranked by ascending total."""
    counts = materialize_summary(_count_by_type_and_country(selected).dropna())
    top_country_counts = counts.join(
        broadcast(_rank_countries_per_type(counts, size)), "country", "left_semi"
    )
    return (
        top_country_counts.select("country", "show_type", "titles")
        .withColumn("total", F.sum("titles").over(Window.partitionBy("country")))
        .withColumn(
            "country_order",
            dense_rank().over(Window.orderBy("total", "country")).cast("long"),
        )
    )


def country_genre_mix(selected: SelectedView, size: int = 10) -> DataFrame:
    """Return each top country's percentage split by top genre, for titles with a year added. Ignores the filters."""
    dated = selected.view.weighted("year_added", "country_list", "genre_list").dropna(
        subset="year_added"
    )
    pairs = dated.withColumn("country", explode("country_list")).withColumn(
        "genre", explode("genre_list")
    )
    counts = sum_by(pairs, "country", "genre", amount="titles")
    matrix = densify_matrix(
        counts, "country", "genre", "titles", top_rows=size, top_columns=size
    )
    return with_percentage(matrix, "titles", within=["country"]).drop("titles")


def _count_by_type_and_country(selected: SelectedView) -> DataFrame:
    exploded = selected.added_in_range("show_type", "country_list").withColumn(
        "country", explode("country_list")
    )
    return sum_by(exploded, "show_type", "country", amount="titles")


def _rank_countries_per_type(counts: DataFrame, size: int) -> DataFrame:
    """Return the top countries for movies and for TV shows, at most `size` rows each."""
    valid_type_counts = counts.where(col("show_type").isin(*SHOW_TYPES))
    return top_k_per_group(valid_type_counts, "show_type", "country", "titles", size)
