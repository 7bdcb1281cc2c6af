"""Reports by production country. Each entry in a title's country list counts as one full title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.titles import type_totals
from showloom.model.star import COUNTRIES
from showloom.operators.matrices import densify_matrix
from showloom.operators.ranking import top_k
from showloom.reports.star.selection import SelectedStar, filter_dated


def top_countries(selected: SelectedStar, size: int = 15) -> DataFrame:
    """Return the top countries by title count."""
    return top_k(selected.counts(COUNTRIES, "country"), "country", "titles", size)


def top_countries_by_type(selected: SelectedStar, size: int = 15) -> DataFrame:
    """Return the top countries by title count, with each total split into movies and TV shows."""
    counts_by_type = selected.counts(COUNTRIES, "country", "show_type")
    totals = counts_by_type.groupBy("country").agg(
        F.sum("titles").alias("titles"), *type_totals("titles")
    )
    return top_k(totals, "country", "titles", size).select(
        "country", "rank", "titles", "movies", "tv_shows"
    )


def country_year_matrix(selected: SelectedStar, size: int = 12) -> DataFrame:
    """Count titles added per year for the top countries, ranked on dated titles only."""
    counts = filter_dated(selected.counts(COUNTRIES, "country", "year_added"))
    return densify_matrix(counts, "country", "year_added", "titles", top_rows=size)
