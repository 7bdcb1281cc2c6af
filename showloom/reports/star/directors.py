"""Director reports. Title counts are pre-aggregated, so a director with many titles reduces to a single row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from showloom.functions.numbers import percent
from showloom.model.star import TITLES
from showloom.operators.counting import count_by
from showloom.operators.matrices import densify_matrix
from showloom.operators.ranking import filter_top_k_keys, top_k
from showloom.reports.star.selection import SelectedStar, filter_dated


def top_directors(selected: SelectedStar, size: int = 20) -> DataFrame:
    """Return the top directors by title count."""
    return top_k(selected.counts(TITLES, "director"), "director", "titles", size)


def director_year_matrix(selected: SelectedStar, size: int = 10) -> DataFrame:
    """Count titles added per year for the top directors.

    Undated titles count toward the ranking, so a top director with no dated titles is omitted and not replaced.
    """
    counts = filter_top_k_keys(
        selected.counts(TITLES, "director", "year_added"), "director", "titles", size
    )
    return densify_matrix(counts, "director", "year_added", "titles")


def director_debuts(selected: SelectedStar) -> DataFrame:
    """Count directors by the year their first selected title was added."""
    yearly_counts = selected.counts(TITLES, "director", "year_added")
    first_years = yearly_counts.groupBy("director").agg(
        F.min("year_added").alias("year_added")
    )
    return count_by(filter_dated(first_years), "year_added", name="new_directors")


def director_repeat_rate(selected: SelectedStar) -> DataFrame:
    """Return one row with the director count, and the count and percentage of directors with multiple titles."""
    director_count = count("*")
    repeat_count = count_if(col("titles") > 1)
    return selected.counts(TITLES, "director").agg(
        director_count.alias("directors"),
        repeat_count.alias("repeat_directors"),
        percent(repeat_count, director_count).alias("repeat_pct"),
    )
