"""New versus returning directors. A director is new in their first credited year within the selected range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lag, split, when

from showloom.model.wide import SEPARATOR
from showloom.operators.counting import sum_by, with_percentage
from showloom.reports.view.selection import SelectedView

NEW = "New Director"
RETURNING = "Returning Director"


def new_vs_returning_directors(selected: SelectedView) -> DataFrame:
    """Return the count and percentage of credits for new and returning directors per year."""
    return compute_talent_shares(
        credits_by_previous_year(selected), col("previous_year").isNull()
    )


def credits_by_previous_year(selected: SelectedView) -> DataFrame:
    """Sum director `credits` by year_added and `previous_year`, the director's latest prior year with a credit.

    This small aggregate is enough to identify new directors' credits for any year range. Credits are
    pre-aggregated, so the window processes one row per director and year regardless of title count.
    """
    directors = selected.added_in_range("director").withColumn(
        "name", explode(split("director", SEPARATOR))
    )
    counts = sum_by(
        directors.withColumnRenamed("titles", "credits"),
        "name",
        "year_added",
        amount="credits",
    )
    previous_year = lag("year_added").over(
        Window.partitionBy("name").orderBy("year_added")
    )
    return sum_by(
        counts.withColumn("previous_year", previous_year),
        "year_added",
        "previous_year",
        amount="credits",
    )


def compute_talent_shares(credits: DataFrame, is_new: Column, *keys: str) -> DataFrame:
    """Return the count and percentage of credits per talent_status, within each year and any additional keys."""
    status = when(is_new, NEW).otherwise(RETURNING).alias("talent_status")
    counts = sum_by(credits, *keys, "year_added", status, amount="credits")
    return with_percentage(counts, "credits", within=[*keys, "year_added"])
