"""Catalogue reports filtered by type and genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from showloom.functions.numbers import total
from showloom.functions.titles import type_totals
from showloom.operators.counting import repeat_rows, union_by_name, sum_by
from showloom.reports.facets import build_aggregate_facets, build_value_facet
from showloom.reports.view.rows import WideView
from showloom.reports.view.selection import SelectedView

LISTED_COLUMNS = (
    "show_id",
    "title",
    "show_type",
    "release_year",
    "rating",
    "duration",
    "countries",
    "genres",
)


def filter_options(view: WideView) -> DataFrame:
    """Return the filter options from the unfiltered view: types, genres and the min and max year added."""
    facts = view.facts()
    return union_by_name(
        [
            build_value_facet(facts, "show_type"),
            build_value_facet(view.genre_mentions(), "genre"),
            build_aggregate_facets(
                facts,
                min_year_added=F.min("year_added"),
                max_year_added=F.max("year_added"),
            ),
        ]
    )


def kpis(selected: SelectedView) -> DataFrame:
    """Return one row of title, movie and TV show counts. Non-canonical type spellings count only as titles."""
    return selected.matching("show_type").agg(
        total("titles").alias("titles"), *type_totals("titles")
    )


def releases_over_time(selected: SelectedView) -> DataFrame:
    """Count titles per release year, including those with no date added."""
    return _count_titles_by(selected, "release_year")


def rating_counts(selected: SelectedView) -> DataFrame:
    """Count titles per age rating."""
    return _count_titles_by(selected, "rating")


def listing(selected: SelectedView) -> DataFrame:
    """Return the detail rows that match the type and genre filters."""
    return repeat_rows(selected.matching(*LISTED_COLUMNS), "titles")


def _count_titles_by(selected: SelectedView, key: str) -> DataFrame:
    return sum_by(
        selected.matching(key).where(col(key).isNotNull()), key, amount="titles"
    )
