"""Overview reports on catalogue size, composition and growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from showloom.functions.numbers import total
from showloom.functions.titles import type_totals
from showloom.model.star import (
    COUNTRIES,
    FACTS,
    GENRES,
    RATINGS,
    TITLES,
    Star,
    with_derived_fact_columns,
)
from showloom.operators.counting import with_running_total, with_percentage
from showloom.operators.matrices import densify_matrix, pivot_counts
from showloom.reports.facets import build_aggregate_facets, build_value_facet
from showloom.reports.star.selection import SelectedStar, filter_dated


def filter_options(star: Star) -> DataFrame:
    """Return filter options from the unfiltered star schema: total title count, release year bounds and ratings."""
    aggregate_facets = build_aggregate_facets(
        star[FACTS],
        titles=count("*"),
        min_release_year=F.min("release_year"),
        max_release_year=F.max("release_year"),
    )
    return aggregate_facets.unionByName(build_value_facet(star[RATINGS], "rating"))


def kpis(selected: SelectedStar) -> DataFrame:
    """Return one row with title, movie and TV show counts, and distinct counts of countries, genres and directors."""
    facet = col("facet")
    members = selected.members().withColumn(
        "show_type", when(facet == FACTS, col("member"))
    )
    tables = {"countries": COUNTRIES, "genres": GENRES, "directors": TITLES}
    distinct_counts = [
        count_if(facet == table).alias(name) for name, table in tables.items()
    ]
    return members.agg(
        total("titles", facet == FACTS).alias("titles"),
        *type_totals("titles"),
        *distinct_counts,
    )


def type_split(selected: SelectedStar) -> DataFrame:
    """Return the title count and percentage for each type, including undated titles."""
    return with_percentage(selected.counts(FACTS, "show_type"), "titles")


def additions_by_year(selected: SelectedStar) -> DataFrame:
    """Count titles by year added and type, filling missing combinations with zero."""
    counts = filter_dated(selected.counts(FACTS, "year_added", "show_type"))
    return densify_matrix(counts, "year_added", "show_type", "titles")


def cumulative_growth(selected: SelectedStar) -> DataFrame:
    """Return the running total of titles added, up to and including each year."""
    yearly_counts = filter_dated(selected.counts(FACTS, "year_added"))
    return with_running_total(yearly_counts, "year_added", "titles", "cumulative").drop(
        "titles"
    )


def additions_calendar(selected: SelectedStar) -> DataFrame:
    """Count titles added per year, pivoted into month columns m01 to m12 plus a total."""
    counts = filter_dated(selected.counts(FACTS, "year_added", "month_added"))
    month_columns = {month: f"m{month:02d}" for month in range(1, 13)}
    return pivot_counts(counts, "year_added", "month_added", "titles", month_columns)


def details(selected: SelectedStar) -> DataFrame:
    """Return enriched fact rows with rating, title and director for the selected ids and ratings.

    Filtering is by id: all rows that share a selected id are kept, even those that do not match the selection.
    """
    dimension_cols = ["rating", "title", "director"]
    enriched = with_derived_fact_columns(
        selected.chosen_ratings(selected.star.details(selected.selection.condition()))
    )
    return enriched.select(*enriched.drop(*dimension_cols).columns, *dimension_cols)
