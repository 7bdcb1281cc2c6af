"""Dashboard refresh jobs. Each dataset is written to a table named after its report."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from showloom.model.star import read_star
from showloom.model.wide import WIDE_VIEW
from showloom.operators.counting import row_counts, union_by_name
from showloom.reports.star import countries, directors, gaps, genres, overview, seasons
from showloom.reports.star.selection import SelectedStar, StarSelection
from showloom.reports.studies import people, production
from showloom.reports.studies.scope import StudyScope
from showloom.reports.view import catalog, series, talent, timelines
from showloom.reports.view import countries as view_countries
from showloom.reports.view.rows import PublishedView
from showloom.reports.view.selection import SelectedView, ViewSelection
from showloom.session import (
    FORCE_SKEW_JOIN_SETTINGS,
    run_concurrently,
    session_defaults,
)
from showloom.sources.scratch import materialize
from showloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STUDIES = {
    "genre_type_mix": production.genre_type_mix,
    "country_release_trends": production.country_release_trends,
    "top_directors_per_type": people.top_directors_per_type,
    "genre_director_influence": people.genre_director_influence,
}
_COMMON_COLUMN_NAMES = {
    **dict.fromkeys(["genre", "country", "director"], "member"),
    **dict.fromkeys(["year_added", "release_year"], "study_year"),
    "movie_pct": "pct",
}


@dataclass(frozen=True)
class TopKLimits:
    """Configurable top-k limits for the star dashboard."""

    countries: int = 15
    directors: int = 20
    genres: int = 15


def refresh_star_dashboard(
    warehouse: Warehouse,
    selection: StarSelection = StarSelection(),
    limits: TopKLimits = TopKLimits(),
) -> DataFrame:
    """Overwrite the star dashboard's tables from one snapshot of the star schema and return their row counts.

    Each large join runs once. Most reports then only roll up the pre-aggregated counts.
    """
    star = read_star(warehouse)
    selected = SelectedStar(star, selection).summarized()
    report_counts = _write_reports(
        warehouse,
        {
            "genre_rating_matrix": lambda: genres.genre_rating_matrix(selected),
            "top_genres": lambda: genres.top_genres(selected, limits.genres),
            "rating_distribution": lambda: genres.rating_distribution(selected),
            "genre_trends": lambda: genres.genre_trends(selected),
            "star_filter_options": lambda: overview.filter_options(star),
            "catalog_kpis": lambda: overview.kpis(selected),
            "additions_by_year": lambda: overview.additions_by_year(selected),
            "type_split": lambda: overview.type_split(selected),
            "cumulative_growth": lambda: overview.cumulative_growth(selected),
            "top_countries_by_type": lambda: countries.top_countries_by_type(
                selected, limits.countries
            ),
            "country_year_matrix": lambda: countries.country_year_matrix(selected),
            "top_directors": lambda: directors.top_directors(
                selected, limits.directors
            ),
            "director_year_matrix": lambda: directors.director_year_matrix(selected),
            "director_debuts": lambda: directors.director_debuts(selected),
            "director_repeat_rate": lambda: directors.director_repeat_rate(selected),
            "gap_distribution": lambda: gaps.gap_distribution(selected),
            "average_gap": lambda: gaps.average_gap(selected),
            "gap_year_matrix": lambda: gaps.gap_year_matrix(selected),
            "gap_summary": lambda: gaps.gap_summary(selected),
            "season_distribution": lambda: seasons.season_distribution(selected),
            "sequel_split": lambda: seasons.sequel_split(selected),
            "season_group_trends": lambda: seasons.season_group_trends(selected),
            "season_genre_matrix": lambda: seasons.season_genre_matrix(selected),
            "season_summary": lambda: seasons.season_summary(selected),
        },
    )
    logger.info("Headline counts: %s", format_kpi_summary(warehouse))
    return report_counts


def format_kpi_summary(warehouse: Warehouse) -> str:
    """Format the stored KPIs as a single line with thousands separators."""
    kpis = warehouse.read("catalog_kpis").first().asDict()
    return " | ".join(f"{name} {count:,}" for name, count in kpis.items())


def refresh_view_dashboard(
    warehouse: Warehouse, selection: ViewSelection = ViewSelection()
) -> DataFrame:
    """Overwrite the wide-view dashboard's tables from one snapshot of the published view and return their row counts.

    The view is materialized once. No report uses cast members, so their bridge table, the largest, is not read.
    """
    view = PublishedView(materialize(warehouse.read(WIDE_VIEW).drop("cast_members")))
    selected = SelectedView(view, selection)
    return _write_reports(
        warehouse,
        {
            "country_comparison": lambda: view_countries.country_comparison(selected),
            "country_genre_mix": lambda: view_countries.country_genre_mix(selected),
            "top_countries_per_type": lambda: view_countries.top_countries_per_type(
                selected
            ),
            "new_vs_returning_directors": lambda: talent.new_vs_returning_directors(
                selected
            ),
            "franchise_distribution": lambda: series.franchise_distribution(selected),
            "view_season_distribution": lambda: series.season_distribution(selected),
            "added_timeline": lambda: timelines.added_timeline(selected),
            "released_timeline": lambda: timelines.released_timeline(selected),
            "added_vs_released": lambda: timelines.added_vs_released(selected),
            "view_filter_options": lambda: catalog.filter_options(view),
            "view_kpis": lambda: catalog.kpis(selected),
            "releases_over_time": lambda: catalog.releases_over_time(selected),
            "rating_counts": lambda: catalog.rating_counts(selected),
            "catalog_listing": lambda: catalog.listing(selected),
        },
    )


def refresh_studies(
    warehouse: Warehouse, raw_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Overwrite each study's table with its results for every year-added range (selection_id, year_lo, year_hi).

    Returns the union of all written rows in a common schema, with nulls for columns that a study does not have.
    """

    def write_study(name: str) -> DataFrame:
        study_df = warehouse.replace(
            name, _STUDIES[name](raw_df, scope=StudyScope(ranges_df))
        )
        if "movies" in study_df.columns:
            study_df = study_df.withColumn("titles", col("movies") + col("tv_shows"))
        return study_df.withColumnsRenamed(_COMMON_COLUMN_NAMES).withColumn(
            "study", lit(name)
        )

    results_df = union_by_name(
        run_concurrently(warehouse.spark, write_study, _STUDIES).values()
    )
    metric_cols = "titles", "directors", "pct", "rank"
    return results_df.select(
        "selection_id", "study", "show_type", "member", "study_year", *metric_cols
    )


def _write_reports(
    warehouse: Warehouse, reports: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    with session_defaults(warehouse.spark, FORCE_SKEW_JOIN_SETTINGS):
        tables = run_concurrently(
            warehouse.spark,
            lambda name: warehouse.replace(name, reports[name]()),
            reports,
        )
    return row_counts(tables, "report", "row_count")
