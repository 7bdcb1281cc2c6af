"""Reports on TV show seasons and likely sequels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from showloom.functions.numbers import bin_label, bin_number, percent_where, total
from showloom.functions.titles import SEASON_GROUPS
from showloom.model.star import FACTS, GENRES, TITLES
from showloom.operators.counting import find_duplicate_values, sum_by, with_percentage
from showloom.operators.matrices import densify_matrix
from showloom.reports.star.selection import SelectedStar
from showloom.schema import TV_SHOW


def tv_seasons(selected: SelectedStar) -> DataFrame:
    """Return the season count and season group of each show in the season charts."""
    shows = selected.facts("year_added", "seasons").where(col("show_type") == TV_SHOW)
    season_group = bin_label(
        bin_number(col("seasons"), SEASON_GROUPS), SEASON_GROUPS
    ).alias("season_group")
    return shows.select("show_id", "year_added", "duration", "seasons", season_group)


def season_distribution(selected: SelectedStar) -> DataFrame:
    """Return the count and percentage of shows by number of seasons."""
    seasons = col("seasons")
    label = concat(
        seasons.cast("string"), when(seasons > 1, " Seasons").otherwise(" Season")
    )
    return with_percentage(
        _count_shows_by_seasons(selected, FACTS).select(
            seasons, label.alias("label"), "shows"
        ),
        "shows",
    )


def season_group_trends(selected: SelectedStar) -> DataFrame:
    """Count shows by year added and season group. Shows with zero or more than 100 seasons are excluded.

    A show is counted once per title dimension row with its id, or once if there is no matching row.
    """
    # Only ids that are duplicated in the title dimension change the base counts.
    shows = selected.facts("year_added", "seasons").where(col("show_type") == TV_SHOW)
    duplicated_shows = shows.join(
        find_duplicate_values(selected.star[TITLES], "show_id"), "show_id"
    )
    extra_counts = duplicated_shows.select(
        "seasons", "year_added", (col("copies") - 1).alias("shows")
    )
    counts = _count_shows_by_seasons(selected, FACTS, "year_added").unionByName(
        extra_counts
    )
    binned = counts.withColumn("group", bin_number(col("seasons"), SEASON_GROUPS))
    group_counts = sum_by(binned.dropna(), "year_added", "group", amount="shows")
    matrix = densify_matrix(group_counts, "year_added", "group", "shows")
    return matrix.select(
        "year_added",
        bin_label(col("group"), SEASON_GROUPS).alias("season_group"),
        "shows",
    )


def season_genre_matrix(
    selected: SelectedStar, size: int = 10, max_seasons: int = 8
) -> DataFrame:
    """Count shows by number of seasons for the top TV genres. Shows above `max_seasons` only affect the ranking."""
    seasons_in_range = when(col("seasons") <= max_seasons, col("seasons"))
    counts = _count_shows_by_seasons(selected, GENRES, "genre").withColumn(
        "seasons", seasons_in_range
    )
    return densify_matrix(
        counts, "genre", "seasons", "shows", top_rows=size, keep_empty_rows=True
    )


def season_summary(selected: SelectedStar) -> DataFrame:
    """Return one row: the percentages of shows with one season and with three or more, and the maximum season count."""
    seasons = col("seasons")
    return _count_shows_by_seasons(selected, FACTS).agg(
        percent_where("shows", seasons == 1).alias("single_pct"),
        percent_where("shows", seasons >= 3).alias("three_plus_pct"),
        F.max(seasons).alias("max_seasons"),
    )


def sequel_split(selected: SelectedStar) -> DataFrame:
    """Count standalone titles and titles whose name indicates a sequel or series, for each type."""
    return (
        selected.counts(TITLES, "show_type", "is_sequel")
        .groupBy("show_type")
        .agg(
            total("titles", ~col("is_sequel")).alias("standalone"),
            total("titles", col("is_sequel")).alias("sequel_series"),
        )
    )


def _count_shows_by_seasons(
    selected: SelectedStar, table: str, *keys: str
) -> DataFrame:
    counts = selected.counts(table, "show_type", "seasons", *keys).where(
        col("show_type") == TV_SHOW
    )
    return counts.select("seasons", *keys, col("titles").alias("shows"))
