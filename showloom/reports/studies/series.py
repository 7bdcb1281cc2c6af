"""Studies of TV show renewals and movie sequels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, count_if, lit, when

from showloom.functions import titles, with_column_no_pushdown
from showloom.functions.numbers import percent
from showloom.functions.text import blank_to_default, blank_to_null, first_number
from showloom.operators.sequences import with_group_sequence
from showloom.schema import MOVIE, TV_SHOW, UNKNOWN


def second_season_rates(raw: DataFrame) -> DataFrame:
    """Return the percentages of shows with one, two, and two or more seasons: overall, per genre and per director."""
    seasons = col("seasons")
    shows = with_column_no_pushdown(
        raw.where(col("show_type") == TV_SHOW), "seasons", first_number("duration")
    )
    facets = {
        "all": lit(["all"]),
        "genre": titles.genres(),
        "director": titles.directors(),
    }
    return (
        titles.explode_facets(shows.where(seasons.isNotNull()), facets)
        .groupBy("facet", "member")
        .agg(
            count("*").alias("shows"),
            _percent_matching(seasons == 1).alias("one_season_pct"),
            _percent_matching(seasons == 2).alias("two_season_pct"),
            _percent_matching(seasons >= 2).alias("renewed_pct"),
        )
    )


def continuation_rates(raw: DataFrame) -> DataFrame:
    """Return sequel rates (inferred from movie titles) and renewal rates per genre, rating, country and year added."""
    flags = {
        "sequel": when(col("show_type") == MOVIE, titles.is_sequel("title")),
        "renewed": when(col("show_type") == TV_SHOW, first_number("duration") >= 2),
    }
    facets = {
        "genre": titles.genres(),
        "rating": array(blank_to_default("rating", UNKNOWN)),
        "country": titles.countries(),
        "year_added": array_compact(array(col("year_added").cast("string"))),
    }
    return (
        titles.explode_facets(titles.with_year_added(raw).withColumns(flags), facets)
        .groupBy("facet", "member")
        .agg(
            count("sequel").alias("movies"),
            _percent_matching(col("sequel")).alias("sequel_pct"),
            count("renewed").alias("shows"),
            _percent_matching(col("renewed")).alias("renewed_pct"),
        )
        .where(col("movies") + col("shows") > 0)
    )


def sequel_runtime_creep(raw: DataFrame) -> DataFrame:
    """Return each movie's position in release order and running time change, for franchises of two or more movies."""
    movies = (
        raw.where(col("show_type") == MOVIE)
        .select(
            blank_to_null("title").alias("title"),
            "release_year",
            first_number("duration").alias("minutes"),
        )
        .dropna()
        .withColumn("franchise_base", titles.franchise_base("title"))
    )
    ordered = with_group_sequence(
        movies, "franchise_base", ["release_year", "title"], "minutes"
    )
    return ordered.where(col("group_size") >= 2).select(
        "franchise_base",
        col("position").alias("instalment"),
        "title",
        "release_year",
        "minutes",
        (col("minutes") - col("previous")).alias("minutes_change"),
        (col("minutes") - col("first")).alias("change_from_first"),
    )


def _percent_matching(condition: Column) -> Column:
    """Return an aggregate expression for the percentage of rows where `condition` is true, ignoring nulls."""
    return percent(count_if(condition), count(condition))
