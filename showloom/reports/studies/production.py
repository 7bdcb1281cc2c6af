"""Production trends by type, genre, rating, country and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    grouping_id,
    lit,
    nullif,
)

from showloom.functions import titles
from showloom.functions.lists import null_if_empty
from showloom.functions.numbers import percent
from showloom.functions.text import blank_to_default
from showloom.operators.counting import count_by, sum_by, with_percentage
from showloom.operators.ranking import top_k_per_group
from showloom.reports.studies.scope import StudyScope
from showloom.schema import MOVIE, SHOW_TYPES, TV_SHOW, UNKNOWN
from showloom.sources.scratch import materialize_summary

# Sentinel for the total over all items of a list. Real items never contain a comma, so it cannot collide.
_ALL_SENTINEL = ","


def genre_type_mix(raw: DataFrame, scope: StudyScope = StudyScope()) -> DataFrame:
    """Return the movie count, TV show count and movie percentage per year added and genre."""
    dated = titles.with_year_added(
        raw.where(col("show_type").isin(*SHOW_TYPES))
    ).dropna(subset="year_added")
    movie_count = count_if(col("show_type") == MOVIE)
    show_count = count_if(col("show_type") == TV_SHOW)
    exploded = dated.withColumn("genre", explode(titles.genres()))
    counts = scope.count(
        exploded, "year_added", "genre", movies=movie_count, tv_shows=show_count
    )
    return counts.withColumn(
        "movie_pct", percent(col("movies"), col("movies") + col("tv_shows"))
    )


def rating_trends(raw: DataFrame) -> DataFrame:
    """Count titles per year added, type and age rating, with the percentage within each year and type."""
    dated = titles.with_year_added(
        raw.where(col("show_type").isin(*SHOW_TYPES))
    ).dropna(subset="year_added")
    counts = count_by(
        dated,
        "year_added",
        "show_type",
        blank_to_default("rating", UNKNOWN).alias("rating"),
        name="titles",
    )
    return with_percentage(counts, "titles", within=["year_added", "show_type"])


def country_release_trends(
    raw: DataFrame, size: int = 10, scope: StudyScope = StudyScope()
) -> DataFrame:
    """For each type, return the top countries' title counts per release year and share of that year's releases."""
    released = scope.rows(
        raw.where(col("show_type").isin(*SHOW_TYPES) & col("release_year").isNotNull())
    )
    exploded = released.withColumn("country", explode(titles.countries()))
    keys = [*scope.keys, "show_type"]
    counts = materialize_summary(
        scope.count(exploded, "show_type", "country", "release_year", titles=count("*"))
    )
    top_countries = top_k_per_group(
        sum_by(counts, *keys, "country", amount="titles"),
        keys,
        "country",
        "titles",
        size,
    )
    return (
        counts.join(
            top_countries if scope.keys else broadcast(top_countries),
            [*keys, "country"],
            "left_semi",
        )
        .join(
            scope.count(released, "show_type", "release_year", releases=count("*")),
            [*keys, "release_year"],
        )
        .withColumn("pct", percent(col("titles"), col("releases")))
        .select(*keys, "country", "release_year", "titles", "pct")
    )


def catalog_cube(raw: DataFrame) -> DataFrame:
    """Build a cube of title counts over type, year added, country and genre.

    `rolled_up` is a bitmask of the rolled-up dimensions: show_type 8, year_added 4, country 2, genre 1.

    Counts are not additive across countries or genres, since a title can have several. Each title is therefore
    also counted under an "all" sentinel in both lists, and only type and year are rolled up from the aggregates.
    """
    exploded = (
        titles.with_year_added(raw)
        .withColumn("genres", _with_all_sentinel(titles.genres()))
        .withColumn("country", explode(_with_all_sentinel(titles.countries())))
        .withColumn("genre", explode_outer("genres"))
    )
    counts = count_by(
        exploded, "show_type", "year_added", "country", "genre", name="titles"
    )
    list_dims = ["country", "genre"]
    grouping_sets = [["show_type", "year_added"], ["show_type"], ["year_added"], []]
    cube = counts.groupingSets(
        [dims + list_dims for dims in grouping_sets], *grouping_sets[0], *list_dims
    ).agg(grouping_id().alias("summed"), F.sum("titles").alias("titles"))
    country_bit, genre_bit = (
        col(column).eqNullSafe(_ALL_SENTINEL).cast("long") for column in list_dims
    )
    return cube.select(
        (col("summed") + 2 * country_bit + genre_bit).alias("rolled_up"),
        "show_type",
        "year_added",
        *(nullif(column, lit(_ALL_SENTINEL)).alias(column) for column in list_dims),
        "titles",
    )


def _with_all_sentinel(items: Column) -> Column:
    """Append the "all" sentinel to an array, first replacing a null or empty array with a single null element."""
    non_empty_items = coalesce(null_if_empty(items), array(lit(None)))
    return array_append(non_empty_items, _ALL_SENTINEL)
