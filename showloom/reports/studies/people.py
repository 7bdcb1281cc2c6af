"""Studies of individual directors and cast members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, posexplode

from showloom.functions import titles
from showloom.functions.lists import distinct_items
from showloom.model.repeats import split_duplicates
from showloom.operators.counting import count_by, union_by_name
from showloom.operators.lanes import salted_join, with_shuffle_reuse
from showloom.operators.ranking import top_k, top_k_per_group
from showloom.reports.studies.scope import StudyScope
from showloom.schema import SHOW_TYPES


def top_directors_per_type(
    raw: DataFrame, size: int = 10, scope: StudyScope = StudyScope()
) -> DataFrame:
    """Return the top directors by title count for movies and for TV shows. Each co-director gets a full credit."""
    scoped = scope.rows(raw.where(col("show_type").isin(*SHOW_TYPES)))
    credits = scoped.withColumn("director", explode(titles.directors()))
    counts = scope.count(credits, "show_type", "director", titles=count("*"))
    return top_k_per_group(
        counts, [*scope.keys, "show_type"], "director", "titles", size
    )


def genre_director_influence(
    raw: DataFrame, size: int = 10, scope: StudyScope = StudyScope()
) -> DataFrame:
    """Return the top genres by distinct director count, with the number of titles that credit a director."""
    credits = scope.rows(raw).select(
        "*", posexplode(titles.directors()).alias("place", "name")
    )
    # Count each title only under its first director, so both metrics can be computed in a single pass.
    genre_credits = credits.withColumn("genre", explode(titles.genres()))
    pairs = scope.count(
        genre_credits, "genre", "name", titles=count_if(col("place") == 0)
    )
    counts = pairs.groupBy(*scope.keys, "genre").agg(
        count("*").alias("directors"), F.sum("titles").alias("titles")
    )
    if scope.keys:
        return top_k_per_group(counts, scope.keys, "genre", "directors", size)
    return top_k(counts, "genre", "directors", size)


def top_cast_per_country(raw: DataFrame, size: int = 10) -> DataFrame:
    """Return each country's top cast members by distinct show_id count. Like the cast bridge, includes `Unknown`.

    A unique ID has all its countries and cast members in one row, so only duplicate IDs need a join.
    """
    unique, duplicates = split_duplicates(
        raw.where(isnotnull("show_id")), "country", "cast_list"
    )
    exprs = {
        "country": explode(titles.countries()),
        "cast_name": explode(distinct_items("cast_list")),
    }
    bridges = [
        with_shuffle_reuse(duplicates.select("show_id", expr.alias(name)).distinct())
        for name, expr in exprs.items()
    ]
    unique_id_pairs = unique.withColumn("country", exprs["country"]).withColumn(
        "cast_name", exprs["cast_name"]
    )
    pairs = union_by_name([unique_id_pairs, salted_join(*bridges, "show_id")])
    counts = count_by(pairs, "country", "cast_name", name="titles")
    return top_k_per_group(counts, "country", "cast_name", "titles", size)
