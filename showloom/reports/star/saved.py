"""Compute KPIs for all saved selections at once.

Replicating the star schema per selection would multiply the work by the number of selections. Instead, each
selection is assigned one bit of a 64-bit word. Every title gets a bitmask of the selections it matches, and the
dimensions are joined once per word.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from showloom.functions.numbers import total
from showloom.functions.titles import type_totals
from showloom.model.star import COUNTRIES, FACTS, GENRES, RATINGS, TITLES, Star
from showloom.operators.counting import count_by, merge_counts, union_by_name
from showloom.operators.ranges import in_year_range
from showloom.schema import SHOW_TYPES
from showloom.sources.scratch import materialize, materialize_summary


def selection_kpis(star: Star, selections: DataFrame) -> DataFrame:
    """Return the dashboard KPIs for each saved selection, plus the count of titles matching its ratings.

    Null show_types matches movies and TV shows, null ratings matches all ratings, and a null year bound is unbounded.
    """
    indexed = materialize(selections.withColumn("place", monotonically_increasing_id()))
    selections = indexed.withColumns(
        {"word": expr("place div 64"), "bit": expr("shiftleft(1L, int(place % 64))")}
    )
    matches = materialize_summary(_match_counts_to_selections(star[FACTS], selections))
    masks = materialize(_build_id_bitmasks(star[FACTS], matches))
    return merge_counts(
        [
            selections.select("selection_id"),
            matches.groupBy("selection_id").agg(
                F.sum("titles").alias("titles"), *type_totals("titles")
            ),
            _count_distinct_members(star, masks, selections),
            _count_rated_titles(star[RATINGS], masks, selections),
        ],
        keys=["selection_id"],
    )


def _match_counts_to_selections(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Count titles by type and release year, and join each count to every selection it matches."""
    show_types = array_distinct(coalesce("show_types", lit(list(SHOW_TYPES))))
    return (
        count_by(facts, "show_type", "release_year", name="titles")
        .join(selections.withColumn("show_type", explode(show_types)), "show_type")
        .where(in_year_range("release_year"))
        .select("selection_id", "word", "bit", "show_type", "release_year", "titles")
    )


def _build_id_bitmasks(facts: DataFrame, matches: DataFrame) -> DataFrame:
    join_keys = ["show_type", "release_year"]
    masks_by_key = matches.groupBy(*join_keys, "word").agg(bit_or("bit").alias("mask"))
    return (
        facts.join(masks_by_key, join_keys)
        .groupBy("show_id", "word")
        .agg(bit_or("mask").alias("mask"))
    )


def _count_distinct_members(
    star: Star, masks: DataFrame, selections: DataFrame
) -> DataFrame:
    facets = {
        "countries": (COUNTRIES, "country"),
        "genres": (GENRES, "genre"),
        "directors": (TITLES, "director"),
    }
    member_rows = union_by_name(
        star.join(table, masks).select(
            lit(facet).alias("facet"), col(column).alias("member"), "word", "mask"
        )
        for facet, (table, column) in facets.items()
    )
    member_masks = member_rows.groupBy("facet", "member", "word").agg(
        bit_or("mask").alias("mask")
    )
    return (
        _expand_selection_bitmasks(
            count_by(member_masks, "facet", "word", "mask", name="members"), selections
        )
        .groupBy("selection_id")
        .agg(
            *(total("members", col("facet") == facet).alias(facet) for facet in facets)
        )
    )


def _count_rated_titles(
    ratings: DataFrame, masks: DataFrame, selections: DataFrame
) -> DataFrame:
    counts = count_by(
        ratings.join(masks, "show_id"), "rating", "word", "mask", name="rated_titles"
    )
    matches_rating = col("ratings").isNull() | array_contains("ratings", col("rating"))
    return (
        _expand_selection_bitmasks(counts, selections)
        .where(matches_rating)
        .select("selection_id", "rated_titles")
    )


def _expand_selection_bitmasks(
    bitmask_df: DataFrame, selections: DataFrame
) -> DataFrame:
    return bitmask_df.join(selections, "word").where(
        col("mask").bitwiseAND(col("bit")) != 0
    )
