"""Metrics for all saved selections in one batch. The view is pre-aggregated before joining to the selections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from showloom.functions.titles import type_totals
from showloom.operators.counting import merge_counts, sum_by
from showloom.operators.ranges import join_year_ranges
from showloom.reports.view.rows import WideView
from showloom.reports.view.selection import SelectedView, contains_any_genre
from showloom.reports.view.talent import credits_by_previous_year, compute_talent_shares
from showloom.session import has_rows
from showloom.sources.scratch import materialize_summary


def selection_kpis(view: WideView, selections: DataFrame) -> DataFrame:
    """For each saved selection, count the titles matching its types and genres, and those added in its year range.

    Null lists and bounds have the same meaning as None in a `ViewSelection`.
    """
    keys = ("show_type", "genres", "year_added")
    counts = materialize_summary(sum_by(view.weighted(*keys), *keys, amount="titles"))
    yearly_counts = join_year_ranges(
        sum_by(counts, "year_added", amount="titles"), "year_added", selections
    )
    return merge_counts(
        [
            selections.select("selection_id"),
            _count_matching_titles(
                view, sum_by(counts, "show_type", "genres", amount="titles"), selections
            ),
            yearly_counts.select("selection_id", col("titles").alias("added_in_range")),
        ],
        keys=["selection_id"],
    )


def selection_directors(view: WideView, selections: DataFrame) -> DataFrame:
    """Compare new and returning directors within the year range of each saved selection."""
    credits = join_year_ranges(
        credits_by_previous_year(SelectedView(view)), "year_added", selections
    )
    previous_year = col("previous_year")
    return compute_talent_shares(
        credits,
        previous_year.isNull() | (previous_year < col("year_lo")),
        "selection_id",
    )


def _count_matching_titles(
    view: WideView, counts: DataFrame, selections: DataFrame
) -> DataFrame:
    # A null join key is a wildcard for any type: emit each row under both its own type and the wildcard.
    wildcard = lit(None).cast("string")
    keyed_counts = counts.where(col("show_type").isNotNull()).withColumn(
        "offered_type", explode(array("show_type", wildcard))
    )
    keyed_selections = selections.select(
        "selection_id",
        col("genres").alias("chosen"),
        explode(
            coalesce(array_distinct(array_compact("show_types")), array(wildcard))
        ).alias("type"),
    )
    default_genre_filter = isnotnull("genres") | lit(
        not has_rows(view.genre_mentions())
    )
    explicit_genre_filter = (size("chosen") == 0) | contains_any_genre(col("chosen"))
    return (
        keyed_counts.join(keyed_selections, col("offered_type").eqNullSafe(col("type")))
        .where(
            when(isnull("chosen"), default_genre_filter).otherwise(
                explicit_genre_filter
            )
        )
        .groupBy("selection_id")
        .agg(F.sum("titles").alias("titles"), *type_totals("titles"))
    )
