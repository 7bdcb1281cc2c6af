"""Single-pass approximate aggregations. Tasks shuffle fixed-size sketches instead of raw names and values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    spark_partition_id,
    struct,
    when,
)

from showloom.functions import titles
from showloom.functions.lists import concat_arrays
from showloom.functions.text import first_number
from showloom.operators.counting import union_by_name
from showloom.schema import MOVIE

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def people_counts(raw: DataFrame) -> DataFrame:
    """Count titles per year added and estimate yearly and cumulative distinct directors and cast members."""
    dated_df = titles.with_year_added(raw).where(col("year_added").isNotNull())
    credits_df = dated_df.withColumn(
        "directors", concat_arrays(titles.directors())
    ).select(
        "year_added",
        size("directors").alias("directing"),
        posexplode_outer(concat_arrays(col("directors"), titles.cast_members())).alias(
            "place", "person"
        ),
    )
    is_director = col("place") < col("directing")
    roles = {
        "directors": when(is_director, col("person")),
        "cast_members": when(~is_director, col("person")),
    }
    partial_df = credits_df.groupBy("year_added", _sketch_merge_key()).agg(
        count_if(coalesce("place", lit(0)) == 0).alias("titles"),
        *(
            hll_sketch_agg(person, _HLL_LG_CONFIG_K).alias(role)
            for role, person in roles.items()
        ),
    )
    yearly_df = partial_df.groupBy("year_added").agg(
        F.sum("titles").alias("titles"),
        *(hll_union_agg(role).alias(role) for role in roles),
    )
    cumulative_window = Window.orderBy("year_added")
    return yearly_df.select(
        "year_added",
        "titles",
        *(hll_sketch_estimate(role).alias(role) for role in roles),
        hll_sketch_estimate(hll_union_agg("directors").over(cumulative_window)).alias(
            "directors_to_date"
        ),
        hll_sketch_estimate(
            hll_union_agg("cast_members").over(cumulative_window)
        ).alias("cast_to_date"),
    )


def gap_runtime_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate QUANTILES of the release-to-catalogue gap (years) and movie runtime (minutes) per genre."""
    measures = {
        "gap_years": titles.release_gap(col("year_added")),
        "minutes": when(col("show_type") == MOVIE, first_number("duration")),
    }
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("titles"),
            percentile_approx(
                measure, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for measure in measures
    ]
    return (
        titles.with_year_added(raw)
        .withColumns(measures)
        .withColumn("genre", explode(titles.genres()))
        .groupBy("genre")
        .agg(array(*summaries).alias("summaries"))
        .select("genre", inline("summaries"))
        .where(col("titles") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def frequent_people(raw: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find heavy hitters per role: everyone with at least `min_support` of its credits, and nobody below half that.

    The frequent-items sketch overestimates by at most `min_support / 8`. The filter threshold is midway between
    the two bounds to allow for that error on either side.
    """
    max_items_tracked = round(25 / min_support)
    top_k = round(2 / min_support)
    credits_df = union_by_name(
        raw.select(lit(role).alias("credit_role"), explode(people).alias("person"))
        for role, people in (
            ("director", titles.directors()),
            ("cast", titles.cast_members()),
        )
    )
    partial_df = credits_df.groupBy("credit_role", _sketch_merge_key()).agg(
        count("*").alias("credits"),
        expr(f"approx_top_k_accumulate(person, {max_items_tracked})").alias("sketch"),
    )
    merged_df = partial_df.groupBy("credit_role").agg(
        F.sum("credits").alias("total_credits"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_people = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "person", "credits"
    )
    return merged_df.select("credit_role", top_people, "total_credits").where(
        col("credits") >= 0.75 * min_support * col("total_credits")
    )


def _sketch_merge_key() -> Column:
    """Return a key that pre-aggregates sketches in groups of 1,000 partitions, so no single task merges them all."""
    return floor(spark_partition_id() / 1000).alias("merge_group")
