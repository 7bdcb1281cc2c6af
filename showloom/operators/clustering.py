"""k-means for sparse points, given as one row per `point`, `dimension` and non-zero `value`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from showloom.session import create_summary_df
from showloom.sources.scratch import materialize_summary

# Squared distances within this tolerance are treated as equal, to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def k_means(points: DataFrame, k: int) -> DataFrame:
    """Return each point's zero-based `cluster` and its Euclidean `distance` from that cluster's centroid.

    Seeds are sampled from all points by k-means++. Lloyd's algorithm then runs until no point has a nearer
    centroid, and no cluster is empty unless there are fewer than k distinct points. Centroids stay in DataFrames,
    so there may be any number of dimensions. `points` is read several times, so it should be materialized.
    """
    assignments, sizes = _select_seeds(points, k)
    current_dist = get("distances", col("cluster").cast("int"))
    min_dist = array_min("distances")
    should_move = coalesce(current_dist - min_dist > _ROUNDING_TOLERANCE, lit(True))
    while True:
        scored = materialize_summary(
            _squared_distances(points, assignments, sizes).join(
                assignments, "point", "left"
            )
        )
        target = when(should_move, array_position("distances", min_dist) - 1).otherwise(
            col("cluster")
        )
        num_moved, *sizes = scored.agg(
            count_if(should_move),
            *(count_if(target == cluster) for cluster in range(k)),
        ).first()
        if not num_moved:
            outlier = (
                0 in sizes
                and scored.where(current_dist > _ROUNDING_TOLERANCE)
                .orderBy(current_dist.desc(), "point")
                .first()
            )
            if not outlier:
                return scored.select(
                    "point",
                    "cluster",
                    sqrt(greatest(current_dist, lit(0.0))).alias("distance"),
                )
            empty_cluster = sizes.index(0)
            target = when(col("point") == outlier.point, empty_cluster).otherwise(
                col("cluster")
            )
            sizes[empty_cluster], sizes[outlier.cluster] = 1, sizes[outlier.cluster] - 1
        assignments = scored.select("point", target.alias("cluster"))


def _select_seeds(points: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Select up to k seed points, one per cluster, and return their assignments and the cluster sizes.

    Points are sampled with probability proportional to their squared distance from the nearest existing seed, by
    taking the largest ratio of that distance to an exponential variate derived from the point's hash.
    """
    seeds = []
    schema = f"point {dict(points.dtypes)['point']}, cluster long"
    while True:
        assignments = create_summary_df(points.sparkSession, seeds, schema)
        sizes = [1] * len(seeds) + [0] * (k - len(seeds))
        scored = (
            _squared_distances(points, assignments, sizes)
            if seeds
            else points.withColumn("distances", lit([1]))
        )
        distance = array_min("distances")
        exponential = -log(
            (pmod(xxhash64("point", lit(len(seeds))), lit(2**52)) + 0.5) / 2**52
        )
        candidates = scored.where(distance > _ROUNDING_TOLERANCE).orderBy(
            exponential / distance, "point"
        )
        if len(seeds) == k or not (sampled := candidates.first()):
            return assignments, sizes
        seeds.append((sampled.point, len(seeds)))


def _squared_distances(
    points: DataFrame, assignments: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute each point's squared `distances` to the centroids given by `assignments` (null for an empty cluster)."""
    value = col("value")
    clusters = range(len(sizes))
    means = [
        try_divide(
            F.sum(when(col("cluster") == cluster, value).otherwise(0)),
            lit(sizes[cluster]),
        )
        for cluster in clusters
    ]
    centroids = (
        points.join(assignments, "point")
        .groupBy("dimension")
        .agg(array(*means).alias("centre"))
    )
    centroid = col("centre")
    squared_norms = centroids.agg(
        *(F.sum(centroid[cluster] ** 2) for cluster in clusters)
    ).first()
    # |p - c|^2 = sum of p * (p - 2c) over the point's non-zero dimensions, plus |c|^2.
    distances = [
        F.sum(value * (value - 2 * centroid[cluster])) + squared_norms[cluster]
        for cluster in clusters
    ]
    joined = points.join(centroids, "dimension", "left").withColumn(
        "centre", coalesce(centroid, array_repeat(lit(0.0), len(sizes)))
    )
    return joined.groupBy("point").agg(array(*distances).alias("distances"))
