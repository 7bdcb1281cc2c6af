"""Tests for title similarity against an all-pairs comparison, and for k-means cluster invariants."""

import math
from collections import Counter

import numpy as np
import pytest

from showloom.analytics import queries
from showloom.operators.clustering import k_means
from showloom.session import create_summary_df
from tests import plain
from tests.helpers import collect_sorted


def build_title_features(rows):
    def completeness_key(row):
        texts = [
            row[name]
            for name in ("description", "listed_in", "country", "director", "cast_list")
        ]
        return len("".join(filter(None, texts)).encode()), [
            (text is not None, text) for text in texts
        ]

    return {
        row["show_id"]: {
            "genres": set(plain.items(row["listed_in"])),
            "countries": set(plain.items(row["country"])),
            "people": plain.parse_people(row["director"], row["cast_list"]),
            "words": plain.words(row["description"]),
        }
        for row in sorted(rows, key=completeness_key)
        if row["show_id"] is not None
    }


def assert_stable_clusters(assignments, vectors, k):
    dimensions = sorted(
        {dimension for vector in vectors.values() for dimension in vector}
    )
    assert sorted(point for point, _, _ in assignments) == sorted(vectors)
    points = np.array(
        [
            [vectors[point].get(dimension, 0) for dimension in dimensions]
            for point, _, _ in assignments
        ]
    )
    cluster_ids = np.array([cluster_id for _, cluster_id, _ in assignments])
    assert set(cluster_ids) == set(range(k))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    for point, (_, cluster_id, distance) in zip(points, assignments):
        distances = np.linalg.norm(centroids - point, axis=1)
        assert (
            distance
            == pytest.approx(distances[cluster_id], abs=1e-6)
            == distances.min()
        )


def cluster(spark, vectors, k):
    rows = [
        (point, *entry) for point, vector in vectors.items() for entry in vector.items()
    ]
    return collect_sorted(
        k_means(
            create_summary_df(
                spark, rows, "point long, dimension string, value double"
            ),
            k,
        )
    )


def test_k_means_uses_all_points_and_dimensions(spark):
    # Each point has a unique dimension, and one of the 1,201 points is an outlier.
    vectors = {
        point: {f"own{point}": 0.1, "xyz"[point % 3]: 3.0} for point in range(1200)
    } | {1200: {"far": 900.0}}
    assignments = cluster(spark, vectors, 4)
    assert_stable_clusters(assignments, vectors, 4)
    assert sorted(Counter(cluster_id for _, cluster_id, _ in assignments).values()) == [
        1,
        400,
        400,
        400,
    ]


def test_k_means_leaves_clusters_empty_only_with_fewer_than_k_distinct_points(spark):
    vectors = {point: {"xy"[point % 2]: 1.0, "w": 0.5} for point in range(12)}
    assert_stable_clusters(cluster(spark, vectors, 5), vectors, 2)
