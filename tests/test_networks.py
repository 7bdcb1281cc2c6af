"""Tests for connected components and PageRank against brute-force reference implementations."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from showloom.analytics import network, queries
from showloom.operators.components import connected_components
from showloom.operators.kernels import iter_chunks
from showloom.operators.pagerank import pagerank
from showloom.session import create_summary_df
from tests import plain
from tests.helpers import (
    assert_same_rows,
    data_folder,
    collect_plan_metrics,
    create_df,
    sort_rows,
    collect_sorted,
    title,
)


def find_connected_components(cliques):
    components = {}
    for clique in filter(None, cliques):
        overlapping = sorted(
            {
                id(components[n]): components[n] for n in clique if n in components
            }.values(),
            key=len,
        )
        largest = overlapping.pop() if overlapping else set()
        for node in set(clique).union(*overlapping):
            largest.add(node)
            components[node] = largest
    return list(
        {id(component): component for component in components.values()}.values()
    )


def expected_components(rows):
    groups = find_connected_components(
        plain.parse_people(row["director"], row["cast_list"]) for row in rows
    )
    return sort_rows(
        (name, group_id, len(group))
        for group in groups
        for group_id in [min(group)]
        for name in group
    )


def test_collaboration_groups_match_reference_on_sample_catalogue(spark):
    folder = data_folder("sf0.01")
    assert collect_sorted(
        queries.collaboration_groups(spark, folder)
    ) == expected_components(plain.read_raw_rows(folder))


def test_unknown_placeholder_and_duplicate_ids_do_not_create_edges(spark):
    rows = [
        title("s1", director="Unknown", cast_list="Ana, ,Ana"),
        title("s1", director="Unknown, ana", cast_list=None),
        title(None, director=" Bo", cast_list="Bo ,😀,Ｚed"),
        title(
            "s2",
            director=None,
            cast_list=", ".join(f"Extra {i}" for i in range(900)) + ",😀",
        ),
        title("s3", director=",", cast_list=None),
    ]
    assert collect_sorted(
        network.collaboration_groups(create_df(spark, rows))
    ) == expected_components(rows)


def test_connected_components_merges_long_chains_and_hubs_across_chunks(
    spark, as_if_large
):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, node) for node in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    nodes_by_component = defaultdict(set)
    edges_df = create_summary_df(spark, edges, "node long, neighbour long")
    for node, component in connected_components(
        edges_df, edges_per_chunk=100
    ).collect():
        assert node not in nodes_by_component[component]
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        find_connected_components(edges), key=min
    )


@pytest.mark.parametrize("options", [{}, {"edges_per_lane": 7}, {"short_key": length}])
def test_pagerank_is_unaffected_by_partitioning_and_key_collisions(
    spark, as_if_large, options
):
    rng = random.Random(5)
    edges = [
        (rng.choice(["n0", f"n{rng.randrange(40)}"]), f"n{rng.randrange(40)}")
        for _ in range(150)
    ]
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(6):
        contribs = {node: scores[node] / len(neighbours[node]) for node in neighbours}
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85 * sum(map(contribs.get, neighbours[node]))
            for node in neighbours
        }

    edges_df = create_summary_df(
        spark, [*edges, ("alone", "alone")], "node string, neighbour string"
    )
    ranks = pagerank(edges_df, iterations=6, **options).collect()
    assert_same_rows(
        ranks, [(node, len(neighbours[node]), score) for node, score in scores.items()]
    )


def test_pagerank_iteration_shuffles_at_most_one_value_per_directed_edge(
    spark, as_if_large
):
    rng = random.Random(7)
    edges = [(rng.randrange(5000), rng.randrange(5000)) for _ in range(10_000)]
    edges_df = create_summary_df(spark, edges, "node long, neighbour long")
    rank_dfs = (
        pagerank(edges_df, iterations, edges_per_lane=4000) for iterations in (2, 4)
    )
    two_iter_bytes, four_iter_bytes = (
        sum(collect_plan_metrics(df, "Exchange", "dataSize")) for df in rank_dfs
    )
    assert (four_iter_bytes - two_iter_bytes) / 2 <= 8 * 2 * len(edges)


def test_edge_chunk_bytes_stay_bounded_with_long_node_names():
    batch = pa.record_batch(dict.fromkeys(["node", "neighbour"], ["n" * 500] * 1000))
    chunks = list(iter_chunks(iter([batch] * 200), 1_000_000))
    assert sum(map(len, chunks)) == 200_000
    assert max(chunk.nbytes for chunk in chunks) < 35_000_000
