"""PageRank on an undirected graph, computed by power iteration over a sparse block matrix."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nvl2,
    pmod,
    xxhash64,
)

from showloom.functions.numbers import total
from showloom.operators.bundles import Lane, bundle_edges
from showloom.operators.components import symmetrize_edges
from showloom.operators.counting import count_by
from showloom.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 20
_BLOCK_KEY_SCHEMA = "lane int, other int, is_near boolean"
_CONTRIBUTIONS_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, shares array<double>"


def pagerank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    edges_per_lane: int = 1_000_000,
    short_key: Callable[[str], Column] = xxhash64,
) -> DataFrame:
    """Compute the `degree` and `score` of each `node` with a `neighbour`, ignoring self-loops and duplicate edges.

    In each iteration a node divides its score among its neighbours. Nodes are hashed into partitions of about
    `edges_per_lane` edges. The edges between two partitions are stored once, keyed by `short_key`, or by the full
    node names if any keys collide. An iteration then shuffles only an array of contributions per partition pair.
    To avoid skew, the edges of a hub (a node with more than `edges_per_lane` edges) go to its neighbours' partitions.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    edges = edges.where(col("node") != col("neighbour"))
    nodes = materialize(count_by(symmetrize_edges(edges), "node", name="edges"))
    num_nodes, num_keys, num_endpoints = nodes.agg(
        count("*"), count_distinct(short_key("node")), total("edges")
    ).first()
    key_fn = short_key if num_keys == num_nodes else col
    nodes = nodes.withColumn("key", key_fn("node"))
    key_type = dict(nodes.dtypes)["key"]
    num_partitions = num_endpoints // edges_per_lane + 1

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "lane").groupBy("lane")

    def init_contributions(blocks: pa.Table) -> pa.Table:
        return Lane(blocks).send(1 / num_nodes)

    def update_contributions(blocks: pa.Table, contributions: pa.Table) -> pa.Table:
        partition = Lane(blocks)
        return partition.send(
            (1 - damping) / num_nodes + damping * partition.receive(contributions)
        )

    def compute_scores(blocks: pa.Table, contributions: pa.Table) -> pa.Table:
        partition = Lane(blocks)
        scores = (1 - damping) / num_nodes + damping * partition.receive(contributions)
        return pa.table(
            {"key": partition.keys, "degree": partition.degrees, "score": scores}
        )

    hubs = nodes.where(col("edges") > edges_per_lane).select("key")
    partitioned_edges = _partition_edges(
        edges.select(
            key_fn("node").alias("node"), key_fn("neighbour").alias("neighbour")
        ),
        hubs,
        num_partitions,
    )
    edge_blocks = group_by_partition(partitioned_edges).applyInArrow(
        bundle_edges, f"{_BLOCK_KEY_SCHEMA}, keys array<{key_type}>, runs array<int>"
    )
    grouped_blocks = group_by_partition(materialize(edge_blocks))
    contributions = grouped_blocks.applyInArrow(
        init_contributions, _CONTRIBUTIONS_SCHEMA
    )
    for iteration in range(1, iterations):
        contributions = grouped_blocks.cogroup(
            group_by_partition(contributions)
        ).applyInArrow(update_contributions, _CONTRIBUTIONS_SCHEMA)
        if iteration % _CHECKPOINT_INTERVAL == 0:
            contributions = materialize(contributions)
    scores = grouped_blocks.cogroup(group_by_partition(contributions)).applyInArrow(
        compute_scores, f"key {key_type}, degree long, score double"
    )
    return nodes.join(scores, "key").select("node", "degree", "score")


def _partition_edges(
    edges: DataFrame, hubs: DataFrame, num_partitions: int
) -> DataFrame:
    """Orient each edge as (`near`, `far`), regardless of input direction, and hash both endpoints to partitions.

    `lane` is the partition of `near`, and `other` is that of `far`. If either endpoint is a hub, `far` is a hub.
    """
    canonical_edges = edges.select(
        least("node", "neighbour").alias("low"),
        greatest("node", "neighbour").alias("high"),
    )
    flagged_edges = canonical_edges.join(
        broadcast(hubs), col("low") == col("key"), "left"
    )
    # Deduplicate early, since the duplicates of an edge between two hubs may not fit in one partition.
    flagged_edges = flagged_edges.where(isnull("key")).union(
        flagged_edges.where(isnotnull("key")).distinct()
    )
    near = nvl2("key", "high", "low")
    far = nvl2("key", "low", "high")
    near_partition, far_partition = (
        pmod(xxhash64(endpoint), lit(num_partitions)).cast("int")
        for endpoint in (near, far)
    )
    return flagged_edges.select(
        near.alias("near"),
        near_partition.alias("lane"),
        far.alias("far"),
        far_partition.alias("other"),
    )
