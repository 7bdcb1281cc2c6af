"""Graph analysis of collaborations between directors and cast members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, get

from showloom.functions import titles, with_column_no_pushdown
from showloom.operators.components import connected_components
from showloom.operators.pagerank import pagerank
from showloom.sources.scratch import materialize


def collaboration_groups(raw: DataFrame) -> DataFrame:
    """Return the name and size of each person's connected component in the graph of shared titles.

    A component is named after its lexicographically first member. Linking each person to a title's first credited
    person gives the same components as generating all pairs, with only one edge per credit.
    """
    teams_df = with_column_no_pushdown(raw, "team", titles.credited_people()).select(
        "team", get("team", 0).alias("neighbour")
    )
    members_df = materialize(
        connected_components(
            teams_df.select(explode("team").alias("node"), "neighbour")
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    # The join is usually skewed to one component. Materializing both sides lets Spark broadcast or split partitions.
    return (
        members_df.join(materialize(groups_df), "component")
        .drop("component")
        .withColumnRenamed("node", "person")
    )


def talent_rank(raw: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the partner count (degree) and PageRank of each person with at least one partner.

    Two people are partners if one directs a title that has the other in its cast.
    """
    director_credits_df = raw.withColumn("node", explode(titles.directors()))
    edges_df = director_credits_df.select(
        "node", explode(titles.cast_members()).alias("neighbour")
    )
    return pagerank(edges_df, iterations).withColumnsRenamed(
        {"node": "person", "degree": "partners"}
    )
