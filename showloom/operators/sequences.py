"""Distributed row numbering for sorted tables and groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from showloom.sources.scratch import materialize


def with_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each row's zero-based `position` in sort order by numbering rows per partition and adding offsets."""
    index_exprs = {
        "slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(index_exprs)
    )
    row_count = count("*")
    offset = (
        F.sum(row_count).over(Window.orderBy("slice")) - row_count - F.min("position")
    )
    offset_df = partitioned_df.join(
        broadcast(partitioned_df.groupBy("slice").agg(offset.alias("offset"))), "slice"
    )
    return offset_df.select(
        *df.columns, (col("position") + col("offset")).alias("position")
    )


def with_group_sequence(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add a one-based `position`, `group_size`, and the `previous` and `first` values within each ordered group.

    This is equivalent to a window over the group, but avoids shuffling a whole group to a single task. Rows are
    range-partitioned evenly and windows run within each partition. A summary with one row per group and partition
    propagates counts and values across partition boundaries. `group_col` and `value_col` must not contain nulls.
    """
    partitioned_df = materialize(
        # Break ties by source partition ID so that even identical rows can be spread across partitions.
        df.withColumn("source", spark_partition_id())
        .repartitionByRange(group_col, *order_cols, value_col, "source")
        .select(*df.columns, spark_partition_id().alias("slice"))
    )
    local_window = Window.partitionBy("slice", group_col).orderBy(
        *order_cols, value_col
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries_df = _get_partition_boundaries(
        partitioned_df, group_col, order_cols, value_col
    )
    return partitioned_df.join(
        broadcast(boundaries_df), ["slice", group_col], "left"
    ).select(
        *df.columns,
        (coalesce("rows_before", lit(0)) + row_number().over(local_window)).alias(
            "position"
        ),
        coalesce("group_size", count("*").over(unbounded_window)).alias("group_size"),
        coalesce(lag(value_col).over(local_window), "previous").alias("previous"),
        coalesce("first", first(value_col).over(unbounded_window)).alias("first"),
    )


def _get_partition_boundaries(
    partitioned_df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the row offset, group size, and previous and first values for groups that may span partitions.

    Only a partition's last group can continue into the next, so the result has at most two rows per partition.
    """
    last_groups = (
        partitioned_df.groupBy("slice")
        .agg(F.max(group_col).alias(group_col))
        .select(group_col)
    )
    sort_key = struct(*order_cols, col(value_col).alias("value"))
    partition_stats = (
        partitioned_df.join(broadcast(last_groups), group_col, "left_semi")
        .groupBy("slice", group_col)
        .agg(
            count("*").alias("size"),
            F.min(sort_key).alias("head"),
            F.max(sort_key).alias("tail"),
        )
    )
    group_window = Window.partitionBy(group_col).orderBy("slice")
    return partition_stats.select(
        "slice",
        group_col,
        (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
        F.sum("size").over(Window.partitionBy(group_col)).alias("group_size"),
        lag("tail.value").over(group_window).alias("previous"),
        first("head.value").over(group_window).alias("first"),
    )
