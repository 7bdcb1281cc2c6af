"""Top-k ranking over count tables. Ties are always broken by ascending key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, isnotnull, lit

from showloom.operators.counting import sum_by


def top_k_order(count_col: str, key: str) -> list[Column]:
    """Return the top-k sort order: count descending, then key ascending."""
    return [desc(count_col), asc(key)]


def top_k(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Return the top k rows by `count_col`, with their `rank`. Each task emits only its local top k."""
    sort_order = top_k_order(count_col, key)
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return df.orderBy(*sort_order).limit(k).withColumn("rank", rank)


def top_k_per_group(
    df: DataFrame, group_cols: str | list[str], key: str, count_col: str, k: int
) -> DataFrame:
    """Return the top k rows by `count_col` in each group, with their `rank`.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only k rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_cols).orderBy(*top_k_order(count_col, key))
    )
    top_df = df.withColumn("rank", rank).where(col("rank") <= k)
    return top_df.withColumn("rank", col("rank").cast("long"))


def filter_top_k_keys(df: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """Keep all rows for the k non-null keys with the largest sum of `count_col`."""
    df = df.where(isnotnull(key))
    top_keys = (
        sum_by(df, key, amount=count_col).orderBy(*top_k_order(count_col, key)).limit(k)
    )
    return df.join(broadcast(top_keys.select(key)), key)


def flag_top_k_keys(
    df: DataFrame,
    ranking_df: DataFrame,
    key: str,
    sort_order: Sequence[Column],
    k: int,
    flag_col: str,
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in the top k of `ranking_df` by `sort_order`."""
    top_keys = (
        ranking_df.orderBy(*sort_order).limit(k).select(key, lit(True).alias(flag_col))
    )
    return df.join(broadcast(top_keys), key, "left").fillna({flag_col: False})


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows, sorted by all columns left to right (nulls first) and numbered by `row_no`."""
    row_number = F.row_number().over(Window.orderBy(*df.columns)).cast("long")
    return (
        df.orderBy(*df.columns).limit(num_rows).select(row_number.alias("row_no"), "*")
    )
