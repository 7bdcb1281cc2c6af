"""Count aggregations, and the operations that reports apply to pre-aggregated counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, least, lit, sequence

from showloom.functions import ColumnOrName
from showloom.functions.numbers import percent, total
from showloom.session import create_summary_df

_MAX_REPEATS_PER_ROW = 100_000


def count_by(df: DataFrame, *keys: ColumnOrName, name: str) -> DataFrame:
    """Count rows per combination of keys. Null keys are grouped like any other value."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def sum_by(counts: DataFrame, *keys: ColumnOrName, amount: str) -> DataFrame:
    """Roll a table of counts up to coarser keys."""
    return counts.groupBy(*keys).agg(F.sum(amount).alias(amount))


def join_counts(
    left: DataFrame, right: DataFrame, keys: list[str], amount: str, how: str = "inner"
) -> DataFrame:
    """Compute the row counts of a join by multiplying the counts of its pre-aggregated sides."""
    joined = left.join(right.withColumnRenamed(amount, "factor"), keys, how)
    return joined.withColumn(amount, col(amount) * coalesce("factor", lit(1))).drop(
        "factor"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their count in `copies`."""
    counts = count_by(df.where(col(column).isNotNull()), column, name="copies")
    return counts.where(col("copies") > 1)


def with_percentage(
    counts: DataFrame, amount: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `pct`: each row's percentage of its `within` group, or of the whole table."""
    if within:
        denominator = F.sum(amount).over(Window.partitionBy(*within))
    else:
        denominator = counts.agg(F.sum(amount)).scalar()
    return counts.withColumn("pct", percent(col(amount), denominator))


def with_running_total(
    counts: DataFrame, order_col: str, amount: str, name: str
) -> DataFrame:
    """Add the running total of `amount`. The window is unpartitioned, so aggregate to a low-cardinality key first."""
    window = Window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn(name, F.sum(amount).over(window))


def split_large_counts(counts: DataFrame, amount: str) -> DataFrame:
    """Split rows with a large `amount` into several with a capped amount and the same sum. Amounts must be positive."""
    remainders = counts.withColumn(
        amount, explode(sequence(amount, lit(1), lit(-_MAX_REPEATS_PER_ROW)))
    )
    return remainders.withColumn(amount, least(amount, lit(_MAX_REPEATS_PER_ROW)))


def repeat_rows(counts: DataFrame, amount: str) -> DataFrame:
    """Repeat each row `amount` times and drop that column. Amounts must be positive."""
    # Split large counts first to bound the size of the exploded arrays.
    return (
        split_large_counts(counts, amount)
        .withColumn(amount, explode(sequence(lit(1), amount)))
        .drop(amount)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge the count columns of several DataFrames into one row per key, with 0 for missing counts."""
    unioned = union_by_name(dfs)
    aggregates = [
        total(column).alias(column) for column in unioned.columns if column not in keys
    ]
    return unioned.groupBy(*keys).agg(*aggregates)


def row_counts(tables: Mapping[str, DataFrame], key: str, amount: str) -> DataFrame:
    """Count the rows of each named table in a single stage, returning 0 for empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = create_summary_df(
        spark, [(name, 0) for name in tables], f"{key} string, {amount} long"
    )
    ones = (table.select(lit(name), lit(1)) for name, table in tables.items())
    return sum_by(
        reduce(lambda acc, df: acc.union(df), ones, zeros), key, amount=amount
    )
