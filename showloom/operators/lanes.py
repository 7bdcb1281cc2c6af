"""Salted joins that distribute the output of high-fanout keys across tasks.

Adaptive query execution (AQE) detects skew from the size of a join's input. A key with a thousand rows on each side
is below that threshold, even though it produces a million output rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from showloom.operators.counting import count_by, split_large_counts, join_counts

# Salt only the keys with the most output rows, to bound the broadcast size. Any other key produces less than
# 1 / _MAX_SKEWED_KEYS of the result and is joined in a single task as usual.
_MAX_SKEWED_KEYS = 100_000
_PAIRS_PER_SALT_BUCKET = 1000
_COPIES_PER_SALT_BUCKET = 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that upstream scans and shuffles run once when a query reuses the DataFrame.

    Spark reuses a shuffle only if the child plans are identical. Passing the rows unchanged through a generator
    blocks the predicate pushdown and column pruning that would make them differ.
    """
    return df.select(inline(array(struct(*df.columns))))


def salted_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner-join two DataFrames, salting each skewed key's larger side and replicating its smaller side.

    The salt is a hash of the row, so rows should be distinct. Both inputs are read twice, so materialize them or
    use `with_shuffle_reuse`.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left_count = col("lefts")
    right_count = col("rights")
    pair_count = left_count.cast("double") * right_count
    key_counts = count_by(left, join_key, name="lefts").join(
        count_by(right, join_key, name="rights"), join_key
    )
    skewed_keys = (
        key_counts.where(pair_count > _PAIRS_PER_SALT_BUCKET)
        .orderBy(pair_count.desc(), join_key)
        .limit(_MAX_SKEWED_KEYS)
    )
    num_salts = least(
        ceil(pair_count / _PAIRS_PER_SALT_BUCKET),
        greatest(left_count, right_count),
        lit(num_partitions),
    ).alias("lanes")
    skewed_keys = broadcast(
        skewed_keys.select(
            join_key, num_salts, (left_count >= right_count).alias("deals_left")
        )
    )

    def add_salt(df: DataFrame, is_left: bool) -> DataFrame:
        row_salt = array(pmod(xxhash64(*df.columns), col("lanes")))
        all_salts = sequence(lit(0), coalesce(col("lanes") - 1, lit(0)))
        salt = explode(
            when(col("deals_left") == is_left, row_salt).otherwise(all_salts)
        ).alias("lane")
        # An explicit partition count prevents AQE from coalescing these small input partitions.
        return (
            df.join(skewed_keys, join_key, "left")
            .select(*df.columns, salt)
            .repartition(num_partitions, join_key, "lane")
        )

    return (
        add_salt(left, True)
        .join(add_salt(right, False), [join_key, "lane"])
        .drop("lane")
    )


def salted_join_counts(
    dfs: Sequence[DataFrame], join_key: str, count_col: str
) -> DataFrame:
    """Left-join count tables and multiply their `count_col` values, for a result that will be expanded into rows.

    Each input's `copies` column is an upper bound on the rows its key represents, and sets the number of salt
    buckets. The first input is salted and the others are replicated to each bucket. Large products are then split
    into smaller counts and repartitioned across all tasks.
    """
    df = dfs[0]
    num_partitions = get_shuffle_partitions(dfs[0].sparkSession)
    num_salts = least(
        ceil(col("copies") / _COPIES_PER_SALT_BUCKET), lit(num_partitions)
    )
    df = df.withColumn("lane", pmod(xxhash64(*df.columns), num_salts)).repartition(
        num_partitions, join_key, "lane"
    )
    for right_df in dfs[1:]:
        replicated_df = right_df.withColumn(
            "lane", explode(sequence(lit(0), num_salts - 1))
        ).drop("copies")
        df = join_counts(df, replicated_df, [join_key, "lane"], count_col, "left")
    return split_large_counts(df.drop("lane", "copies"), count_col).repartition(
        num_partitions
    )
