"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Results are lazy and may still read from here after a call returns, so nothing is removed: give the folder
an expiry rule.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from showloom.errors import CatalogError

# Up to this row count, running a single task costs less than the overhead of a shuffle.
_MAX_SINGLE_PARTITION_ROWS = 100_000


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path accessible to all executors."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it is below the broadcast threshold.
    """
    folder = new_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_summary(counts_df: DataFrame) -> DataFrame:
    """Materialize aggregated counts, coalescing a small result to one partition so later rollups avoid a shuffle."""
    materialized_df = materialize(counts_df)
    return (
        materialized_df.coalesce(1)
        if materialized_df.count() <= _MAX_SINGLE_PARTITION_ROWS
        else materialized_df
    )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise CatalogError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="showloom-"))
    return sc.getCheckpointDir()
