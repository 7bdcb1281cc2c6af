"""Incremental jobs that read their input tables from a data directory.

Jobs write to the given warehouse, defaulting to a new one in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from showloom.changes import merging, snapshots
from showloom.plans.modelling import build_star
from showloom.schema import RAW_TABLE
from showloom.sources.datasets import read_dataset, read_raw_titles
from showloom.sources.warehouse import Warehouse


def raw_titles_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the raw catalogue, merge `title_changes` into it and return the merged rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace(RAW_TABLE, read_raw_titles(spark, data_dir))
    return merging.merge_into_raw(
        warehouse, read_dataset(spark, data_dir, "title_changes")
    )


def star_incremental_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the star schema, merge `title_changes` into it and return row count changes per table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_star(warehouse, read_raw_titles(spark, data_dir))
    return merging.merge_into_star(
        warehouse, read_dataset(spark, data_dir, "title_changes")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed in each snapshot in `title_snapshots`."""
    return snapshots.diff_snapshots(read_dataset(spark, data_dir, "title_snapshots"))


def title_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge `title_snapshots` into the SCD Type 2 history and return every version with its validity period."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return snapshots.merge_history(
        warehouse, read_dataset(spark, data_dir, "title_snapshots")
    )
