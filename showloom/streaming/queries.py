"""Streaming queries that process all available input in a data folder and then stop.

Each writes to the given warehouse, defaulting to a new one in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from showloom.sources.datasets import dataset_path, read_dataset, read_raw_titles
from showloom.sources.deliveries import write_landing_files
from showloom.sources.folders import limit_listing_parallelism
from showloom.sources.warehouse import Warehouse
from showloom.streaming import landing


def stream_landing_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the delivered CSV files, stream them into a table and return each file's load status and row count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = f"{warehouse.location}/landing"
    write_landing_files(read_dataset(spark, data_dir, "landed_files"), folder)
    with limit_listing_parallelism(spark):
        landing.start_landing_load(warehouse, folder).awaitTermination()
    return landing.build_file_report(warehouse).select("file_id", "loaded", "row_count")
