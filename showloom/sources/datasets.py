"""Readers for the input tables, each a Parquet file or folder named `<table>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from showloom.schema import INPUT_TABLES
from showloom.sources.deliveries import write_landing_files
from showloom.sources.scratch import new_scratch_folder


def dataset_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(dataset_path(data_dir, table))


def read_raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned titles table."""
    return read_dataset(spark, data_dir, "raw_titles")


def land_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Write the CSV files stored in `landed_files` to a new landing folder and return its path."""
    folder = new_scratch_folder(spark, "landing")
    write_landing_files(read_dataset(spark, data_dir, "landed_files"), folder)
    return folder
