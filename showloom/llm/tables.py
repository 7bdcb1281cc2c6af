"""Corpus input tables, each stored as a Parquet file or directory named `<table>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from showloom.sources.datasets import dataset_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table]).parquet(
        dataset_path(data_dir, table)
    )
