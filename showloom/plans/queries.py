"""Entry points that run the batch jobs on the input tables in a data directory.

Each job writes to the given warehouse, or to a new scratch warehouse by default.
"""

from pyspark.sql import DataFrame, SparkSession

from showloom.model.wide import publish_wide_view
from showloom.plans import dashboards, loading, modelling, publishing, refresh
from showloom.sources.datasets import land_deliveries, read_dataset, read_raw_titles
from showloom.sources.landing import LandedFiles
from showloom.sources.warehouse import Warehouse


def landing_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the delivered CSV files and return the validation result for each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    results_df = loading.check_landing(
        warehouse, LandedFiles.open(spark, land_deliveries(spark, data_dir))
    ).report
    return results_df.select(
        "file_id",
        "size_bytes",
        "status",
        "row_count",
        "column_count",
        "missing_columns",
    )


def raw_load_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the delivered CSV files and return the rejected files with their rejection reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_check(spark, data_dir, warehouse)
    return loading.get_rejected_files(warehouse).drop("path")


def raw_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the delivered CSV files, load the accepted files into the raw table and return its rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    files = LandedFiles.open(spark, land_deliveries(spark, data_dir))
    loading.check_landing(warehouse, files)
    return loading.load_raw(warehouse, files)


def catalog_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land and load the delivered CSV files, build and test the star schema, and return the run report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return refresh.refresh_catalog(warehouse, land_deliveries(spark, data_dir)).report


def stg_titles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the raw catalogue, write it to the staging table and return the staged rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return modelling.stage_titles(warehouse, read_raw_titles(spark, data_dir))


def star_build(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the six star schema tables and return their row and ID counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return modelling.get_star_table_counts(
        modelling.build_star(warehouse, read_raw_titles(spark, data_dir))
    )


def star_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema and return the results of its nine data tests."""
    return modelling.check_star(
        _prepare_star_warehouse(spark, data_dir, warehouse)
    ).report


def star_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine raw rows that would fail a data test, publish the star schema from the rest and return the report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return publishing.publish_star(warehouse, read_raw_titles(spark, data_dir)).report


def clean_and_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage, audit, model and test the raw catalogue, and return the run report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return refresh.clean_and_model(warehouse, read_raw_titles(spark, data_dir)).report


def titles_wide(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, publish the wide view over it and return the view's rows."""
    return publish_wide_view(_prepare_star_warehouse(spark, data_dir, warehouse))


def star_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema and its dashboard datasets, and return each dataset's row count."""
    return dashboards.refresh_star_dashboard(
        _prepare_star_warehouse(spark, data_dir, warehouse)
    )


def view_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the star schema, the wide view and its dashboard datasets, and return each dataset's row count."""
    warehouse = _prepare_star_warehouse(spark, data_dir, warehouse)
    publish_wide_view(warehouse)
    return dashboards.refresh_view_dashboard(warehouse)


def study_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the genre, country and director studies for every saved year-added range, and return their rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ranges_df = read_dataset(spark, data_dir, "view_selections")
    return dashboards.refresh_studies(
        warehouse, read_raw_titles(spark, data_dir), ranges_df
    )


def _prepare_star_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    modelling.build_star(warehouse, read_raw_titles(spark, data_dir))
    return warehouse
