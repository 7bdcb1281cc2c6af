"""Data quality queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showloom.model.staging import quarantined_titles, staged_titles
from showloom.model.star import FACTS, RawStar, read_star
from showloom.operators.counting import find_duplicate_values
from showloom.plans.modelling import build_star
from showloom.quality import cleanup, raw_checks, staging_checks, star_checks
from showloom.sources.datasets import dataset_path, read_dataset, read_raw_titles
from showloom.sources.warehouse import Warehouse


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each expected column's data type and row, null and blank counts. Fails on missing columns or no rows."""
    return raw_checks.profile(spark.read.parquet(dataset_path(data_dir, "raw_titles")))


def raw_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw titles by id."""
    return raw_checks.sample(read_raw_titles(spark, data_dir))


def unaccepted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title types other than the two accepted values."""
    return raw_checks.find_invalid_types(read_raw_titles(spark, data_dir))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows quarantined during staging, with their dates reparsed in ISO format where possible."""
    return raw_checks.recover_dates(
        quarantined_titles(read_raw_titles(spark, data_dir))
    )


def staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of null and fill value counts for the staging table. Logs a warning if nulls remain."""
    return staging_checks.audit(staged_titles(read_raw_titles(spark, data_dir)))


def staging_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten staged titles, formatted for display."""
    return staging_checks.sample(staged_titles(read_raw_titles(spark, data_dir)))


def fallback_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged titles dated 1 January, for reviewing imputed dates."""
    return staging_checks.find_january_first_rows(
        staged_titles(read_raw_titles(spark, data_dir))
    )


def duplicate_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that fail the fact table's uniqueness test."""
    return find_duplicate_values(
        RawStar(read_raw_titles(spark, data_dir))[FACTS], "show_id"
    )


def star_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count covered, missing and orphan ids in each dimension and bridge table against the stored fact table.

    An existing star schema is checked as is. Otherwise it is built first, in scratch space if no warehouse is given.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(FACTS):
        build_star(warehouse, read_raw_titles(spark, data_dir))
    return star_checks.compute_coverage(read_star(warehouse))


def misplaced_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose rating column contains a duration."""
    return cleanup.find_misplaced_durations(read_raw_titles(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres, countries and people that differ from a more common spelling only in case or Unicode form."""
    return cleanup.find_spelling_variants(read_raw_titles(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are duplicated under a different id."""
    return cleanup.find_duplicate_titles(read_raw_titles(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in `landed_files` that duplicate an earlier file and would load its rows again."""
    return cleanup.find_duplicate_files(read_dataset(spark, data_dir, "landed_files"))
