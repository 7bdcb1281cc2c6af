"""Validation and ingestion of landed CSV files into the raw table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from showloom.errors import LandingError
from showloom.plans.runs import JobResult
from showloom.quality import raw_checks
from showloom.quality.gates import require_titles
from showloom.schema import RAW_TABLE
from showloom.sources.landing import OK, LandedFiles
from showloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LANDING_RESULTS = "landing_verdicts"


def check_landing(warehouse: Warehouse, files: LandedFiles) -> JobResult:
    """Validate each landed file and store the results. The check passes only if every file's status is `ok`."""
    results_df = warehouse.replace(LANDING_RESULTS, files.verdicts())
    invalid_count, rejected_count = results_df.agg(
        count_if(col("status") != OK), count("reason")
    ).first()
    if rejected_count:
        logger.warning(
            "%d landed files will not load; %s has each one's reason",
            rejected_count,
            LANDING_RESULTS,
        )
    return JobResult(
        results_df,
        f"{invalid_count} landed files are not usable" if invalid_count else None,
    )


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the files rejected by the latest landing check, with their rejection reasons."""
    rejected_df = warehouse.read(LANDING_RESULTS).where(col("reason").isNotNull())
    return rejected_df.select("path", "file_id", "reason", "bad_records")


def load_raw(
    warehouse: Warehouse, files: LandedFiles, strict: bool = False
) -> DataFrame:
    """Overwrite the raw table with the records from the files that `check_landing` accepted, and return it.

    Each file is loaded in full or skipped; with `strict`, any rejected file fails the load. The new table must
    have all twelve columns and at least one row. If the load fails, the existing table is left unchanged.
    """
    if strict and (
        rejected_file := get_rejected_files(warehouse).orderBy("path").first()
    ):
        raise LandingError(
            f"{rejected_file.path} was refused ({rejected_file.reason}); {LANDING_RESULTS} lists all."
        )
    titles_df = files.titles(warehouse.read(LANDING_RESULTS)).drop("path")
    raw_df = warehouse.replace(
        RAW_TABLE, titles_df, verify=lambda df: require_titles(df, "The loaded table")
    )
    sample_lines = (
        " | ".join(map(str, row)) for row in raw_checks.sample(raw_df).collect()
    )
    logger.info("First rows of %s:\n%s", RAW_TABLE, "\n".join(sample_lines))
    return raw_df
