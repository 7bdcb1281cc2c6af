"""Jobs that build and test the staging table and star schema from a raw catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from showloom.errors import DataQualityError
from showloom.model.staging import quarantined_titles, staged_titles
from showloom.model.star import STAR_TABLES, RawStar, Star, read_star
from showloom.operators.counting import union_by_name
from showloom.plans.runs import JobResult
from showloom.quality import staging_checks, star_checks
from showloom.quality.gates import require_columns, require_rows
from showloom.schema import TITLE_COLUMNS
from showloom.session import run_concurrently
from showloom.sources.warehouse import BucketSpec, Warehouse

STAGING_TABLE = "stg_titles"
STAGING_QUARANTINE = "stg_titles_quarantine"
STAGING_AUDIT = "stg_titles_audit"
TEST_RESULTS = "star_test_results"


def stage_titles(
    warehouse: Warehouse, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the staging, quarantine and audit tables, and return the staged rows.

    Rows with an unparseable date are quarantined; with `strict`, any such row fails the job before anything is
    written. An empty result also fails the job and leaves the existing staging table unchanged.
    """
    require_columns(raw_df, TITLE_COLUMNS, "The raw table")
    quarantined_df = quarantined_titles(raw_df)
    if strict and (row := quarantined_df.first()):
        raise DataQualityError(
            f"Title {row.show_id!r} has the unreadable date {row.date_added!r}."
        )

    warehouse.replace(STAGING_QUARANTINE, quarantined_df)
    staged_df = warehouse.replace(
        STAGING_TABLE,
        staged_titles(raw_df),
        verify=lambda df: require_rows(df, "The staging table"),
    )
    warehouse.replace(STAGING_AUDIT, staging_checks.audit(staged_df))
    return staged_df


def build_star(
    warehouse: Warehouse, raw_df: DataFrame, buckets: int | None = None
) -> Star:
    """Create or replace the six star schema tables and return them as read back from the warehouse.

    With `buckets`, each table is shuffled once on write so that later joins on show_id avoid a shuffle. This helps
    frequently read tables, unless they are skewed toward one ID or null, since each bucket is read by a single task.
    """
    require_columns(raw_df, TITLE_COLUMNS, "The raw table")
    star = RawStar(raw_df)
    bucket_spec = BucketSpec(buckets, "show_id") if buckets else None

    def write_table(name: str) -> DataFrame:
        return warehouse.replace(name, star[name], buckets=bucket_spec)

    return Star(run_concurrently(warehouse.spark, write_table, STAR_TABLES))


def check_star(warehouse: Warehouse) -> JobResult:
    """Run all data tests on the stored star schema and store the results. The check fails if any test fails."""
    return store_test_results(warehouse, read_star(warehouse))


def store_test_results(warehouse: Warehouse, star: Star) -> JobResult:
    """Run all data tests on the given star schema, which may be unpublished, and store the results."""
    results_df = warehouse.replace(TEST_RESULTS, star_checks.run_tests(star))
    failed_tests = sorted(
        row.test_name for row in results_df.where(~col("passed")).collect()
    )
    return JobResult(
        results_df, f"Failed tests: {', '.join(failed_tests)}" if failed_tests else None
    )


def get_star_table_counts(star: Star) -> DataFrame:
    """Return the number of rows, distinct IDs and null IDs in each star schema table."""
    return union_by_name(
        star[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("show_id").alias("show_ids"),
            count_if(isnull("show_id")).alias("null_ids"),
        )
        for name in STAR_TABLES
    )
