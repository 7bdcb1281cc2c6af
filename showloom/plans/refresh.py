"""The two end-to-end pipelines. Every stage overwrites its tables, so an interrupted run is safe to retry.

Both report rows of `stage`, `item` and `amount`, computed from the written tables. Failed data tests mark a
run as failed, but its tables are kept and its report is returned. `resume` skips the stages that an interrupted
run completed, which is only correct if the input has not changed since.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from showloom.model.star import STAR_TABLES
from showloom.operators.counting import row_counts, union_by_name
from showloom.plans import loading, modelling
from showloom.plans.runs import JobResult, run_stages
from showloom.schema import RAW_TABLE
from showloom.sources.landing import OK, LandedFiles
from showloom.sources.warehouse import Warehouse


def refresh_catalog(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    strict: bool = False,
    resume: bool = False,
    buckets: int | None = None
) -> JobResult:
    """Validate the landed files, load the raw table, then build and test the star schema."""

    @cache
    def get_landed_files() -> LandedFiles:
        return LandedFiles.open(warehouse.spark, landing_dir)

    stages = {
        # Invalid files are reported here, but only fail the load in strict mode.
        "landing": lambda: loading.check_landing(warehouse, get_landed_files()).report,
        "load": lambda: loading.load_raw(warehouse, get_landed_files(), strict),
        "model": lambda: modelling.build_star(
            warehouse, warehouse.read(RAW_TABLE), buckets
        ),
        "test": lambda: modelling.check_star(warehouse),
    }
    failure = run_stages(warehouse, "refresh_catalog", stages, resume)

    landing_results = warehouse.read(loading.LANDING_RESULTS)
    report_df = _build_run_report(
        warehouse,
        landing=_count_table_rows(
            files=landing_results, ok_files=landing_results.where(col("status") == OK)
        ),
        load=_count_table_rows(
            files=landing_results.where(isnull("reason")),
            rows=warehouse.read(RAW_TABLE),
        ),
    )
    return JobResult(report_df, failure)


def clean_and_model(
    warehouse: Warehouse,
    raw_df: DataFrame,
    *,
    strict: bool = False,
    resume: bool = False,
    buckets: int | None = None
) -> JobResult:
    """Stage and audit a raw catalogue, then build the star schema from the raw rows and test it.

    An empty staging table aborts the run before the star schema is modified.
    """
    stages = {
        "staging": lambda: modelling.stage_titles(warehouse, raw_df, strict),
        "model": lambda: modelling.build_star(warehouse, raw_df, buckets),
        "test": lambda: modelling.check_star(warehouse),
    }
    failure = run_stages(warehouse, "clean_and_model", stages, resume)

    audit_df = warehouse.read(modelling.STAGING_AUDIT).withColumnRenamed(
        "row_count", "rows"
    )
    audit_metrics = audit_df.unpivot([], ["rows", "total_nulls"], "item", "amount")
    quarantine_metrics = _count_table_rows(
        quarantined=warehouse.read(modelling.STAGING_QUARANTINE)
    )
    return JobResult(
        _build_run_report(
            warehouse, staging=audit_metrics.unionByName(quarantine_metrics)
        ),
        failure,
    )


def _build_run_report(warehouse: Warehouse, **metrics_by_stage: DataFrame) -> DataFrame:
    """Union the given stage metrics with those of the model and test stages that end both pipelines."""
    metrics_by_stage["model"] = _count_table_rows(
        **{name: warehouse.read(name) for name in STAR_TABLES}
    )
    test_results = warehouse.read(modelling.TEST_RESULTS)
    metrics_by_stage["test"] = test_results.withColumnsRenamed(
        {"test_name": "item", "failures": "amount"}
    )
    return union_by_name(
        df.select(lit(stage).alias("stage"), "item", "amount")
        for stage, df in metrics_by_stage.items()
    )


def _count_table_rows(**tables: DataFrame) -> DataFrame:
    return row_counts(tables, "item", "amount")
