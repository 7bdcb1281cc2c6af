"""Write-audit-publish for the star schema: validate raw rows, write the tables and publish only if all tests pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from showloom.functions.text import is_blank
from showloom.model.star import FACTS, STAR_TABLES, RawStar, Star
from showloom.operators.counting import (
    count_by,
    find_duplicate_values,
    split_large_counts,
    repeat_rows,
    row_counts,
    union_by_name,
)
from showloom.operators.lanes import get_shuffle_partitions
from showloom.plans.modelling import store_test_results
from showloom.plans.runs import JobResult
from showloom.quality.gates import require_columns
from showloom.schema import TITLE_COLUMNS
from showloom.session import run_concurrently
from showloom.sources.scratch import materialize
from showloom.sources.warehouse import ROWS, Warehouse

STAR_QUARANTINE = "star_quarantine"

# Rejection reasons for raw rows, in order of precedence.
RULES = NULL_ID, BLANK_TITLE, EXTRA_COPY, CONFLICTING_ID = (
    "null_id",
    "blank_title",
    "extra_copy",
    "conflicting_id",
)


def validate_titles(raw_df: DataFrame) -> DataFrame:
    """Return all raw rows unchanged, with a `rule` column naming the violated rule, or null for valid rows.

    A row must have a non-null ID and a non-blank title. Among exact duplicates, all but one are rejected as extra
    copies. An ID that is still not unique after deduplication is a conflict. Only rows with duplicate IDs are compared.
    """
    violated_rule = when(isnull("show_id"), NULL_ID).when(
        is_blank("title"), BLANK_TITLE
    )
    flagged_df = raw_df.select(*TITLE_COLUMNS, violated_rule.alias("rule"))
    candidates_df = flagged_df.where(isnull("rule"))
    duplicate_ids = materialize(find_duplicate_values(candidates_df, "show_id"))
    version_counts = materialize(
        count_by(
            candidates_df.join(duplicate_ids, "show_id", "left_semi"),
            *TITLE_COLUMNS,
            name="rows"
        )
    )

    duplicates_df = version_counts.withColumn("rows", col("rows") - 1).where(
        col("rows") > 0
    )
    duplicates_df = repeat_rows(
        split_large_counts(duplicates_df, "rows").repartition(
            get_shuffle_partitions(raw_df.sparkSession)
        ),
        "rows",
    )
    conflicting_ids = materialize(
        find_duplicate_values(version_counts, "show_id").drop("copies")
    )
    return union_by_name(
        [
            flagged_df.where(isnotnull("rule")),
            candidates_df.join(duplicate_ids, "show_id", "left_anti"),
            duplicates_df.withColumn("rule", lit(EXTRA_COPY)),
            version_counts.drop("rows").join(
                conflicting_ids.withColumn("rule", lit(CONFLICTING_ID)),
                "show_id",
                "left",
            ),
        ]
    )


def publish_star(warehouse: Warehouse, raw_df: DataFrame) -> JobResult:
    """Quarantine invalid raw rows, build the star schema from the rest and publish it if all data tests pass.

    Readers see the previous version until then, and it stays in place if a test fails or the job is interrupted.
    The report has an `amount` per `stage` and `item`, computed from the written tables.
    """
    require_columns(raw_df, TITLE_COLUMNS, "The raw table")
    spark = warehouse.spark
    validated_df = materialize(validate_titles(raw_df))
    rejected_df = warehouse.replace(
        STAR_QUARANTINE, validated_df.where(isnotnull("rule"))
    )
    candidate_star = RawStar(validated_df.where(isnull("rule")))
    parts = run_concurrently(
        spark,
        lambda name: warehouse.write_part(name, ROWS, candidate_star[name]),
        STAR_TABLES,
    )
    tables = {name: spark.table(part.table) for name, part in parts.items()}

    test_result = store_test_results(warehouse, Star(tables))
    if test_result.passed:
        for part in parts.values():
            warehouse.publish(part)

    validation_dfs = {
        "accepted": tables[FACTS],
        **{rule: rejected_df.where(col("rule") == rule) for rule in RULES},
    }
    metrics_by_stage = {
        "screen": row_counts(validation_dfs, "item", "amount"),
        "model": row_counts(tables, "item", "amount"),
        "test": test_result.report.withColumnsRenamed(
            {"test_name": "item", "failures": "amount"}
        ),
    }
    report_df = union_by_name(
        df.select(lit(stage).alias("stage"), "item", "amount")
        for stage, df in metrics_by_stage.items()
    )
    return JobResult(report_df, test_result.failure)
