"""Merge a batch of changes into the stored raw table and star schema.

A merge replaces all rows for each id in the batch with the result of that id's latest change. The result does not
depend on the existing rows, so batches can arrive out of order and an interrupted merge is safe to retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from showloom.changes.feed import admit_changes, surviving_titles
from showloom.changes.patches import replace_titles
from showloom.model.star import STAR_TABLES, RawStar
from showloom.operators.counting import merge_counts, row_counts
from showloom.schema import RAW_TABLE
from showloom.session import run_concurrently
from showloom.sources.warehouse import Warehouse


def merge_into_raw(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Apply a batch of changes to the raw table and return the merged table."""
    latest_changes_df = admit_changes(warehouse, changes_df)
    _, merged_df = replace_titles(
        warehouse, RAW_TABLE, latest_changes_df, surviving_titles(latest_changes_df)
    )
    return merged_df


def merge_into_star(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Apply a batch of changes to the six star schema tables and return removed and added row counts per table.

    Only the changed titles are recomputed. The result equals a full rebuild from the merged raw table.
    """
    latest_changes_df = admit_changes(warehouse, changes_df)
    star_upserts = RawStar(surviving_titles(latest_changes_df))

    def merge_table(name: str) -> dict[str, DataFrame]:
        added_df = star_upserts[name]
        before_df, after_df = replace_titles(
            warehouse, name, latest_changes_df, added_df
        )
        return {"rows_before": before_df, "rows_added": added_df, "row_count": after_df}

    merge_results = run_concurrently(warehouse.spark, merge_table, STAR_TABLES)
    count_dfs = (
        row_counts(
            {name: merge_results[name][metric] for name in STAR_TABLES},
            "table_name",
            metric,
        )
        for metric in ("rows_before", "rows_added", "row_count")
    )
    rows_removed = (col("rows_before") + col("rows_added") - col("row_count")).alias(
        "rows_removed"
    )
    return merge_counts(count_dfs, ["table_name"]).select(
        "table_name", "rows_before", rows_removed, "rows_added", "row_count"
    )
