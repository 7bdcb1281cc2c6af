"""Diff successive full snapshots and build an SCD Type 2 history from them.

A version is a distinct combination of the twelve title columns. Comparisons are exact and null-safe,
and rows without a show_id are ignored. Grouping by version rather than by id avoids skew when one id has
very many distinct rows.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_union,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from showloom.schema import TITLE_COLUMNS
from showloom.session import create_summary_df
from showloom.sources.scratch import materialize
from showloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

HISTORY_TABLE = "title_history"

_CONTENT_COLUMNS = [column for column in TITLE_COLUMNS if column != "show_id"]

# The batch_id of closed versions is the number of previously merged snapshots, so an interrupted merge's batch stays
# hidden until the next merge overwrites it. The unused merged_days CTE commits the dates atomically with the rows.
_HISTORY_VIEW_SQL = """
WITH merged_days AS (SELECT * FROM {days})
SELECT * FROM {valid}
UNION ALL
SELECT * EXCEPT (batch_id) FROM {closed} WHERE batch_id <= {last_batch:d}
"""


def diff_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the ids `added`, `removed` or `changed` in each snapshot relative to the previous one.

    Each id is compared by its set of versions in a snapshot. For a changed id, changed_columns lists the
    columns whose sets of values differ.
    """
    dates = _collect_snapshot_dates(snapshots_df)
    versions_df = materialize(
        _with_snapshot_number(snapshots_df, dates)
        .groupBy(*TITLE_COLUMNS)
        .agg(_collect_snapshot_numbers())
    )

    snapshots_to_compare = array_union("exports", _next_snapshot_numbers("exports"))
    diff_df = (
        _with_presence_flags(
            versions_df.withColumn("export", explode(snapshots_to_compare))
        )
        .where(col("export").between(2, len(dates)))
        .groupBy("show_id", "export")
        .agg(
            *_aggregate_presence_flags(), bool_or(_presence_changed()).alias("differs")
        )
        .where("differs")
    )
    added_or_removed_df = diff_df.where(_presence_changed()).withColumn(
        "change_kind", when(col("now"), "added").otherwise("removed")
    )
    changed_df = _find_changed_columns(
        versions_df, diff_df.where(~_presence_changed()).select("show_id", "export")
    )
    return added_or_removed_df.unionByName(changed_df, allowMissingColumns=True).select(
        _snapshot_date(col("export"), dates).alias("snapshot_date"),
        "show_id",
        "change_kind",
        "changed_columns",
    )


def extend_history(
    history_df: DataFrame | None,
    snapshots_df: DataFrame,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Extend a history with later snapshots, returning one row per version and contiguous validity period.

    valid_from is the period's first snapshot date; valid_to is the first snapshot date after it, or null if current.
    `dates` are the sorted snapshot dates and default to those present in `snapshots_df`.
    """
    dates = _collect_snapshot_dates(snapshots_df) if dates is None else dates
    records_df = _with_snapshot_number(snapshots_df, dates).withColumn(
        "valid_from", lit(None).cast("date")
    )
    if history_df is not None:
        # Treat the current versions as snapshot 0, immediately before the new snapshots.
        current_df = history_df.where(isnull("valid_to")).drop("valid_to")
        records_df = records_df.unionByName(current_df.withColumn("export", lit(0)))

    versions_df = records_df.groupBy(*TITLE_COLUMNS).agg(
        _collect_snapshot_numbers(), F.min("valid_from").alias("since")
    )
    starts = array_except("exports", _next_snapshot_numbers("exports")).alias("start")
    ends = array_except(_next_snapshot_numbers("exports"), "exports").alias("end")
    periods_df = versions_df.select(
        *TITLE_COLUMNS, "since", inline(arrays_zip(starts, ends))
    ).select(
        *TITLE_COLUMNS,
        coalesce(_snapshot_date(col("start"), dates), "since").alias("valid_from"),
        _snapshot_date(col("end"), dates).alias("valid_to"),
    )
    return (
        periods_df
        if history_df is None
        else periods_df.unionByName(history_df.where(col("valid_to").isNotNull()))
    )


def merge_history(warehouse: Warehouse, snapshots_df: DataFrame) -> DataFrame:
    """Merge snapshots into the history table, creating it if needed, and return the table.

    The merge is idempotent: snapshot dates that have already been merged are tracked and skipped.
    Newer snapshots append the versions they close and rewrite only the current versions.
    Backfilling a snapshot older than an already merged one rewrites the whole history.
    """
    spark = warehouse.spark
    parts = warehouse.parts(HISTORY_TABLE)
    merged_dates = (
        _collect_snapshot_dates(spark.table(parts["days"].table)) if parts else []
    )
    new_dates = sorted(set(_collect_snapshot_dates(snapshots_df)) - set(merged_dates))
    if parts and not new_dates:
        logger.info("%s has all these exports already", HISTORY_TABLE)
        return warehouse.read(HISTORY_TABLE)

    source_df = snapshots_df.where(col("snapshot_date").isin(new_dates))
    if merged_dates and new_dates[0] > merged_dates[-1]:
        versions_df = extend_history(
            spark.table(parts["valid"].table), source_df, new_dates
        )
        closed_part = parts["closed"]
    else:
        if merged_dates:
            source_df = source_df.unionByName(
                _reconstruct_snapshots(warehouse.read(HISTORY_TABLE), merged_dates)
            )
        versions_df = extend_history(None, source_df, sorted(merged_dates + new_dates))
        closed_part = warehouse.batched_part(
            HISTORY_TABLE, "closed", versions_df.schema.toDDL()
        )

    versions_df = materialize(versions_df)
    is_current = isnull("valid_to")
    warehouse.replace_batch(
        closed_part, versions_df.where(~is_current), batch_id=len(merged_dates)
    )
    current_part = warehouse.write_part(
        HISTORY_TABLE, "valid", versions_df.where(is_current)
    )
    dates_df = create_summary_df(
        spark, [(day,) for day in merged_dates + new_dates], "snapshot_date date"
    )
    dates_part = warehouse.write_part(HISTORY_TABLE, "days", dates_df.coalesce(1))
    query = _HISTORY_VIEW_SQL.format(
        valid=current_part.table,
        closed=closed_part.table,
        days=dates_part.table,
        last_batch=len(merged_dates),
    )
    return warehouse.create_view(HISTORY_TABLE, query)


def _reconstruct_snapshots(history_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Rebuild the snapshots for `dates` from the history. Duplicates and rows without a show_id are not recovered."""
    valid_dates = F.filter(
        _date_array(dates),
        lambda day: (day >= col("valid_from"))
        & coalesce(day < col("valid_to"), lit(True)),
    )
    return history_df.select(
        explode(valid_dates).alias("snapshot_date"), *TITLE_COLUMNS
    )


def _collect_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Collect the sorted, distinct snapshot dates to the driver. Their count is independent of the catalogue size."""
    return sorted(
        day for (day,) in snapshots_df.select("snapshot_date").distinct().collect()
    )


def _with_snapshot_number(snapshots_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Drop rows with a null show_id and add the 1-based snapshot number as `export`."""
    snapshot_number = array_position(_date_array(dates), col("snapshot_date")).cast(
        "int"
    )
    return snapshots_df.where(col("show_id").isNotNull()).select(
        *TITLE_COLUMNS, snapshot_number.alias("export")
    )


def _date_array(dates: Sequence[date]) -> Column:
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def _snapshot_date(snapshot_number: Column, dates: Sequence[date]) -> Column:
    return get(_date_array(dates), snapshot_number - 1)


def _collect_snapshot_numbers() -> Column:
    return sort_array(collect_set("export")).alias("exports")


def _next_snapshot_numbers(snapshot_numbers_col: str) -> Column:
    return transform(snapshot_numbers_col, lambda number: number + 1)


def _with_presence_flags(versions_df: DataFrame) -> DataFrame:
    """Flag whether the version is present in the row's snapshot (`now`) and in the previous one (`before`)."""
    snapshot_number = col("export")
    return versions_df.withColumns(
        {
            "before": array_contains("exports", snapshot_number - 1),
            "now": array_contains("exports", snapshot_number),
        }
    )


def _aggregate_presence_flags() -> list[Column]:
    return [bool_or(flag).alias(flag) for flag in ("before", "now")]


def _presence_changed() -> Column:
    return col("before") != col("now")


def _find_changed_columns(
    versions_df: DataFrame, changed_keys_df: DataFrame
) -> DataFrame:
    values = array(*(col(column).cast("string") for column in _CONTENT_COLUMNS))
    changed_column_names = [
        when(bool_or(_presence_changed() & (col("place") == index)), column)
        for index, column in enumerate(_CONTENT_COLUMNS)
    ]
    return (
        _with_presence_flags(versions_df.join(changed_keys_df, "show_id"))
        .where(col("before") | col("now"))
        .select(
            "show_id",
            "export",
            "before",
            "now",
            posexplode(values).alias("place", "value"),
        )
        .groupBy("show_id", "export", "place", "value")
        .agg(*_aggregate_presence_flags())
        .groupBy("show_id", "export")
        .agg(
            lit("changed").alias("change_kind"),
            concat_ws(",", *changed_column_names).alias("changed_columns"),
        )
    )
