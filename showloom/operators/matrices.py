"""Labelled matrices, stored in long format (row, column, value) so that their schema is fixed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    size,
    struct,
    try_element_at,
    when,
)

from showloom.functions.numbers import total
from showloom.operators.counting import sum_by
from showloom.operators.ranking import flag_top_k_keys, top_k_order


def densify_matrix(
    df: DataFrame,
    row: str,
    column: str,
    value: str,
    *,
    top_rows: int | None = None,
    top_columns: int | None = None,
    keep_empty_rows: bool = False,
    fill: int | None = 0,
) -> DataFrame:
    """Densify a sparse matrix so that it has a cell for every combination of retained row and column labels.

    `top_rows` and `top_columns` keep the labels with the largest totals, each computed over all cells. A
    cell whose column is null or filtered out counts toward its row's total, but is excluded from the output.
    Rows with no remaining cells are dropped unless `keep_empty_rows` is set.

    The result is intended for charts: each axis must have either a top-k limit or low cardinality, such as
    years. An axis with a top-k limit may have any number of labels, but at very high cardinality it is faster
    to apply `filter_top_k_keys` first.
    """
    is_included = col(column).isNotNull()
    if top_columns is not None:
        column_totals = sum_by(df, column, amount=value)
        df = flag_top_k_keys(
            df, column_totals, column, top_k_order(value, column), top_columns, "leads"
        )
        is_included &= col("leads")

    entries = map_from_entries(collect_list(when(is_included, struct(column, value))))
    rows_df = df.groupBy(row).agg(
        entries.alias("entries"), F.sum(value).alias("row_total")
    )
    if top_rows is not None:
        rows_df = rows_df.orderBy(*top_k_order("row_total", row)).limit(top_rows)
    if not keep_empty_rows:
        rows_df = rows_df.where(size("entries") > 0)

    column_labels = array_distinct(
        flatten(collect_set(map_keys("entries")).over(Window.partitionBy()))
    )
    dense_df = rows_df.withColumn("labels", column_labels).select(
        row, "entries", explode("labels").alias(column)
    )
    cell_value = coalesce(try_element_at("entries", col(column)), lit(fill))
    return dense_df.select(row, column, cell_value.alias(value))


def pivot_counts(
    df: DataFrame, row: str, column: str, count_col: str, aliases: Mapping[object, str]
) -> DataFrame:
    """Pivot counts into one column per entry of `aliases`, fill missing counts with 0 and add each row's `total`."""
    pivot_exprs = [
        total(count_col, col(column) == label).alias(alias)
        for label, alias in aliases.items()
    ]
    return df.groupBy(row).agg(*pivot_exprs, total(count_col).alias("total"))
