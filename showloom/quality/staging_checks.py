"""Checks for imputed values and remaining nulls in the staging table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, dayofyear, isnull, substring

from showloom.functions.dates import format_date
from showloom.model.staging import FILL_VALUES
from showloom.operators.ranking import get_first_rows
from showloom.session import create_summary_df

logger = logging.getLogger(__name__)

AUDITED_COLUMNS = (
    "director",
    "cast_list",
    "country",
    "date_added",
    "rating",
    "duration",
    "release_year",
)

# Maximum width, in characters, of each long column in the printed sample.
SAMPLE_WIDTHS = {"title": 33, "director": 23, "country": 18}


def audit(staged_df: DataFrame) -> DataFrame:
    """Return one row with the row count, remaining null counts and fill value counts.

    Fill value counts are logged, and remaining nulls log a warning rather than fail the audit.
    Source values that already equal a fill value are indistinguishable from imputed ones and are counted too.
    """
    null_counts = {
        f"null_{column}": count_if(isnull(column)) for column in AUDITED_COLUMNS
    }
    fill_counts = {
        f"filled_{column}": count_if(col(column) == value)
        for column, value in FILL_VALUES.items()
    }
    metrics = {
        "row_count": count("*"),
        **null_counts,
        "total_nulls": sum(null_counts.values()),
        **fill_counts,
    }
    summary = staged_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).first()

    logger.info(
        "Fill-in values in staging: %s", {name: summary[name] for name in fill_counts}
    )
    if summary.total_nulls:
        logger.warning(
            "Nulls left in staging: %s",
            {name: summary[name] for name in null_counts if summary[name]},
        )
    return create_summary_df(
        staged_df.sparkSession, [summary], ", ".join(f"{name} long" for name in metrics)
    )


def sample(staged_df: DataFrame, size: int = 10) -> DataFrame:
    """Return the first staged titles in lexicographic show_id order (`s1`, `s10`, `s2`), formatted for display."""
    formatted_cols = {
        column: substring(column, 1, width) for column, width in SAMPLE_WIDTHS.items()
    }
    formatted_cols["date_added"] = format_date("date_added")
    return get_first_rows(
        staged_df.withColumns(formatted_cols).drop(
            "cast_list", "listed_in", "description"
        ),
        size,
    )


def find_january_first_rows(staged_df: DataFrame) -> DataFrame:
    """Return staged titles dated 1 January, which includes all imputed dates as well as actual 1 January dates."""
    return staged_df.where(dayofyear("date_added") == 1).select(
        "show_id",
        "title",
        "release_year",
        format_date("date_added").alias("date_added"),
    )
