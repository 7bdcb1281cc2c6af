"""Profiling and data quality checks for the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from showloom.functions.dates import parse_iso_date
from showloom.functions.text import is_blank
from showloom.operators.counting import count_by
from showloom.operators.ranking import get_first_rows
from showloom.quality.gates import require_titles
from showloom.schema import SHOW_TYPES, TITLE_COLUMNS


def profile(raw_df: DataFrame) -> DataFrame:
    """Return the stored data type and the row, null and blank counts of each expected column in a single scan.

    Raises DataQualityError if a column is missing or the table is empty.
    """
    require_titles(raw_df, "The raw table")
    data_types = dict(raw_df.dtypes)
    profiles = [
        struct(
            lit(column).alias("column_name"),
            lit(data_types[column]).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            count_if(isnotnull(column) & is_blank(col(column).cast("string"))).alias(
                "blank_count"
            ),
        )
        for column in TITLE_COLUMNS
    ]
    return raw_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def sample(raw_df: DataFrame, size: int = 10) -> DataFrame:
    """Return the first rows by show_id, with a subset of columns for spot-checking a load."""
    return get_first_rows(
        raw_df.select(
            "show_id", "show_type", "title", "release_year", "rating", "duration"
        ),
        size,
    )


def find_invalid_types(raw_df: DataFrame) -> DataFrame:
    """Count titles for each non-null type that is not exactly `Movie` or `TV Show`."""
    return count_by(
        raw_df.where(~col("show_type").isin(*SHOW_TYPES)), "show_type", name="titles"
    )


def recover_dates(quarantined_df: DataFrame) -> DataFrame:
    """Return each quarantined row's date string, and the parsed date if it is in ISO format (`2021-09-05`)."""
    return quarantined_df.select(
        "show_id",
        col("date_added").alias("date_text"),
        parse_iso_date("date_added").alias("recovered_date"),
    )
