"""Build the staging table from the raw catalogue by filling blank values and strictly parsing dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when

from showloom.functions import with_column_no_pushdown
from showloom.functions.dates import parse_long_date
from showloom.functions.text import blank_to_default, is_blank
from showloom.schema import INTERNATIONAL, TITLE_COLUMNS, UNKNOWN

# Per-column defaults for null or blank values.
FILL_VALUES = {
    "director": UNKNOWN,
    "cast_list": UNKNOWN,
    "country": INTERNATIONAL,
    "rating": UNKNOWN,
    "duration": UNKNOWN,
}


def staged_titles(raw_df: DataFrame) -> DataFrame:
    """Clean and return the raw rows that are not quarantined.

    Columns in FILL_VALUES are trimmed and filled. A missing date defaults to 1 January of the release year
    and stays null only if the year is also missing. All other columns pass through unchanged.
    """
    cleaned_columns = {
        column: blank_to_default(column, default)
        for column, default in FILL_VALUES.items()
    }
    cleaned_columns["date_added"] = col("date")
    return (
        _with_parsed_dates(raw_df)
        .where(~col("unreadable"))
        .withColumns(cleaned_columns)
        .select(*TITLE_COLUMNS)
    )


def quarantined_titles(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with unparseable dates, unchanged. Staging never coerces these dates to null."""
    return _with_parsed_dates(raw_df).where("unreadable").select(*TITLE_COLUMNS)


def _with_parsed_dates(raw_df: DataFrame) -> DataFrame:
    default_date = concat(lit("January 01, "), col("release_year").cast("string"))
    date_text = when(is_blank("date_added"), default_date).otherwise(col("date_added"))
    parsed_df = with_column_no_pushdown(raw_df, "date", parse_long_date(date_text))
    return parsed_df.withColumn(
        "unreadable", when(isnull("date"), date_text.isNotNull()).otherwise(False)
    )
