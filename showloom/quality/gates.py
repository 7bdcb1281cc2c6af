"""Data quality gates that a table must pass before a job continues."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from showloom.errors import DataQualityError
from showloom.schema import TITLE_COLUMNS
from showloom.session import has_rows


def require_columns(
    df: DataFrame, expected_columns: Iterable[str], table_name: str
) -> None:
    """Raise DataQualityError listing any missing columns. Extra columns and column order are ignored."""
    missing = [column for column in expected_columns if column not in df.columns]
    if missing:
        raise DataQualityError(f"{table_name} lacks the columns {', '.join(missing)}.")


def require_rows(df: DataFrame, table_name: str) -> None:
    """Raise DataQualityError if the table is empty."""
    if not has_rows(df):
        raise DataQualityError(f"{table_name} has no rows.")


def require_titles(df: DataFrame, table_name: str) -> None:
    """Raise DataQualityError unless the table has all twelve title columns and at least one row."""
    require_columns(df, TITLE_COLUMNS, table_name)
    require_rows(df, table_name)
