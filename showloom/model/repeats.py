"""Split raw rows by id uniqueness. A unique id needs no join because one row holds all of its star schema data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from showloom.operators.counting import find_duplicate_values
from showloom.operators.lanes import with_shuffle_reuse


class DuplicateSplit(NamedTuple):
    """Rows with a null or unique id, and rows with a duplicate id (usually few) plus that id's count in `copies`."""

    single: DataFrame
    repeated: DataFrame


def split_duplicates(raw_df: DataFrame, *columns: str) -> DuplicateSplit:
    """Split rows by whether their show_id is duplicated, keeping show_id and the given columns.

    The catalogue is scanned twice regardless of how often a query uses the result: once for ids, once for the columns.
    """
    selected_df = raw_df.select(*dict.fromkeys(["show_id", *columns]))
    counted_df = with_shuffle_reuse(
        selected_df.join(
            find_duplicate_values(selected_df, "show_id"), "show_id", "left"
        )
    )
    # A separate shuffle lets the duplicate rows be reread without scanning all the other rows.
    duplicates_df = counted_df.where(isnotnull("copies")).hint("rebalance")
    return DuplicateSplit(
        counted_df.where(isnull("copies")).drop("copies"),
        with_shuffle_reuse(duplicates_df),
    )
