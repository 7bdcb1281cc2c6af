"""Range joins on calendar years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from showloom.functions.dates import FIRST_YEAR, LAST_YEAR


def in_year_range(year_col: str) -> Column:
    """Check whether the year is between the row's year_lo and year_hi, inclusive. A null bound means unbounded."""
    year = col(year_col)
    return year.between(coalesce("year_lo", year), coalesce("year_hi", year))


def join_year_ranges(df: DataFrame, year_col: str, ranges_df: DataFrame) -> DataFrame:
    """Join each row to every range (year_lo, year_hi) that contains its calendar year.

    Each range is exploded into one row per century it overlaps, at most 100. This turns the range join into an
    equi-join, which Spark can shuffle instead of running a nested loop join.
    """
    lower_bound = greatest("year_lo", lit(FIRST_YEAR))
    upper_bound = least("year_hi", lit(LAST_YEAR))
    centuries = when(
        lower_bound <= upper_bound,
        sequence(floor(lower_bound / 100), floor(upper_bound / 100)),
    )
    return (
        df.withColumn("century", floor(col(year_col) / 100))
        .join(ranges_df.withColumn("century", explode(centuries)), "century")
        .where(in_year_range(year_col))
        .drop("century")
    )
