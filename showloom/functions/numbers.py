"""Ranges, bins, conditional sums and percentages."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when


class Bin(NamedTuple):
    """A labelled integer range with inclusive bounds."""

    label: str
    low: int
    high: int


def bin_number(value: Column, bins: Sequence[Bin]) -> Column:
    """Return the 1-based index of the bin containing `value`, or null if no bin matches."""
    cases = (
        when(value.between(low, high), bin_index)
        for bin_index, (_, low, high) in enumerate(bins, 1)
    )
    return coalesce(*cases).cast("long")


def bin_label(bin_index: Column, bins: Sequence[Bin]) -> Column:
    """Look up the label for a 1-based index returned by `bin_number`."""
    return get(lit([label for label, _, _ in bins]), bin_index.cast("int") - 1)


def in_range(
    value: Column, low: int | Column | None, high: int | Column | None
) -> Column:
    """Check that `value` is non-null and within an inclusive range. A bound of None means unbounded."""
    condition = value.isNotNull()
    if low is not None:
        condition &= value >= low
    if high is not None:
        condition &= value <= high
    return condition


def total(count_col: str, condition: Column | None = None) -> Column:
    """Sum `count_col` over the rows matching the optional `condition`, returning 0 if there are none."""
    counts = col(count_col) if condition is None else when(condition, col(count_col))
    return coalesce(F.sum(counts), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is zero."""
    return try_divide(100.0 * numerator, denominator)


def percent_where(count_col: str, condition: Column) -> Column:
    """Return the sum of `count_col` over the rows matching `condition` as a percentage of its overall sum."""
    return percent(total(count_col, condition), total(count_col))
