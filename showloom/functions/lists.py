"""Helpers for parsing comma-separated lists. A null string parses to a null array."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_substr,
)

from showloom.functions import ColumnOrName

# Matches one item from its first to its last non-whitespace character. This splits, trims and skips empty items
# in a single pass and, unlike higher-order functions, supports code generation.
_ITEM_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def all_items(text: ColumnOrName) -> Column:
    """Split into trimmed items, preserving order, empty items and duplicates."""
    return regexp_extract_all(
        concat(text, lit(",")), lit(rf"(?U)\s*+((?:{_ITEM_PATTERN})?)\s*+,"), 1
    )


def distinct_items(text: ColumnOrName) -> Column:
    """Split into trimmed, non-empty, deduplicated items in order of first occurrence."""
    return array_distinct(regexp_extract_all(text, lit(_ITEM_PATTERN), 0))


def first_item(text: ColumnOrName) -> Column:
    """Return the first non-empty item, trimmed, or null if there is none."""
    return regexp_substr(text, lit(_ITEM_PATTERN))


def concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, treating null arrays as empty."""
    return concat(*(coalesce(array, F.array()) for array in arrays))


def null_if_empty(array: Column) -> Column:
    """Replace an empty array with null."""
    return nullif(array, F.array())
