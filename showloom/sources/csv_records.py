"""Strict CSV record parsing for file-level validation.

Spark's CSV reader is permissive: it pads short records and closes unclosed quotes. It also cannot split a file
with multiline fields. Accepting or rejecting whole files requires detecting malformed records, so records
are extracted from the text source first and then passed to Spark's CSV parser.

Fields are comma-delimited. A double-quoted field may contain commas, doubled quotes and line breaks;
backslashes are literal. Records end in LF or CRLF. A byte-order mark and empty lines are skipped.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    from_csv,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    substr,
    when,
)

from showloom.functions import ColumnOrName
from showloom.functions.text import count_occurrences
from showloom.sources.folders import Location
from showloom.sources.scratch import materialize

# A file up to this size is read by one task, with no shuffle. Larger ones are read in parallel splits.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_RECORD_PATTERN = r'(?:[^"\n]+|"[^"]*"?)++'
_FIELD_AND_COMMA_PATTERN = r'\G((?:[^",]+|"[^"]*")*+),'


def parse_record(record: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse a record into a struct of strings (null if empty). `misfit` is set only on a field count mismatch."""
    # The parser drops NUL characters in the last field, so add a padding field. By default it also treats them as escapes.
    schema_ddl = ", ".join(
        f"{name} string" for name in [*field_names, "padding", "misfit"]
    )
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "misfit",
    }
    return from_csv(concat(record, lit(",")), schema_ddl, options)


def split_raw_fields(record: ColumnOrName) -> Column:
    """Split a record with any number of fields into an array, preserving quotes."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )


def has_open_quote(text: ColumnOrName) -> Column:
    """Return whether the text contains an odd number of double quotes."""
    return count_occurrences(text, '"') % 2 == 1


def read_records(
    texts_df: DataFrame,
    location: Location,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return `path`, `size_bytes`, `is_header` and `record` for the files that `read_texts` found at a location.

    `is_header` and `record` are null in placeholder rows, which only indicate that a file exists.
    """
    is_small = col("_metadata.file_size") <= max(whole_file_bytes, len(codecs.BOM_UTF8))
    records_df = split_texts_into_records(
        texts_df.where(is_small).select(*_file_metadata_columns(), "value")
    )
    # Spark pushes the file size filter down to the file listing, so this checks for large files without opening any.
    if texts_df.where(~is_small).rdd.getNumPartitions() == 0:
        return records_df
    lines_df = texts_df.sparkSession.read.text(
        location, lineSep="\n", recursiveFileLookup=True
    )
    return records_df.unionByName(_assemble_records(lines_df.where(~is_small)))


def split_texts_into_records(texts_df: DataFrame) -> DataFrame:
    """Split whole-file rows (`path`, `size_bytes`, `value`) into records, with the same output as `read_records`."""
    value = col("value")
    text = when(value.startswith("\ufeff"), substr(value, lit(2))).otherwise(value)
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), "\r")
    return texts_df.select(
        "path", "size_bytes", posexplode_outer(records).alias("position", "record")
    ).select(
        "path",
        "size_bytes",
        (col("position") == 0).alias("is_header"),
        _strip_carriage_return("record").alias("record"),
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble text lines into CSV records without reading a whole file in one task.

    A line break is inside a field if and only if an odd number of quotes precede it in the file. The first
    pass counts the lines in each split that open or close a quoted field, which gives every split its initial
    quote state. The second pass parses all splits in parallel (see the two-pass approach in Ge et al.,
    "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019).
    """
    lines_df = lines_df.select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
        has_open_quote("value").cast("long").alias("toggles"),
        (~col("value").isin("", "\r")).cast("long").alias("filled"),
    )
    preceding_window = (
        Window.partitionBy("path", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    annotated_df = materialize(
        lines_df.join(_compute_split_offsets(lines_df), ["path", "split"]).withColumns(
            {
                "toggles_before": col("toggles_before")
                + _sum_over("toggles", preceding_window),
                "is_header": col("filled_before")
                + _sum_over("filled", preceding_window)
                == 0,
            }
        )
    )

    is_fragment = (col("toggles") == 1) | (col("toggles_before") % 2 == 1)
    # Record boundaries are unreliable in a file with an unclosed quote, so its lines are left unmerged.
    needs_merge = is_fragment & ~col("unclosed")
    fragments = sort_array(collect_list(struct("split", "line", "value")))["value"]
    multiline_df = (
        annotated_df.where(needs_merge)
        .groupBy("path", "size_bytes", shiftright("toggles_before", 1))
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(fragments, "\n").alias("value"),
        )
    )
    single_line_df = annotated_df.where(~needs_merge).withColumns(
        {name: when(col("filled") == 1, col(name)) for name in ("is_header", "value")}
    )
    columns = [
        "path",
        "size_bytes",
        "is_header",
        _strip_carriage_return("value").alias("record"),
    ]
    return single_line_df.select(*columns).unionByName(multiline_df.select(*columns))


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Count the quote toggles and non-empty lines before each split, and flag files with an unclosed quote."""
    splits_df = lines_df.groupBy("path", "split").agg(
        F.sum("toggles").alias("toggles"), F.sum("filled").alias("filled")
    )
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return splits_df.select(
        "path",
        "split",
        _sum_over("toggles", preceding_window).alias("toggles_before"),
        _sum_over("filled", preceding_window).alias("filled_before"),
        (F.sum("toggles").over(file_window) % 2 == 1).alias("unclosed"),
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("size_bytes"),
    ]


def _strip_carriage_return(column_name: str) -> Column:
    text = col(column_name)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _sum_over(column_name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column_name).over(window), lit(0))
