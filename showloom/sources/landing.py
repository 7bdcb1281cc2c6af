"""Validate the CSV files in the landing folder and read titles from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    getbit,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from showloom.errors import LandingError
from showloom.functions.numbers import total
from showloom.schema import CSV_HEADER, TITLE_COLUMNS
from showloom.session import has_rows
from showloom.sources.csv_records import (
    MAX_WHOLE_FILE_BYTES,
    has_open_quote,
    parse_record,
    split_raw_fields,
    read_records,
)
from showloom.sources.folders import (
    Location,
    list_nonempty_files,
    read_texts,
    list_empty_files,
)

OK = "ok"
EMPTY = "empty"
BROKEN = "broken"
MISSING_COLUMNS = "missing_columns"

_BYTES_PER_TASK = 128 * 1024 * 1024
_MAX_BROADCAST_PATHS = 200_000

VALIDATION_RESULT_SCHEMA = (
    "path string, file_id long, size_bytes long, status string, row_count long, column_count long, "
    "missing_columns string, reason string, bad_records long"
)


@dataclass(frozen=True)
class LandedFiles:
    """A set of CSV files: the `paths` and `records` of non-empty files, plus the paths of zero-byte files."""

    paths: DataFrame
    records: DataFrame
    zero_byte_paths: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> LandedFiles:
        """Read the files currently in a landing folder. Raise LandingError if it is missing or has no files."""
        files = cls.at(spark, folder, list_empty_files(spark, folder), whole_file_bytes)
        if not has_rows(files.paths) and not has_rows(files.zero_byte_paths):
            raise LandingError(f"The landing folder {folder} holds no file.")
        return files

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: Location,
        zero_byte_df: DataFrame,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> LandedFiles:
        """Read the files that Spark finds at a location and include the given zero-byte files."""
        texts_df = read_texts(spark, location)
        if texts_df is None:
            raise LandingError(f"The landing folder {location} does not exist.")
        records_df = read_records(texts_df, location, whole_file_bytes)
        # List the paths last so that they include the source file of every record.
        return cls(list_nonempty_files(spark, location), records_df, zero_byte_df)

    def verdicts(self) -> DataFrame:
        """Return one validation result per file; see `validate_files`."""
        return validate_files(
            self.records.unionByName(self.zero_byte_paths, allowMissingColumns=True)
        )

    def titles(self, validation_df: DataFrame) -> DataFrame:
        """Return the data records of valid files as `path` plus the raw table's columns, mapped by position."""
        files_df = self.paths.join(validation_df, "path", "full")
        is_valid = isnotnull("status") & isnull("reason")
        valid_bytes, rejected_count = files_df.agg(
            total("size_bytes", is_valid), count_if(~is_valid)
        ).first()
        rejected_df = files_df.where(~is_valid).select(
            "path", lit(True).alias("refused")
        )
        if rejected_count <= _MAX_BROADCAST_PATHS:
            rejected_df = broadcast(rejected_df)
        records_df = self.records.where(~col("is_header"))
        # Coalesce to avoid small output files: Spark assigns each task only a few input files, however small.
        records_df = records_df.coalesce(
            max(
                valid_bytes // _BYTES_PER_TASK,
                validation_df.sparkSession.sparkContext.defaultParallelism,
            )
        )
        # Spark would push an anti join below the coalesce and count its hash table against task memory once per split.
        records_df = records_df.join(rejected_df, "path", "left").where(
            isnull("refused")
        )
        titles_df = records_df.withColumn(
            "fields", parse_record("record", TITLE_COLUMNS)
        ).select("path", "fields.*")
        return titles_df.withColumn(
            "release_year", col("release_year").cast("long")
        ).select("path", *TITLE_COLUMNS)


def validate_files(records_df: DataFrame) -> DataFrame:
    """Validate CSV records and return one row per file with its structural `status` and rejection `reason`.

    `status` is `empty` if there is no header, `broken` if a quote is unclosed, `missing_columns` if the header
    lacks an expected column, and `ok` otherwise. `reason` is null for a valid file. Otherwise it is the failing
    status, `field_count` if a record does not have twelve fields, or `bad_year` if a release year is not an
    integer. For the last two reasons, `bad_records` counts the records that failed that check.
    """
    is_data = ~col("is_header")
    parsed_columns = {
        "names": when(col("is_header"), split_raw_fields("record")),
        "fields": when(is_data, parse_record("record", TITLE_COLUMNS)),
    }
    file_stats_df = (
        records_df.withColumns(parsed_columns)
        .groupBy("path")
        .agg(
            coalesce(F.max("size_bytes"), lit(0)).alias("size_bytes"),
            bool_or(has_open_quote("record")).alias("unclosed"),
            count_if(is_data).alias("row_count"),
            F.max(array_size("names")).cast("long").alias("column_count"),
            F.max(_encode_header_bitmask("names")).alias("present"),
            count("fields.misfit").alias("bad_widths"),
            count_if(~_is_integer(col("fields.release_year"))).alias("bad_years"),
        )
    )
    return _classify_files(file_stats_df)


def file_id() -> Column:
    """Extract the numeric suffix of the file name in `path` (17 for `titles_17.csv`), or null if there is none."""
    return regexp_extract("path", r"((?:(?<=_)-)?[0-9]+)\.csv\z", 1).try_cast("long")


def _is_integer(text: Column) -> Column:
    """Return whether the text is an optionally signed integer that fits in 64 bits, or null for null input."""
    return when(
        text.isNotNull(),
        text.rlike(r"\A[+-]?[0-9]+\z") & text.try_cast("long").isNotNull(),
    )


def _encode_header_bitmask(header_col: str) -> Column:
    """Set one bit per expected column in the header. Numbers allow hash aggregation; strings would force a sort."""
    return sum(
        when(
            array_contains(header_col, name) | array_contains(header_col, f'"{name}"'),
            1 << bit,
        ).otherwise(0)
        for bit, name in enumerate(CSV_HEADER)
    )


def _decode_missing_columns(bitmask: Column) -> Column:
    return concat_ws(
        ", ", F.filter(lit(list(CSV_HEADER)), lambda _, bit: getbit(bitmask, bit) == 0)
    )


def _classify_files(file_stats_df: DataFrame) -> DataFrame:
    status = (
        when(col("column_count").isNull(), EMPTY)
        .when(col("unclosed"), BROKEN)
        .when(bit_count("present") < len(CSV_HEADER), MISSING_COLUMNS)
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    is_readable = ~col("status").isin(EMPTY, BROKEN)
    bad_widths = col("bad_widths")
    bad_years = col("bad_years")
    reason = (
        when(~is_ok, col("status"))
        .when(bad_widths > 0, "field_count")
        .when(bad_years > 0, "bad_year")
    )
    return file_stats_df.withColumn("status", status).select(
        "path",
        file_id().alias("file_id"),
        "size_bytes",
        "status",
        when(is_readable, col("row_count")).alias("row_count"),
        when(is_readable, col("column_count")).alias("column_count"),
        when(is_readable, _decode_missing_columns(col("present"))).alias(
            "missing_columns"
        ),
        reason.alias("reason"),
        when(is_ok & (bad_widths > 0), bad_widths)
        .when(is_ok & (bad_years > 0), bad_years)
        .alias("bad_records"),
    )
