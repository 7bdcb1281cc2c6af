"""Schemas and constants for the catalogue's input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_TABLE = "raw_titles"

MOVIE = "Movie"
TV_SHOW = "TV Show"
SHOW_TYPES = (MOVIE, TV_SHOW)

# Defaults used to fill missing values during cleaning.
UNKNOWN = "Unknown"
INTERNATIONAL = "International"

# Column names in the header of a delivered CSV file.
CSV_HEADER = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)


def _build_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


# `type` and `cast` are SQL keywords, so tables store them as show_type and cast_list.
TITLES_SCHEMA = StructType(
    _build_fields(
        show_id=StringType(),
        show_type=StringType(),
        title=StringType(),
        director=StringType(),
        cast_list=StringType(),
        country=StringType(),
        date_added=StringType(),
        release_year=LongType(),
        rating=StringType(),
        duration=StringType(),
        listed_in=StringType(),
        description=StringType(),
    )
)
TITLE_COLUMNS = tuple(TITLES_SCHEMA.names)

CHANGES_SCHEMA = StructType(
    _build_fields(
        change_id=LongType(),
        change_kind=StringType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )
    + TITLES_SCHEMA.fields
)

SNAPSHOTS_SCHEMA = StructType(
    _build_fields(snapshot_date=DateType()) + TITLES_SCHEMA.fields
)

DELIVERIES_SCHEMA = StructType(
    _build_fields(
        file_id=LongType(),
        file_path=StringType(),
        landed_at=TimestampNTZType(),
        csv_text=StringType(),
    )
)

STAR_SELECTIONS_SCHEMA = StructType(
    _build_fields(
        selection_id=LongType(),
        show_types=ArrayType(StringType()),
        ratings=ArrayType(StringType()),
        year_lo=LongType(),
        year_hi=LongType(),
    )
)

VIEW_SELECTIONS_SCHEMA = StructType(
    _build_fields(
        selection_id=LongType(),
        show_types=ArrayType(StringType()),
        genres=ArrayType(StringType()),
        year_lo=LongType(),
        year_hi=LongType(),
    )
)

INPUT_TABLES = {
    "raw_titles": TITLES_SCHEMA,
    "landed_files": DELIVERIES_SCHEMA,
    "title_changes": CHANGES_SCHEMA,
    "title_snapshots": SNAPSHOTS_SCHEMA,
    "star_selections": STAR_SELECTIONS_SCHEMA,
    "view_selections": VIEW_SELECTIONS_SCHEMA,
}
