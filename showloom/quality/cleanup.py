"""Detect data quality issues that pass validation but skew reports, so they can be fixed at the source."""

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    isnull,
    min_by,
    octet_length,
    sha2,
    struct,
)

from showloom.functions import titles
from showloom.functions.lists import distinct_items
from showloom.functions.text import blank_to_default, blank_to_null, strip
from showloom.operators.counting import count_by
from showloom.operators.ranking import top_k_order
from showloom.schema import UNKNOWN
from showloom.sources.csv_records import split_texts_into_records
from showloom.sources.landing import validate_files
from showloom.sources.scratch import materialize

_DURATION_PATTERN = r"\A[0-9]+ (?:min|Seasons?)\z"


def find_misplaced_durations(raw_df: DataFrame) -> DataFrame:
    """Return rows whose rating column contains a duration, along with the repaired duration."""
    repaired_duration = coalesce(blank_to_null("duration"), strip("rating")).alias(
        "repaired_duration"
    )
    return raw_df.where(strip("rating").rlike(_DURATION_PATTERN)).select(
        "show_id", "rating", "duration", repaired_duration
    )


def find_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Find genres, countries and people that differ from a more common spelling only in case or Unicode form.

    Reports compare strings exactly, so each variant lowers the title count of the `preferred` spelling.
    Spellings are grouped by Unicode canonical caseless matching; different accents and scripts remain distinct.
    """

    @arrow_udf("string")
    def fold_case(spellings: pa.Array) -> pa.Array:
        normalized = (
            normalize("NFD", normalize("NFD", text).casefold())
            for text in spellings.to_pylist()
        )
        return pa.array(normalized, pa.string())

    facets = {
        "genre": titles.genres(),
        "country": distinct_items("country"),
        "person": titles.credited_people(),
    }
    counts = count_by(
        titles.explode_facets(raw_df, facets),
        "facet",
        col("member").alias("spelling"),
        name="titles",
    )
    window = Window.partitionBy("facet", "folded").orderBy(
        *top_k_order("titles", "spelling")
    )
    preferred_cols = {
        "preferred": first("spelling").over(window),
        "preferred_titles": first("titles").over(window),
    }
    with_preferred = (
        counts.withColumn("folded", fold_case("spelling"))
        .withColumns(preferred_cols)
        .drop("folded")
    )
    return with_preferred.where(col("spelling") != col("preferred"))


def find_duplicate_titles(raw_df: DataFrame) -> DataFrame:
    """Find ids that have the same title, type, release year and known director as a smaller id."""
    natural_key = ["title", "show_type", "release_year", "director"]
    cleaned = raw_df.withColumns(
        {
            "title": blank_to_null("title"),
            "director": blank_to_default("director", UNKNOWN),
        }
    )
    candidates = (
        cleaned.select("show_id", *natural_key)
        .dropna()
        .where(col("director") != UNKNOWN)
    )
    ids = candidates.groupBy(*natural_key).agg(
        F.min("show_id").alias("first_show_id"), F.max("show_id").alias("last")
    )
    duplicate_keys = materialize(
        ids.where(col("first_show_id") != col("last")).drop("last")
    )
    duplicates = candidates.join(duplicate_keys, natural_key).where(
        col("show_id") != col("first_show_id")
    )
    return duplicates.select("show_id", "first_show_id", *natural_key).distinct()


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find landed files with the same content as an earlier valid, non-empty file. Loading them duplicates rows."""
    digests = materialize(
        files_df.select("file_id", "landed_at", sha2("csv_text", 256).alias("digest"))
    )
    first_id = min_by("file_id", struct("landed_at", "file_id")).alias("first_file_id")
    duplicates = materialize(
        digests.groupBy("digest")
        .agg(first_id, count("*").alias("copies"))
        .where(col("copies") > 1)
    )

    # Validate each duplicated file's content only once, using its digest as the path.
    contents = files_df.join(
        duplicates, col("file_id") == col("first_file_id"), "left_semi"
    )
    contents = contents.select(
        sha2("csv_text", 256), octet_length("csv_text"), "csv_text"
    )
    results = validate_files(
        split_texts_into_records(contents.toDF("path", "size_bytes", "value"))
    )
    valid = results.where(isnull("reason") & (col("row_count") > 0)).select(
        col("path").alias("digest")
    )
    copies = digests.join(duplicates.join(valid, "digest"), "digest").where(
        col("file_id") != col("first_file_id")
    )
    return copies.select("file_id", "first_file_id", "copies")
