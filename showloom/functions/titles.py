"""Row-level features derived from catalogue titles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    try_subtract,
)

from showloom.functions import ColumnOrName, with_column_no_pushdown
from showloom.functions.dates import parse_long_date, year_of
from showloom.functions.lists import distinct_items
from showloom.functions.numbers import Bin, total
from showloom.functions.text import blank_to_default, strip
from showloom.schema import INTERNATIONAL, MOVIE, TV_SHOW, UNKNOWN

# Words that mark a title as a sequel or as part of a series.
SEQUEL_WORDS = "2|3|4|5|II|III|IV|V|Season|Returns|Again|Reloaded|Rises|Forever"

# Suffixes that identify an instalment within a franchise: a volume, number, subtitle, part or chapter.
INSTALMENT_SUFFIX_PATTERN = (
    r"(\s+v(ol|olume)?\.?\s*\d+|\s+\d+|:\s+.*|\s+part\s+.*|\s+chapter\s+.*)$"
)

# Bins for the years between a title's release and its addition to the catalogue.
GAP_BINS = (
    Bin("<1yr", 0, 0),
    Bin("1yr", 1, 1),
    Bin("2yr", 2, 2),
    Bin("3-4yr", 3, 4),
    Bin("5-7yr", 5, 7),
    Bin("8-11yr", 8, 11),
    Bin("12-19yr", 12, 19),
    Bin("20yr+", 20, 99),
)

# Bins for a TV show's season count.
SEASON_GROUPS = (
    Bin("1 Season", 1, 1),
    Bin("2 Seasons", 2, 2),
    Bin("3 Seasons", 3, 3),
    Bin("4+ Seasons", 4, 100),
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def is_sequel(title: ColumnOrName) -> Column:
    """Check whether the title contains any of SEQUEL_WORDS as a whole word, ignoring case. False for null."""
    pattern = f"(?iu)(?<!{_WORD_CHARACTER})(?:{SEQUEL_WORDS})(?!{_WORD_CHARACTER})"
    return coalesce(regexp_like(title, lit(pattern)), lit(False))


def franchise_base(trimmed_title: ColumnOrName) -> Column:
    """The title without one INSTALMENT_ENDING: `Harbor 2` is `Harbor`, `Harbor 2: Dawn` is `Harbor 2`."""
    # The lookahead avoids trying every suffix alternative at every character.
    return strip(
        regexp_replace(
            trimmed_title, rf"(?iUd)(?=[\s:]){INSTALMENT_SUFFIX_PATTERN}", ""
        )
    )


def release_gap(year: Column) -> Column:
    """Return the years from release_year to `year`, or null if either is null or the gap is negative."""
    gap = try_subtract(year, col("release_year"))
    return nullif(greatest(gap, lit(-1)), lit(-1))


def with_year_added(raw_df: DataFrame) -> DataFrame:
    """Add a `year_added` column parsed from date_added."""
    return with_column_no_pushdown(
        raw_df, "year_added", year_of(parse_long_date("date_added"))
    )


def genres() -> Column:
    """Return the distinct genres of a raw row."""
    return distinct_items("listed_in")


def countries() -> Column:
    """Return the distinct production countries of a raw row, defaulting to `International` if null or blank."""
    return distinct_items(blank_to_default("country", INTERNATIONAL))


def directors() -> Column:
    """Return the distinct directors of a raw row, excluding the UNKNOWN placeholder."""
    return array_remove(distinct_items("director"), UNKNOWN)


def cast_members() -> Column:
    """Return the distinct cast members of a raw row, excluding the UNKNOWN placeholder."""
    return array_remove(distinct_items("cast_list"), UNKNOWN)


def credited_people() -> Column:
    """Return the deduplicated union of a raw row's directors and cast, excluding the UNKNOWN placeholder."""
    return array_remove(
        distinct_items(concat_ws(",", "director", "cast_list")), UNKNOWN
    )


def words() -> Column:
    """Return the distinct lowercased words in a raw row's full description."""
    return array_distinct(
        regexp_extract_all(lower("description"), lit(f"{_WORD_CHARACTER}+"), 0)
    )


def explode_facets(raw_df: DataFrame, facet_arrays: Mapping[str, Column]) -> DataFrame:
    """Explode each array into one row per element, with the array's name as `facet` and the element as `member`."""
    facets = (
        struct(lit(facet).alias("facet"), items.alias("member"))
        for facet, items in facet_arrays.items()
    )
    return raw_df.select("*", inline(array(*facets))).withColumn(
        "member", explode("member")
    )


def type_totals(value_col: str) -> tuple[Column, Column]:
    """Return `movies` and `tv_shows` aggregates that sum `value_col` where show_type matches exactly."""
    return (
        total(value_col, col("show_type") == MOVIE).alias("movies"),
        total(value_col, col("show_type") == TV_SHOW).alias("tv_shows"),
    )
