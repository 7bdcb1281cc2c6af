"""Report access to the wide view, either read from the published view or derived from raw rows."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    when,
)

from showloom.functions import titles, with_column_no_pushdown
from showloom.functions.dates import year_of
from showloom.functions.lists import all_items
from showloom.functions.text import blank_to_default, is_blank
from showloom.model.repeats import split_duplicates
from showloom.model.star import title_dim_columns
from showloom.model.wide import SEPARATOR
from showloom.operators.counting import count_by, join_counts, union_by_name
from showloom.operators.lanes import salted_join_counts
from showloom.schema import UNKNOWN

# The view's delimited string columns, mapped to their array equivalents.
_LIST_COLUMNS = {"countries": "country_list", "genres": "genre_list"}

# Expressions that derive the view's joined columns directly from the raw row when its ID is unique.
_ROW_EXPRESSIONS = {
    "title": lambda: title_dim_columns()["title"],
    "director": lambda: title_dim_columns()["director"],
    "rating": lambda: blank_to_default("rating", UNKNOWN),
    "country_list": titles.countries,
    "genre_list": lambda: array_distinct(all_items("listed_in")),
    "has_genres": lambda: isnotnull("listed_in"),
}

# Derived columns mapped to their raw source columns, where the names differ.
_SOURCE_COLUMNS = {
    "year_added": "date_added",
    "country_list": "country",
    "genre_list": "listed_in",
    "has_genres": "listed_in",
}


class WideView(ABC):
    """Interface that reports use to query the wide view."""

    @abstractmethod
    def weighted(self, *columns: str) -> DataFrame:
        """Return the given columns plus the weight `titles`, the number of view rows each row represents.

        Supports year_added, has_genres, country_list, genre_list and all view columns except
        date_added and cast_members.
        """

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return the observed show_type and year_added values. May contain duplicates."""

    @abstractmethod
    def genre_mentions(self) -> DataFrame:
        """Return the observed `genre` values. May contain duplicates."""


class PublishedView(WideView):
    """A wide view backed by the rows of the published view."""

    def __init__(self, rows: DataFrame) -> None:
        arrays = {
            array_col: split(string_col, SEPARATOR)
            for string_col, array_col in _LIST_COLUMNS.items()
        }
        derived = {
            "year_added": year_of("date_added"),
            "has_genres": isnotnull("genres"),
            **arrays,
        }
        self._rows = rows.withColumns({**derived, "titles": lit(1).cast("long")})

    def weighted(self, *columns: str) -> DataFrame:
        return self._rows.select(*columns, "titles")

    def facts(self) -> DataFrame:
        return self._rows.select("show_type", "year_added")

    def genre_mentions(self) -> DataFrame:
        return self._rows.select(explode("genre_list").alias("genre"))


class RawView(WideView):
    """A wide view derived directly from the raw catalogue, without building the star schema or the view.

    The view row for a unique ID depends only on its raw row, so only duplicate IDs are joined. An ID that
    occurs n times fans out to n * n * n view rows, which are counted rather than materialized.
    """

    def __init__(self, raw: DataFrame) -> None:
        self._raw = raw

    def weighted(self, *columns: str) -> DataFrame:
        col_names = list(
            dict.fromkeys(_LIST_COLUMNS.get(column, column) for column in columns)
        )
        # Title presence is always needed. Unless the text is requested, use a placeholder to avoid shuffling it.
        raw = (
            self._raw
            if "title" in col_names
            else self._raw.withColumn("title", when(~is_blank("title"), "?"))
        )
        unique, duplicates = split_duplicates(
            raw, "title", *(_SOURCE_COLUMNS.get(name, name) for name in col_names)
        )
        df = _with_view_columns(unique, col_names).select(
            *col_names, lit(1).cast("long").alias("titles")
        )
        df = df.unionByName(
            _fan_out_duplicate_ids(_with_view_columns(duplicates, col_names), col_names)
        )
        exprs = [
            (
                _join_sorted_items(_LIST_COLUMNS[column]).alias(column)
                if column in _LIST_COLUMNS
                else column
            )
            for column in columns
        ]
        return df.select(*exprs, "titles")

    def facts(self) -> DataFrame:
        return titles.with_year_added(
            self._raw.select("show_type", "date_added").distinct()
        )

    def genre_mentions(self) -> DataFrame:
        return self._raw.where(isnotnull("show_id")).select(
            explode(all_items("listed_in")).alias("genre")
        )


def _with_view_columns(raw: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Derive the requested view columns for each raw row as if its ID were unique."""
    df = titles.with_year_added(raw) if "year_added" in col_names else raw
    for name in col_names:
        if name in _ROW_EXPRESSIONS:
            df = with_column_no_pushdown(
                df, name, when(isnotnull("show_id"), _ROW_EXPRESSIONS[name]())
            )
    return df


def _fan_out_duplicate_ids(
    duplicates: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Return weighted view rows for duplicate IDs: the Cartesian product of each ID's facts, ratings and titles.

    Each join input is pre-aggregated by its requested columns, and the counts are multiplied. Rows that retain
    show_id will be expanded into detail rows, so a salted join distributes each ID across all tasks.
    """
    has_title = isnotnull("title")
    title_cols = [name for name in col_names if name in ("title", "director")]
    # A dimension with no requested columns only multiplies the fact count by its row count.
    multiplier = lit(1) if "rating" in col_names else count("*")
    multiplier *= lit(1) if title_cols else greatest(count_if(has_title), lit(1))
    flags = [bool_or(name).alias(name) for name in col_names if name == "has_genres"]
    id_weights = duplicates.groupBy("show_id").agg(multiplier.alias("titles"), *flags)

    fact_keys = dict.fromkeys(
        [
            "show_id",
            "copies",
            *(name for name in col_names if name not in _ROW_EXPRESSIONS),
        ]
    )
    df = join_counts(
        count_by(duplicates, *fact_keys, name="titles"),
        id_weights,
        ["show_id"],
        "titles",
    )
    if arrays := {
        name: col(name) for name in _LIST_COLUMNS.values() if name in col_names
    }:
        agg_exprs = [
            collect_set(when(col("facet") == name, col("member"))).alias(name)
            for name in arrays
        ]
        df = df.join(
            titles.explode_facets(duplicates, arrays)
            .groupBy("show_id")
            .agg(*agg_exprs),
            "show_id",
            "left",
        )

    dims = (
        [count_by(duplicates, "show_id", "copies", "rating", name="titles")]
        if "rating" in col_names
        else []
    )
    title_counts = count_by(
        duplicates.where(has_title), "show_id", "copies", *title_cols, name="titles"
    )
    if "show_id" in col_names:
        dims += [title_counts] if title_cols else []
        return salted_join_counts([df, *dims], "show_id", "titles").select(
            *col_names, "titles"
        )
    if title_cols:
        # Adding a row for each untitled ID allows an inner join, where Spark can split skewed partitions on either side.
        untitled_ids = (
            duplicates.groupBy("show_id")
            .agg(when(~bool_or(has_title), 1).alias("titles"))
            .dropna()
        )
        dims.append(union_by_name([title_counts, untitled_ids]))
    for dim in dims:
        df = join_counts(df, dim.drop("copies"), ["show_id"], "titles")
    return df.select(*col_names, "titles")


def _join_sorted_items(array_col: str) -> Column:
    return when(size(array_col) > 0, array_join(sort_array(array_col), SEPARATOR))
