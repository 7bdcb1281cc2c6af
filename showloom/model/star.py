"""The star schema: a fact table, two dimensions and three bridge tables, all joined on show_id.

Every table is derived from the raw catalogue row by row, with no shuffle. None is derived from staging, whose
imputed dates would count titles in years they were never added in. show_id is passed through unchanged;
the schema's data quality tests report null and duplicate ids.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    replace,
    split,
    when,
)

from showloom.functions.dates import month_of, parse_long_date, year_of
from showloom.functions.lists import all_items
from showloom.functions.text import (
    blank_to_default,
    blank_to_null,
    first_number,
    is_blank,
    remove_digits,
    strip,
)
from showloom.functions.titles import (
    explode_facets,
    countries,
    franchise_base,
    is_sequel,
)
from showloom.model.repeats import split_duplicates
from showloom.operators.counting import count_by, repeat_rows, union_by_name
from showloom.operators.lanes import salted_join_counts, with_shuffle_reuse
from showloom.schema import INTERNATIONAL, UNKNOWN
from showloom.sources.warehouse import Warehouse

FACTS = "fact_showlist"
TITLES = "dim_showtitle"
RATINGS = "dim_agerating"
COUNTRIES = "dim_showcountry"
GENRES = "dim_showgenre"
CAST = "dim_showcast"


def _build_facts(raw: DataFrame) -> DataFrame:
    """Build one fact per raw row. Missing or unparseable dates become null; nothing else is cleaned."""
    return raw.withColumn("date_added", parse_long_date("date_added"))


def _build_title_dim(raw: DataFrame) -> DataFrame:
    """Build one row per raw row with a non-blank title. Multiple directors stay in a single string."""
    return raw.where(~is_blank("title")).withColumns(
        {
            "title": strip("title"),
            "director": blank_to_default("director", UNKNOWN),
            "description": strip("description"),
        }
    )


def _build_rating_dim(raw: DataFrame) -> DataFrame:
    """Build one row per raw row, defaulting its age rating to `Unknown`. Ratings are not validated."""
    return raw.withColumn("rating", blank_to_default("rating", UNKNOWN))


def _build_country_bridge(raw: DataFrame) -> DataFrame:
    """Build one row per listed country. A null or blank list defaults to `International`."""
    filled = raw.withColumn("country", blank_to_default("country", INTERNATIONAL))
    return _explode_list(filled, "country", "country").where(col("country") != "")


def _build_genre_bridge(raw: DataFrame) -> DataFrame:
    """Build one row per listed genre. Unlike the other bridge tables, this one keeps empty items."""
    return _explode_list(raw, "listed_in", "genre")


def _build_cast_bridge(raw: DataFrame) -> DataFrame:
    """Build one row per listed cast member. A missing cast produces no rows."""
    return _explode_list(raw, "cast_list", "cast_name").where(col("cast_name") != "")


def _explode_list(raw: DataFrame, list_col: str, item_col: str) -> DataFrame:
    exploded = raw.withColumn(
        item_col, explode(split(replace(list_col, lit(", "), lit(",")), ","))
    )
    return exploded.withColumn(item_col, strip(item_col))


class TableModel(NamedTuple):
    """A table definition: the transformation applied to raw rows and the output columns."""

    derive: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]

    def table(self, raw: DataFrame, *extra_cols: str) -> DataFrame:
        """Build the table from raw rows, passing through any `extra_cols`."""
        return self.derive(raw).select(*self.columns, *extra_cols)


MODELS = {
    FACTS: TableModel(
        _build_facts, ("show_id", "show_type", "duration", "release_year", "date_added")
    ),
    TITLES: TableModel(
        _build_title_dim, ("show_id", "title", "director", "description")
    ),
    RATINGS: TableModel(_build_rating_dim, ("show_id", "rating")),
    COUNTRIES: TableModel(_build_country_bridge, ("show_id", "country")),
    GENRES: TableModel(_build_genre_bridge, ("show_id", "genre")),
    CAST: TableModel(_build_cast_bridge, ("show_id", "cast_name")),
}
STAR_TABLES = tuple(MODELS)

# The column of each table that the headline counts are grouped by.
FACETS = {FACTS: "show_type", COUNTRIES: "country", GENRES: "genre", TITLES: "director"}


class Star:
    """The six tables, keyed by name. Dimensions are as large as the fact table, so they must not be broadcast.

    `predicate` is always a filter on the fact table's show_type and release_year.
    """

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def count_facts(self, predicate: Column, *columns: str) -> DataFrame:
        """Count the facts matching `predicate` as `titles`, grouped by `columns`."""
        return count_by(self[FACTS].where(predicate), *columns, name="titles")

    def restrict(self, name: str, predicate: Column) -> DataFrame:
        """Semi-join a table to the matching facts on show_id, so duplicate facts do not multiply its rows."""
        # Grouping by more than the join key leaves a plain shuffle under both sides of the join, which is the
        # plan shape Spark needs to split a skewed partition.
        return self[name].join(
            self.count_facts(predicate, "show_id", "show_type"), "show_id", "left_semi"
        )

    def join(self, name: str, other: DataFrame) -> DataFrame:
        """Join a table to `other` on show_id, which must be their only shared column."""
        return self[name].join(other, "show_id")

    def count_ratings(self, predicate: Column) -> DataFrame:
        """Count rating dimension rows as `titles`, per matching id and rating."""
        return count_by(
            self.restrict(RATINGS, predicate), "show_id", "rating", name="titles"
        )

    def count_members(self, predicate: Column) -> DataFrame:
        """Count `titles` per `facet` and `member`: show_type for matching facts, and the other FACETS for their ids."""
        dfs = {
            name: (
                self[name].where(predicate)
                if name == FACTS
                else self.restrict(name, predicate)
            )
            for name in FACETS
        }
        return count_by(union_facets(dfs), "facet", "member", name="titles")

    def details(self, predicate: Column) -> DataFrame:
        """Return all facts for the matching ids, joined to their `rating` and, if present, `title` and `director`.

        Each side is pre-aggregated, and the join is salted to spread heavily duplicated ids across tasks.
        """
        ids = (
            self[FACTS]
            .groupBy("show_id")
            .agg(when(bool_or(predicate), count("*")).alias("copies"))
            .dropna()
        )
        keys = {
            FACTS: MODELS[FACTS].columns,
            RATINGS: ("show_id", "rating"),
            TITLES: ("show_id", "title", "director"),
        }
        sides = [
            count_by(self[name], *columns, name="titles").join(ids, "show_id")
            for name, columns in keys.items()
        ]
        return repeat_rows(salted_join_counts(sides, "show_id", "titles"), "titles")


class RawStar(Star):
    """An unmaterialized star schema over a raw catalogue. Each table is derived on demand, as late as possible."""

    def __init__(self, raw: DataFrame) -> None:
        self._raw = raw.withColumn("release_year", col("release_year").try_cast("long"))

    def __getitem__(self, name: str) -> DataFrame:
        return MODELS[name].table(self._raw)

    def count_facts(self, predicate: Column, *columns: str) -> DataFrame:
        # Aggregate first so that date strings are parsed once per group instead of once per title.
        counts = count_by(self._raw.where(predicate), *columns, name="titles")
        return _build_facts(counts) if "date_added" in columns else counts

    def restrict(self, name: str, predicate: Column) -> DataFrame:
        return MODELS[name].table(
            self._with_selected_copies(predicate).where(isnotnull("show_id"))
        )

    def join(self, name: str, other: DataFrame) -> DataFrame:
        # Join before exploding to shuffle one row per title instead of one per list item.
        extra_cols = [column for column in other.columns if column != "show_id"]
        return MODELS[name].table(
            self._raw.drop(*extra_cols).join(other, "show_id"), *extra_cols
        )

    def count_ratings(self, predicate: Column) -> DataFrame:
        # A raw row holds both the fact and its rating, so one scan feeds both sides of the join.
        aggregates = count("*").alias("titles"), bool_or(predicate).alias("selected")
        counts = with_shuffle_reuse(
            _build_rating_dim(self._raw).groupBy("show_id", "rating").agg(*aggregates)
        )
        return counts.join(
            counts.where("selected").select("show_id"), "show_id", "left_semi"
        ).drop("selected")

    def count_members(self, predicate: Column) -> DataFrame:
        director = array_compact(array(title_dim_columns()["director"]))
        arrays = {
            COUNTRIES: countries(),
            GENRES: all_items("listed_in"),
            TITLES: director,
        }
        arrays = {
            name: when(isnotnull("show_id"), items) for name, items in arrays.items()
        }
        arrays[FACTS] = when(predicate, array("show_type"))
        return count_by(
            explode_facets(self._with_selected_copies(predicate), arrays),
            "facet",
            "member",
            name="titles",
        )

    def details(self, predicate: Column) -> DataFrame:
        unique, duplicates = split_duplicates(
            self._raw, *MODELS[FACTS].columns, "rating", "title", "director"
        )
        derived = _build_rating_dim(
            _build_facts(unique.where(predicate & isnotnull("show_id")))
        ).withColumns(title_dim_columns())
        return derived.unionByName(
            Star.details(
                RawStar(duplicates.withColumn("description", lit(""))), predicate
            )
        )

    def _with_selected_copies(self, predicate: Column) -> DataFrame:
        """Return the matching raw rows, which bypass the join, plus any other rows that share their ids."""
        unmatched = self._raw.where(~coalesce(predicate, lit(False)))
        duplicates = unmatched.join(
            self.count_facts(predicate, "show_id", "show_type"), "show_id", "left_semi"
        )
        return self._raw.where(predicate).unionByName(duplicates)


def title_dim_columns() -> dict[str, Column]:
    """Return the title dimension's expressions over a raw row; null for blank titles, which the dimension omits."""
    return {
        "title": blank_to_null("title"),
        "director": when(~is_blank("title"), blank_to_default("director", UNKNOWN)),
    }


def union_facets(tables: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the tables, with each table's name as `facet` and its FACETS column as `member`."""
    return union_by_name(
        df.select(
            lit(name).alias("facet"), col(FACETS[name]).alias("member"), *extra_cols
        )
        for name, df in tables.items()
    )


def read_star(warehouse: Warehouse) -> Star:
    """Read a snapshot of the stored star schema; later builds and merges do not change the returned tables."""
    return Star({name: warehouse.read(name) for name in STAR_TABLES})


def with_derived_fact_columns(facts: DataFrame) -> DataFrame:
    """Add the duration's value and unit, and the year and month added, to the fact table."""
    return facts.withColumns(
        {
            "duration_value": first_number("duration", "double"),
            "duration_unit": remove_digits("duration"),
            "year_added": year_of("date_added"),
            "month_added": month_of("date_added"),
        }
    )


def with_sequel_flags(titles: DataFrame) -> DataFrame:
    """Return a heuristic sequel flag and the franchise name for each row of the title dimension."""
    return titles.select(
        "show_id",
        "title",
        is_sequel("title").alias("is_sequel"),
        franchise_base("title").alias("franchise_base"),
    )
