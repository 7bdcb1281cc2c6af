"""Filters for the wide-view dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, isnotnull, lit

from showloom.functions.numbers import in_range
from showloom.reports.view.rows import WideView
from showloom.session import has_rows


@dataclass(frozen=True)
class ViewSelection:
    """Filter criteria for wide-view reports. None means all observed values; year bounds are inclusive.

    A genre matches as a case-sensitive substring of the `genres` column, so `Sagas` also matches `TV Sagas`.
    An empty type list matches nothing, whereas an empty genre list disables the genre filter. Titles
    without genres are included only when that filter is disabled.
    """

    show_types: Sequence[str] | None = None
    genres: Sequence[str] | None = None
    year_lo: int | None = None
    year_hi: int | None = None


@dataclass(frozen=True)
class SelectedView:
    """A wide view filtered by a selection."""

    view: WideView
    selection: ViewSelection = ViewSelection()

    def added_in_range(self, *columns: str) -> DataFrame:
        """Return weighted rows for titles added in the selected year range, with year_added and the given columns."""
        df = self.view.weighted("year_added", *columns)
        return df.where(
            in_range(col("year_added"), self.selection.year_lo, self.selection.year_hi)
        )

    def matching(self, *columns: str) -> DataFrame:
        """Return weighted rows for titles matching the selected types and genres, with the given columns."""
        types = self.selection.show_types
        genres = self.selection.genres
        df = self.view.weighted(
            *dict.fromkeys(
                [*columns, "show_type", "genres" if genres else "has_genres"]
            )
        )
        df = df.where(
            isnotnull("show_type")
            if types is None
            else col("show_type").isin(list(types))
        )
        if genres:
            df = df.where(contains_any_genre(lit(list(genres))))
        elif genres is None and has_rows(self.view.genre_mentions()):
            df = df.where("has_genres")
        return df.select(*columns, "titles")


def contains_any_genre(selected_genres: Column) -> Column:
    """Return whether the `genres` column contains any of `selected_genres` as a substring."""
    return exists(selected_genres, lambda genre: col("genres").contains(genre))
