"""Filters for the star schema dashboard and the aggregations behind its reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from showloom.functions import with_column_no_pushdown
from showloom.functions.dates import month_of, year_of
from showloom.functions.numbers import in_range
from showloom.functions.text import first_number
from showloom.functions.titles import is_sequel
from showloom.model.star import COUNTRIES, FACTS, GENRES, TITLES, Star, union_facets
from showloom.operators.counting import count_by, sum_by
from showloom.schema import SHOW_TYPES, TV_SHOW
from showloom.session import run_concurrently
from showloom.sources.scratch import materialize_summary

# Grouping keys of the fact table, mapped to their source columns. Only TV shows have seasons.
FACT_KEYS = {
    "show_type": "show_type",
    "release_year": "release_year",
    "year_added": "date_added",
    "month_added": "date_added",
    "seasons": "duration",
}

# All grouping keys used by the reports, per table.
_SUMMARY_KEYS = {
    FACTS: tuple(FACT_KEYS),
    COUNTRIES: ("country", "show_type", "year_added"),
    GENRES: ("genre", "show_type", "year_added", "seasons"),
    TITLES: ("director", "is_sequel", "show_type", "year_added"),
}


@dataclass(frozen=True)
class StarSelection:
    """Filter criteria for star schema reports. Year bounds are inclusive; None means unbounded or all ratings.

    Titles with a null release year are always excluded. The ratings filter applies only to rating reports.
    """

    show_types: Sequence[str] = SHOW_TYPES
    year_lo: int | None = None
    year_hi: int | None = None
    ratings: Sequence[str] | None = None

    def condition(self) -> Column:
        """Return the filter predicate for the fact table."""
        matches_type = col("show_type").isin(list(self.show_types))
        return matches_type & in_range(col("release_year"), self.year_lo, self.year_hi)


@dataclass(frozen=True)
class SelectedStar:
    """A star schema filtered by a selection."""

    star: Star
    selection: StarSelection = StarSelection()
    summaries: Mapping[str, DataFrame] = field(default_factory=dict)

    def facts(self, *keys: str) -> DataFrame:
        """Return the filtered fact rows with the requested FACT_KEYS columns added."""
        return _with_group_keys(
            self.star[FACTS].where(self.selection.condition()), keys
        )

    def counts(self, table: str, *keys: str) -> DataFrame:
        """Count the filtered facts, or the rows of their join with another table, as `titles` grouped by `keys`.

        Keys can be FACT_KEYS, columns of that table, or `is_sequel`. Facts are pre-aggregated by ID and keys
        before the join, so matches for duplicate IDs are counted without materializing every pair.
        """
        if table in self.summaries:
            return sum_by(self.summaries[table], *keys, amount="titles")
        if table == FACTS:
            facts = self.star.count_facts(
                self.selection.condition(),
                *dict.fromkeys(FACT_KEYS[key] for key in keys),
            )
            return sum_by(_with_group_keys(facts, keys), *keys, amount="titles")

        # Always group by show_type, for the same reason as in `Star.restrict`.
        fact_keys = [key for key in FACT_KEYS if key in keys or key == "show_type"]
        joined = self.star.join(
            table,
            count_by(self.facts(*fact_keys), "show_id", *fact_keys, name="titles"),
        )
        if "is_sequel" in keys:
            joined = joined.withColumn("is_sequel", is_sequel("title"))
        return sum_by(joined, *keys, amount="titles")

    def rows(self, table: str) -> DataFrame:
        """Return the rows of `table` whose ID is selected, without fan-out from duplicate fact IDs."""
        return self.star.restrict(table, self.selection.condition())

    def members(self) -> DataFrame:
        """Return one row per observed `facet` and `member`. For fact types, `titles` counts the filtered facts."""
        if self.summaries:
            return sum_by(
                union_facets(self.summaries, "titles"),
                "facet",
                "member",
                amount="titles",
            )
        return self.star.count_members(self.selection.condition())

    def chosen_ratings(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected ratings."""
        if self.selection.ratings is None:
            return df
        return df.where(col("rating").isin(list(self.selection.ratings)))

    def summarized(self) -> SelectedStar:
        """Return a copy with each table pre-aggregated at its finest reporting grain, for reuse across reports."""

        def summarize(table: str) -> DataFrame:
            return materialize_summary(self.counts(table, *_SUMMARY_KEYS[table]))

        return replace(
            self,
            summaries=run_concurrently(
                self.star[FACTS].sparkSession, summarize, _SUMMARY_KEYS
            ),
        )


def filter_dated(counts: DataFrame) -> DataFrame:
    """Filter the counts to rows with a non-null `year_added`."""
    return counts.where(col("year_added").isNotNull())


def _with_group_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    if "year_added" in keys or "month_added" in keys:
        facts = with_column_no_pushdown(facts, "day", col("date_added"))
        facts = facts.withColumns(
            {"year_added": year_of("day"), "month_added": month_of("day")}
        )
    if "seasons" in keys:
        seasons = coalesce(first_number("duration"), lit(1))
        facts = facts.withColumn("seasons", when(col("show_type") == TV_SHOW, seasons))
    return facts
