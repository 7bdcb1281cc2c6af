"""Time series of titles by year added and release year. Missing combinations are not zero-filled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from showloom.functions.numbers import in_range
from showloom.operators.counting import union_by_name, sum_by
from showloom.reports.view.selection import SelectedView
from showloom.sources.scratch import materialize_summary

# Suffixes appended to the type to form each series name, e.g. `Movies Added (Platform Year)`.
SERIES_NAMES = {
    "year_added": "s Added (Platform Year)",
    "release_year": "s Released (Original Year)",
}


def added_timeline(selected: SelectedView) -> DataFrame:
    """Count titles added in the selected year range, per year and type."""
    return sum_by(
        selected.added_in_range("show_type").dropna(),
        "year_added",
        "show_type",
        amount="titles",
    )


def released_timeline(selected: SelectedView) -> DataFrame:
    """Count titles released in the selected year range, with any non-null year added, per release year and type."""
    counts, bounds = _get_dated_counts_and_range(selected)
    return sum_by(
        counts.where(in_range(col("release_year"), *bounds)),
        "release_year",
        "show_type",
        amount="titles",
    )


def added_vs_released(selected: SelectedView) -> DataFrame:
    """Count titles added in the selected year range by year added, and by release year where that is also in range."""
    counts, bounds = _get_dated_counts_and_range(selected)
    added = counts.where(in_range(col("year_added"), *bounds))
    unpivoted = union_by_name(
        added.withColumns(
            {"calendar_year": col(year_col), "metric": concat("show_type", lit(suffix))}
        )
        for year_col, suffix in SERIES_NAMES.items()
    )
    filtered = unpivoted.where(in_range(col("calendar_year"), *bounds))
    return sum_by(filtered, "calendar_year", "show_type", "metric", amount="titles")


def _get_dated_counts_and_range(
    selected: SelectedView,
) -> tuple[DataFrame, tuple[int | None, int | None]]:
    """Return title counts by type, year added and release year, plus the year bounds (default: min/max year added)."""
    keys = ("show_type", "year_added", "release_year")
    counts = materialize_summary(
        sum_by(selected.view.weighted(*keys), *keys, amount="titles")
    )
    selection = selected.selection
    bounds = counts.agg(
        coalesce(lit(selection.year_lo), F.min("year_added")),
        coalesce(lit(selection.year_hi), F.max("year_added")),
    )
    return counts.dropna(subset=["show_type", "year_added"]), tuple(bounds.first())
