"""Reports on the release gap: year added minus release year. Negative gaps are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from showloom.functions.numbers import bin_label, bin_number, percent_where
from showloom.functions.titles import GAP_BINS, release_gap
from showloom.model.star import FACTS
from showloom.operators.counting import sum_by
from showloom.operators.matrices import densify_matrix
from showloom.reports.star.selection import SelectedStar

# Minimum release gap, in years, for a title to count as a library title.
LIBRARY_GAP = 5


def release_gaps(selected: SelectedStar) -> DataFrame:
    """Return the release gap and bin of each title in the gap charts. Gaps of 100 years or more have no bin."""
    gaps = selected.facts("year_added").withColumn(
        "gap_years", release_gap(col("year_added"))
    )
    gap_bin = bin_label(bin_number(col("gap_years"), GAP_BINS), GAP_BINS).alias(
        "gap_bin"
    )
    binned = gaps.select(
        "show_id", "show_type", "release_year", "year_added", "gap_years", gap_bin
    )
    return binned.dropna(subset="gap_years")


def count_by_gap(selected: SelectedStar, *keys: str) -> DataFrame:
    """Count titles by release gap in whole years and any additional grouping keys."""
    counts = selected.counts(FACTS, "show_type", "year_added", "release_year")
    gaps = counts.withColumn("gap_years", release_gap(col("year_added")))
    return sum_by(
        gaps.where(col("gap_years").isNotNull()), "gap_years", *keys, amount="titles"
    )


def gap_distribution(selected: SelectedStar) -> DataFrame:
    """Count titles by gap bin and type, with a total per bin. Gaps of 100 years or more are excluded."""
    bin_total = F.sum("titles").over(Window.partitionBy("bin_order"))
    return _build_gap_bin_matrix(selected, "show_type").withColumn(
        "bin_total", bin_total
    )


def gap_year_matrix(selected: SelectedStar) -> DataFrame:
    """Count titles by gap bin and year added. Gaps of 100 years or more are excluded."""
    return _build_gap_bin_matrix(selected, "year_added")


def average_gap(selected: SelectedStar) -> DataFrame:
    """Return the mean gap by year added and type. Missing combinations are null rather than zero."""
    weighted_mean = F.sum(col("gap_years").cast("double") * col("titles")) / F.sum(
        "titles"
    )
    keys = ("year_added", "show_type")
    averages = (
        count_by_gap(selected, *keys).groupBy(*keys).agg(weighted_mean.alias("avg_gap"))
    )
    return densify_matrix(averages, *keys, "avg_gap", fill=None)


def gap_summary(selected: SelectedStar) -> DataFrame:
    """Return one row with the exact median gap and the percentages of same-year and library titles."""
    gap = col("gap_years")
    return count_by_gap(selected).agg(
        percentile(gap, 0.5, frequency=col("titles")).alias("median_gap"),
        percent_where("titles", gap == 0).alias("same_year_pct"),
        percent_where("titles", gap >= LIBRARY_GAP).alias("library_pct"),
    )


def _build_gap_bin_matrix(selected: SelectedStar, column: str) -> DataFrame:
    binned = count_by_gap(selected, column).withColumn(
        "bin_order", bin_number(col("gap_years"), GAP_BINS)
    )
    counts = sum_by(
        binned.where(col("bin_order").isNotNull()), "bin_order", column, amount="titles"
    )
    matrix = densify_matrix(counts, "bin_order", column, "titles")
    return matrix.select(bin_label(col("bin_order"), GAP_BINS).alias("gap_bin"), "*")
