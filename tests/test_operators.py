"""Tests for the counting, ranking, matrix and ordering operators, using small inputs checked by hand or brute force."""

import itertools
import random

from pyspark.sql.functions import col

from showloom.operators import counting, matrices, ranges, ranking, sequences
from showloom.session import create_summary_df
from tests.helpers import sort_rows, collect_sorted

CELLS_SCHEMA = "row string, column long, amount long"


def test_top_k_breaks_ties_by_ascending_code_point(spark):
    counts_df = create_summary_df(
        spark,
        [("😀", 1, 5), ("Ｚ", 1, 5), ("a", 1, 4), ("B", 1, 4), ("c", 2, 1)],
        CELLS_SCHEMA,
    )
    assert collect_sorted(
        ranking.top_k(counts_df, "row", "amount", 3), "rank", "row"
    ) == [(1, "Ｚ"), (2, "😀"), (3, "B")]
    top_per_group_df = ranking.top_k_per_group(counts_df, "column", "row", "amount", 1)
    assert collect_sorted(top_per_group_df, "column", "row") == [(1, "Ｚ"), (2, "c")]


def test_densify_matrix_fills_missing_cells_for_retained_labels(spark):
    cells_df = create_summary_df(
        spark, [("a", 1, 5), ("b", 2, 3), ("c", 3, 1), ("d", None, 9)], CELLS_SCHEMA
    )

    def densify(**options):
        return collect_sorted(
            matrices.densify_matrix(cells_df, "row", "column", "amount", **options)
        )

    assert densify(top_rows=3) == [("a", 1, 5), ("a", 2, 0), ("b", 1, 0), ("b", 2, 3)]
    assert densify(top_rows=2, keep_empty_rows=True, fill=None) == [
        ("a", 1, 5),
        ("d", 1, None),
    ]
    assert len(densify()) == 9


def test_pivot_counts_fills_zeros_and_adds_totals(spark):
    cells_df = create_summary_df(
        spark, [("a", 1, 5), ("a", 2, 3), ("b", 2, 1)], CELLS_SCHEMA
    )
    pivot_df = matrices.pivot_counts(
        cells_df, "row", "column", "amount", {1: "one", 2: "two"}
    )
    assert collect_sorted(pivot_df, "row", "one", "two", "total") == [
        ("a", 5, 3, 8),
        ("b", 0, 1, 1),
    ]


def test_repeat_rows_is_inverse_of_count_by(spark):
    counts = [("a", 1), ("b", 100_000), ("c", 100_001), ("d", 250_000)]
    repeated_df = counting.repeat_rows(
        create_summary_df(spark, counts, "key string, amount long"), "amount"
    )
    assert (
        collect_sorted(counting.count_by(repeated_df, "key", name="amount")) == counts
    )


def test_row_counts_includes_empty_tables(spark):
    counts_df = counting.row_counts(
        {"some": spark.range(7), "none": spark.range(0)}, "name", "size"
    )
    assert collect_sorted(counts_df) == [("none", 0), ("some", 7)]


def test_range_join_matches_each_year_to_all_containing_ranges(spark, as_if_large):
    bounds = list(itertools.product([None, -5, 1999, 2000, 2100, 2**62], repeat=2))
    years = [1, 1999, 2000, 2099, 2100, 9999]
    joined_df = ranges.join_year_ranges(
        create_summary_df(spark, [(year,) for year in [*years, None]], "year long"),
        "year",
        create_summary_df(spark, bounds, "year_lo long, year_hi long"),
    )
    expected = [
        (year, low, high)
        for year in years
        for low, high in bounds
        if (low or year) <= year <= (high or year)
    ]
    assert collect_sorted(joined_df) == sort_rows(expected)


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(1000).select((col("id") * 7 % 1000).alias("value"))
    assert collect_sorted(sequences.with_position(df, ["value"])) == [
        (value, value) for value in range(1000)
    ]


def test_group_sequence_handles_groups_spanning_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("abMMMMMMMMyz"), rng.randrange(5), rng.randrange(4))
        for _ in range(600)
    ]
    expected = []
    for _, group_iter in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group_iter)
        lagged_amounts = [None, *(amount for _, _, amount in group)]
        expected += [
            (*row, i + 1, len(group), lagged_amounts[i], group[0][2])
            for i, row in enumerate(group)
        ]

    result_df = sequences.with_group_sequence(
        create_summary_df(spark, rows, CELLS_SCHEMA), "row", ["column"], "amount"
    )
    assert collect_sorted(result_df) == sort_rows(expected)
