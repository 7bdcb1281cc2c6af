"""Verify that approximate query results are within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from showloom.analytics import queries
from showloom.analytics.sketches import QUANTILES
from tests import plain
from tests.helpers import data_folder


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, odd_folder):
    return data_folder("sf0.01") if request.param == "sample" else odd_folder


def test_approx_people_counts_within_error_bounds(spark, folder):
    rows_by_year = defaultdict(list)
    for row in plain.read_raw_rows(folder):
        rows_by_year[plain.year_added(row)].append(row)
    estimates = sorted(queries.approx_people_counts(spark, folder).collect())
    assert [row[:2] for row in estimates] == sorted(
        (year, len(rows)) for year, rows in rows_by_year.items() if year
    )

    role_columns = {
        "director": ("directors", "directors_to_date"),
        "cast_list": ("cast_members", "cast_to_date"),
    }
    for source_col, (yearly_col, cumulative_col) in role_columns.items():
        cumulative_names = set()
        for estimate in estimates:
            names = plain.parse_people(
                *(row[source_col] for row in rows_by_year[estimate.year_added])
            )
            cumulative_names |= names
            assert estimate[yearly_col] == pytest.approx(len(names), rel=0.05, abs=2)
            assert estimate[cumulative_col] == pytest.approx(
                len(cumulative_names), rel=0.05, abs=2
            )


def test_approx_quantiles_within_error_bounds(spark, folder):
    values = defaultdict(list)
    for row in plain.read_raw_rows(folder):
        added = plain.year_added(row)
        released = row["release_year"]
        minutes = plain.parse_first_number(row["duration"])
        for genre in plain.items(row["listed_in"]):
            if None not in (added, released) and added >= released:
                values[genre, "gap_years"].append(added - released)
            if row["show_type"] == "Movie" and minutes is not None:
                values[genre, "minutes"].append(minutes)

    estimates = queries.approx_gap_runtime_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(exact)) for key, exact in values.items()
    )
    for row in estimates:
        exact = values[row.genre, row.measure]
        for column, quantile in QUANTILES.items():
            assert row[column] in exact
            assert (
                sum(value < row[column] for value in exact)
                <= (quantile + 0.01) * len(exact) + 1
            )
            assert (
                sum(value <= row[column] for value in exact)
                >= (quantile - 0.01) * len(exact) - 1
            )


def test_approx_frequent_people_within_error_bounds(spark, folder):
    estimates = queries.approx_frequent_people(spark, folder).collect()
    for role, source_col in (("director", "director"), ("cast", "cast_list")):
        exact = Counter(
            name
            for row in plain.read_raw_rows(folder)
            for name in plain.parse_people(row[source_col])
        )
        total = exact.total()
        estimates_by_person = {
            row.person: row for row in estimates if row.credit_role == role
        }
        assert {
            name for name, credits in exact.items() if credits >= 0.001 * total
        } <= estimates_by_person.keys()
        for name, row in estimates_by_person.items():
            assert exact[name] >= 0.0005 * total
            assert abs(row.credits - exact[name]) <= 0.0005 * total
            assert row.total_credits == total
