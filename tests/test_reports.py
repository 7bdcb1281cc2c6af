"""Tests for reports against hand-computed results on six titles, and for the scope of each dashboard's filters."""

import pytest

from showloom.model.star import RawStar
from showloom.model.wide import publish_wide_view
from showloom.plans import dashboards
from showloom.plans.modelling import build_star
from showloom.reports.star import countries, directors, gaps, overview, seasons
from showloom.reports.star.selection import SelectedStar, StarSelection
from showloom.reports.view import catalog, series, talent, timelines
from showloom.reports.view.rows import PublishedView, RawView
from showloom.reports.view.selection import SelectedView, ViewSelection
from showloom.sources.warehouse import Warehouse
from tests.helpers import create_df, collect_sorted, title

COLUMNS = (
    "show_type",
    "title",
    "director",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
)
TITLES = {
    "s1": (
        "Movie",
        "Harbor",
        "Ana",
        "India, Japan",
        "September 25, 2019",
        2019,
        "PG",
        "90 min",
        "Dramas, Comedies",
    ),
    "s2": (
        "Movie",
        "Harbor 2",
        "Ana, Bo",
        "India,",
        " August 4, 2020",
        2015,
        "PG",
        "100 min",
        "Dramas,",
    ),
    "s3": (
        "Movie",
        "Harbor 2: Dawn",
        "Bo",
        None,
        "January 1, 2021",
        2022,
        None,
        "95 min",
        "Comedies",
    ),
    "s4": (
        "TV Show",
        "Tides",
        None,
        " ",
        None,
        2013,
        "TV-MA",
        "3 Seasons",
        "TV Dramas",
    ),
    "s5": (
        "TV Show",
        "Tides Again",
        " ",
        "Japan, Japan",
        "March 5, 2021",
        2021,
        " ",
        None,
        "TV Dramas",
    ),
    "s10": ("Movie", " ", "Cy", ",", "May 9, 2021", 1921, "R", "70 min", None),
}


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(
        spark,
        [
            title(show_id, **dict(zip(COLUMNS, values)))
            for show_id, values in TITLES.items()
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, raw):
    warehouse = Warehouse.scratch(spark)
    build_star(warehouse, raw)
    publish_wide_view(warehouse)
    return warehouse


@pytest.fixture(scope="module", params=["raw", "published"])
def view(request, raw, stored):
    return (
        RawView(raw)
        if request.param == "raw"
        else PublishedView(stored.read("titles_wide"))
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (overview.kpis, [(6, 4, 2, 3, 4, 4)]),
        (overview.cumulative_growth, [(2019, 1), (2020, 2), (2021, 5)]),
        (
            countries.top_countries,
            [("India", 2, 2), ("International", 2, 3), ("Japan", 3, 1)],
        ),
        (directors.director_debuts, [(2019, 1), (2020, 1), (2021, 2)]),
        (directors.director_repeat_rate, [(4, 1, 25.0)]),
        (gaps.gap_summary, [(2.5, 50.0, 50.0)]),
        (seasons.sequel_split, [("Movie", 1, 2), ("TV Show", 1, 1)]),
        (
            seasons.season_distribution,
            [(1, "1 Season", 1, 50.0), (3, "3 Seasons", 1, 50.0)],
        ),
    ],
)
def test_star_reports(raw, report, expected):
    assert collect_sorted(report(SelectedStar(RawStar(raw)))) == expected


def test_view_concatenates_distinct_sorted_values(view):
    rows = {
        row.show_id: row[1:4]
        for row in view.weighted("show_id", "title", "countries", "genres").collect()
    }
    assert rows["s1"] == ("Harbor", "India, Japan", "Comedies, Dramas")
    assert rows["s2"] == ("Harbor 2", "India", ", Dramas")
    assert rows["s5"] == ("Tides Again", "Japan", "TV Dramas")
    assert rows["s10"] == (None, None, None)


def test_untitled_movies_form_a_franchise_and_shows_without_seasons_are_excluded(view):
    assert collect_sorted(series.franchise_distribution(SelectedView(view))) == [
        (0, 2, True),
        (1, 1, True),
    ]
    assert collect_sorted(series.season_distribution(SelectedView(view))) == []


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (ViewSelection(), "s1 s2 s3 s4 s5"),
        (ViewSelection(genres=[]), "s1 s10 s2 s3 s4 s5"),
        (ViewSelection(genres=["Dramas"], year_lo=3000), "s1 s2 s4 s5"),
        (ViewSelection(show_types=["Movie"], genres=["dramas", "Comedies"]), "s1 s3"),
        (ViewSelection(show_types=[]), ""),
    ],
)
def test_listing_filters_by_type_and_genre(view, selection, expected):
    listing_df = catalog.listing(SelectedView(view, selection))
    assert [
        show_id for (show_id,) in collect_sorted(listing_df, "show_id")
    ] == expected.split()


def test_year_filter_applies_to_director_debuts_and_timelines(view):
    recent_view = SelectedView(view, ViewSelection(year_lo=2020))
    assert collect_sorted(talent.new_vs_returning_directors(recent_view)) == [
        (2020, talent.NEW, 2, 100.0),
        (2021, talent.NEW, 1, 50.0),
        (2021, talent.RETURNING, 1, 50.0),
    ]
    early_view = SelectedView(view, ViewSelection(year_lo=2015, year_hi=2019))
    assert collect_sorted(timelines.released_timeline(early_view)) == [
        (2015, "Movie", 1),
        (2019, "Movie", 1),
    ]
    assert collect_sorted(
        timelines.added_vs_released(early_view), "calendar_year", "metric"
    ) == [
        (2019, "Movies Added (Platform Year)"),
        (2019, "Movies Released (Original Year)"),
    ]


def test_genre_filter_is_disabled_when_no_title_has_a_genre(spark):
    view = RawView(create_df(spark, [title("s1", listed_in=None), title(None)]))
    assert collect_sorted(catalog.kpis(SelectedView(view))) == [(2, 2, 0)]


def test_star_dashboard_rating_filter_applies_only_to_rating_reports(stored):
    selection = StarSelection(["Movie"], year_lo=2000, ratings=["PG"])
    dashboards.refresh_star_dashboard(
        stored, selection, dashboards.TopKLimits(countries=1)
    )
    assert dashboards.format_kpi_summary(stored).startswith(
        "titles 3 | movies 3 | tv_shows 0"
    )
    assert collect_sorted(stored.read("rating_distribution")) == [("PG", 2, 100.0)]
    assert collect_sorted(stored.read("genre_rating_matrix")) == [
        ("", "PG", 1),
        ("Comedies", "PG", 1),
        ("Dramas", "PG", 2),
    ]
    assert collect_sorted(stored.read("top_genres")) == [
        ("", 1, 3),
        ("Comedies", 2, 1),
        ("Dramas", 2, 2),
    ]
    assert collect_sorted(stored.read("top_countries_by_type"), "country") == [
        ("India",)
    ]
    assert ("titles", "6") in collect_sorted(stored.read("star_filter_options"))
    assert collect_sorted(stored.read("season_summary")) == [(None, None, None)]


def test_view_dashboard_filters_apply_independently(stored):
    row_counts = dict(
        dashboards.refresh_view_dashboard(
            stored, ViewSelection(["TV Show"], year_hi=2019)
        ).collect()
    )
    assert collect_sorted(stored.read("view_kpis")) == [(2, 0, 2)]
    assert collect_sorted(stored.read("added_timeline")) == [(2019, "Movie", 1)]
    assert (
        row_counts["country_genre_mix"],
        row_counts["view_season_distribution"],
    ) == (12, 0)
