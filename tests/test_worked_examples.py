"""Test queries on small datasets against expected results computed by hand from the query definitions."""

from datetime import datetime

import pytest

from showloom import schema
from showloom.model.star import RawStar
from showloom.quality import cleanup
from showloom.registry import get_all_queries
from showloom.reports.star.seasons import season_group_trends
from showloom.reports.star.selection import SelectedStar
from tests.helpers import (
    HEADER,
    assert_same_rows,
    csv_text,
    create_df,
    collect_sorted,
    title,
    write_parquet,
)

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
    "m1": (
        "Movie",
        "Harbor",
        "Ana",
        "India, Japan",
        "May 1, 2019",
        2019,
        "PG",
        "90 min",
        "Sagas, Capers",
    ),
    "m2": (
        "Movie",
        "Harbor 2",
        "Ana, Bo",
        "India",
        "May 1, 2021",
        2020,
        "R",
        "105 min",
        "Sagas",
    ),
    "m3": (
        "Movie",
        "Harbor 3",
        "Cy",
        None,
        "May 1, 2021",
        2022,
        "R",
        "100 min",
        "Sagas",
    ),
    "t1": (
        "TV Show",
        "Tides",
        "Bo",
        "Japan",
        "May 1, 2021",
        2017,
        None,
        "3 Seasons",
        "Sagas",
    ),
    "t2": (
        "TV Show",
        "Dunes",
        None,
        "Japan",
        None,
        2021,
        "PG",
        "1 Season",
        "TV Capers",
    ),
}
RAW = [
    title(show_id, **dict(zip(COLUMNS, values))) for show_id, values in TITLES.items()
]
STAR_SELECTIONS = [
    {"selection_id": 1},
    {
        "selection_id": 2,
        "show_types": ["Movie", "Movie", None],
        "ratings": ["PG"],
        "year_hi": 2020,
    },
    {"selection_id": 3, "show_types": []},
]
VIEW_SELECTIONS = [
    {"selection_id": 1},
    {"selection_id": 2, "genres": ["Capers"], "year_lo": 2020},
    {
        "selection_id": 3,
        "show_types": ["TV Show"],
        "genres": [],
        "year_lo": 2021,
        "year_hi": 2019,
    },
]
NEW = "New Director"
RETURNING = "Returning Director"

EXPECTED = {
    "star_selection_kpis": [
        (1, 5, 3, 2, 3, 3, 5, 5),
        (2, 2, 2, 0, 2, 2, 2, 1),
        (3, 0, 0, 0, 0, 0, 0, 0),
    ],
    "view_selection_kpis": [(1, 5, 3, 2, 4), (2, 2, 1, 1, 3), (3, 2, 0, 2, 0)],
    "view_selection_directors": [
        (1, 2019, NEW, 1, 100.0),
        (1, 2021, NEW, 3, 75.0),
        (1, 2021, RETURNING, 1, 25.0),
        (2, 2021, NEW, 4, 100.0),
    ],
    "sequel_runtime_creep": [
        ("Harbor", 1, "Harbor", 2019, 90, None, 0),
        ("Harbor", 2, "Harbor 2", 2020, 105, 15, 15),
        ("Harbor", 3, "Harbor 3", 2022, 100, -5, 10),
    ],
    "second_season_rates": [
        ("all", "all", 2, 50.0, 0.0, 50.0),
        ("genre", "Sagas", 1, 0.0, 0.0, 100.0),
        ("genre", "TV Capers", 1, 100.0, 0.0, 0.0),
        ("director", "Bo", 1, 0.0, 0.0, 100.0),
    ],
    "continuation_rates": [
        ("genre", "Sagas", 3, 200 / 3, 1, 100.0),
        ("genre", "Capers", 1, 0.0, 0, None),
        ("genre", "TV Capers", 0, None, 1, 0.0),
        ("rating", "PG", 1, 0.0, 1, 0.0),
        ("rating", "R", 2, 100.0, 0, None),
        ("rating", "Unknown", 0, None, 1, 100.0),
        ("country", "India", 2, 50.0, 0, None),
        ("country", "Japan", 1, 0.0, 2, 50.0),
        ("country", "International", 1, 100.0, 0, None),
        ("year_added", "2019", 1, 0.0, 0, None),
        ("year_added", "2021", 2, 100.0, 1, 100.0),
    ],
    "genre_type_mix": [
        (2019, "Sagas", 1, 0, 100.0),
        (2019, "Capers", 1, 0, 100.0),
        (2021, "Sagas", 2, 1, 200 / 3),
    ],
    "rating_trends": [
        (2019, "Movie", "PG", 1, 100.0),
        (2021, "Movie", "R", 2, 100.0),
        (2021, "TV Show", "Unknown", 1, 100.0),
    ],
    "country_release_trends": [
        ("Movie", "India", 2019, 1, 100.0),
        ("Movie", "Japan", 2019, 1, 100.0),
        ("Movie", "India", 2020, 1, 100.0),
        ("Movie", "International", 2022, 1, 100.0),
        ("TV Show", "Japan", 2017, 1, 100.0),
        ("TV Show", "Japan", 2021, 1, 100.0),
    ],
    "country_comparison": [
        ("International", "Movie", 1, 1, 1),
        ("India", "Movie", 2, 2, 2),
        ("Japan", "Movie", 1, 2, 3),
        ("Japan", "TV Show", 1, 2, 3),
    ],
    "gap_distribution": [
        ("<1yr", 1, "Movie", 1, 1),
        ("<1yr", 1, "TV Show", 0, 1),
        ("1yr", 2, "Movie", 1, 1),
        ("1yr", 2, "TV Show", 0, 1),
        ("3-4yr", 4, "Movie", 0, 1),
        ("3-4yr", 4, "TV Show", 1, 1),
    ],
    "average_gap": [
        (2019, "Movie", 0.0),
        (2019, "TV Show", None),
        (2021, "Movie", 1.0),
        (2021, "TV Show", 4.0),
    ],
    "release_gaps": [
        ("m1", "Movie", 2019, 2019, 0, "<1yr"),
        ("m2", "Movie", 2020, 2021, 1, "1yr"),
        ("t1", "TV Show", 2017, 2021, 4, "3-4yr"),
    ],
    "tv_seasons": [
        ("t1", 2021, "3 Seasons", 3, "3 Seasons"),
        ("t2", None, "1 Season", 1, "1 Season"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    tables = {
        "raw_titles": RAW,
        "star_selections": STAR_SELECTIONS,
        "view_selections": VIEW_SELECTIONS,
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, schema.INPUT_TABLES[name])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(get_all_queries()[name](spark, folder).collect(), EXPECTED[name])


def test_cube_counts_each_title_once_per_cell(spark, folder):
    counts_by_cell = {
        row[:5]: row.titles
        for row in get_all_queries()["catalog_cube"](spark, folder).collect()
    }
    assert counts_by_cell[15, None, None, None, None] == 5
    assert counts_by_cell[14, None, None, None, "Sagas"] == 4
    assert counts_by_cell[13, None, None, "Japan", None] == 3
    assert counts_by_cell[12, None, None, "Japan", "Sagas"] == 2
    assert counts_by_cell[11, None, None, None, None] == 1
    assert counts_by_cell[3, "Movie", 2019, None, None] == 1
    assert sum(count for cell, count in counts_by_cell.items() if cell[0] == 0) == 8


def test_director_rankings_are_computed_per_year_range(spark, folder):
    studies_df = get_all_queries()["study_dashboard"](spark, folder)
    top_directors_df = studies_df.where(
        "study = 'top_directors_per_type' AND show_type = 'Movie' AND rank = 1"
    )
    assert collect_sorted(top_directors_df, "selection_id", "member", "titles") == [
        (1, "Ana", 2),
        (2, "Ana", 1),
    ]
    influence_df = studies_df.where("study = 'genre_director_influence'")
    expected = [(1, "Capers", 1, 1), (1, "Sagas", 3, 4), (2, "Sagas", 3, 3)]
    assert (
        collect_sorted(influence_df, "selection_id", "member", "directors", "titles")
        == expected
    )


def test_season_trends_count_each_row_once_per_title_name_of_its_show_id(spark):
    names = [
        ("s1", "One"),
        ("s1", "Two"),
        ("s1", " "),
        ("s2", None),
        (None, "Three"),
        (None, "Four"),
    ]
    raw_df = create_df(
        spark,
        [
            title(key, title=name, show_type="TV Show", duration="2 Seasons")
            for key, name in names
        ],
    )
    assert collect_sorted(season_group_trends(SelectedStar(RawStar(raw_df)))) == [
        (2020, "2 Seasons", 3 * 2 + 1 + 2)
    ]


def test_spelling_variants_differ_only_by_case_or_unicode_normalization(spark):
    casts = ["René, Strauß, きょう, アヤ"] * 2 + [
        "RENÉ, René, Rene, STRAUSS, きよう, あや"
    ]
    assert collect_sorted(
        cleanup.find_spelling_variants(
            create_df(spark, [title("s1", cast_list=cast) for cast in casts])
        )
    ) == [
        ("person", "RENÉ", 1, "René", 2),
        ("person", "René", 1, "René", 2),
        ("person", "STRAUSS", 1, "Strauß", 2),
    ]


def test_duplicate_titles_require_different_id_and_non_null_director(spark):
    rows = [
        title("s2", title=" Harbor"),
        title("s1", title="Harbor"),
        title("s1", title="Harbor"),
    ]
    rows += [title("s3", title="Harbor", release_year=1950)]
    rows += [title(show_id, title="Dunes", director=None) for show_id in ("s4", "s5")]
    assert collect_sorted(cleanup.find_duplicate_titles(create_df(spark, rows))) == [
        ("s2", "s1", "Harbor", "Movie", 2019, "Ana")
    ]


def test_duration_in_rating_column_only_fills_missing_duration(spark):
    rows = [
        title("s1", rating=" 74 min", duration=None),
        title("s2", rating="1 Season"),
        title("s3", rating="TV-14"),
    ]
    actual = collect_sorted(
        cleanup.find_misplaced_durations(create_df(spark, rows)),
        "show_id",
        "repaired_duration",
    )
    assert actual == [("s1", "74 min"), ("s2", "90 min")]


def test_duplicate_file_detection_ignores_files_that_load_no_rows(spark):
    # The malformed CSV is synthetic test data.
    valid = csv_text([title("s1")])
    malformed = f'{HEADER}\n"cut off'
    texts = [
        valid,
        valid,
        valid,
        HEADER,
        HEADER,
        malformed,
        malformed,
        "",
        "",
        csv_text([title("s2")]),
    ]
    files = [
        {"file_id": i, "landed_at": datetime(2025, 1, 20 - i), "csv_text": text}
        for i, text in enumerate(texts)
    ]
    landed_files_df = create_df(spark, files, schema.INPUT_TABLES["landed_files"])
    assert collect_sorted(cleanup.find_duplicate_files(landed_files_df)) == [
        (0, 2, 3),
        (1, 2, 3),
    ]
