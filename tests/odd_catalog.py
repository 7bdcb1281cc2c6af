"""Generate small synthetic input tables in which nearly every value is an edge case."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from showloom import schema
from tests.helpers import HEADER, make_change, write_parquet

_PEOPLE = [
    "Ana",
    "ana",
    "Bo",
    "Cy",
    "Dée",
    "De\u0301e",
    "Unknown",
    "Ｚed",
    "😀",
    "Eli Fay",
    "Gus",
    "Hal",
]
_COUNTRIES = [
    "International",
    "norland",
    *(f"Land {letter}" for letter in "ABCDEFGHIJKLMNOPQ"),
]
_GENRES = [
    "Sagas",
    "TV Sagas",
    "sagas",
    "Song & Stage",
    "50%_",
    *(f"Genre {i}" for i in range(12)),
]

_CHOICES = {
    "show_type": [
        *["Movie", "TV Show"] * 6,
        "movie",
        "TV SHOW",
        "Movie ",
        "Short",
        "",
        None,
    ],
    "title": [
        *(
            "Harbor",
            "Harbor 2",
            "Harbor 2: Dawn",
            "Harbor II",
            "harbor vol.3",
            " Harbor\u3000Part Two\t",
        ),
        *(
            "Tides Again",
            "Againé",
            "V_2",
            "Tides ٣",
            "Tides Chapter 1",
            "2",
            "Line\nbreak 4",
            "😀" * 40,
        ),
        *("", " \xa0", None),
    ],
    "date_added": [
        *(
            f"{month} 7, {year}"
            for month in ("March", "May", "Sep")
            for year in range(2016, 2022)
        ),
        *(
            " jAnUaRy  01,2020\u3000",
            "February 29, 2020",
            "February 29, 2019",
            "April 31, 2018",
        ),
        *(
            "Sept 3, 2018",
            "March 0, 2018",
            "March 3 , 2018",
            "March\t3, 2018",
            "March 3, 20188",
        ),
        *("2021-03-04", " 2021-02-30", "3/4/2021", "soon", "", "\t", None),
    ],
    "release_year": [*range(2008, 2023), 1999, 1921, 1900, 20, None],
    "rating": [
        "PG",
        " PG",
        "pg",
        "R",
        "G",
        "TV-MA",
        "TV-14",
        "NR",
        "NC-17",
        "74 min",
        "Unknown",
        " ",
        None,
    ],
    "duration": [
        *(
            "90 min",
            " 101 min ",
            "1h 35min",
            "1 Season",
            "2 Seasons",
            "3 Seasons",
            "9 Seasons",
        ),
        *(
            "0 Seasons",
            "100 Seasons",
            "101 Seasons",
            "007",
            "٣ Seasons",
            "Seasons",
            "",
            None,
        ),
    ],
    "description": [
        "A story.",
        ' Say "hi", twice\\',
        "Two\r\nlines\n\nand more",
        " ",
        "",
        None,
    ],
}


def write_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all six input tables, each as multiple Parquet files so that it is read by multiple tasks."""
    rng = random.Random(seed)
    tables = {
        "raw_titles": (_generate_raw_titles(rng), schema.TITLES_SCHEMA),
        "landed_files": (_generate_landed_files(rng), schema.DELIVERIES_SCHEMA),
        "title_changes": (_generate_title_changes(rng), schema.CHANGES_SCHEMA),
        "title_snapshots": (_generate_title_snapshots(rng), schema.SNAPSHOTS_SCHEMA),
        "star_selections": (
            _generate_selections(rng, "ratings", _CHOICES["rating"]),
            schema.STAR_SELECTIONS_SCHEMA,
        ),
        "view_selections": (
            _generate_selections(rng, "genres", [*_GENRES[:7], "", None]),
            schema.VIEW_SELECTIONS_SCHEMA,
        ),
    }
    for name, (rows, table_schema) in tables.items():
        for part in range(3):
            write_parquet(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                table_schema,
            )


def make_edge_case_title(rng: random.Random, show_id: str | None) -> dict:
    """Build a raw title row from randomly sampled edge-case values."""
    list_columns = {
        "director": _PEOPLE,
        "cast_list": _PEOPLE,
        "country": _COUNTRIES,
        "listed_in": _GENRES,
    }
    return {
        "show_id": show_id,
        **{column: rng.choice(values) for column, values in _CHOICES.items()},
        **{
            column: _make_edge_case_list(rng, items)
            for column, items in list_columns.items()
        },
    }


def _make_edge_case_list(rng: random.Random, items: list[str]) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, None, "", " \t", ",", " ,\xa0, "])
    separator = rng.choice([", ", ", ", ", ", ",", " ,\u3000"])
    return separator.join(rng.choices([*items, ""], k=rng.randint(1, 4)))


def _generate_raw_titles(rng: random.Random) -> list[dict]:
    show_ids = [
        *(f"s{i}" for i in range(300)),
        *["s1"] * 6,
        *[None] * 12,
        "S2",
        "s2 ",
        "",
    ]
    show_ids += [f"s{i}" for i in range(10, 40)]
    rows = [make_edge_case_title(rng, show_id) for show_id in show_ids]
    return rows + rng.sample(rows, 15)


def _generate_landed_files(rng: random.Random) -> list[dict]:
    def generate_csv_rows(count: int, **csv_options: object) -> str:
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, schema.TITLE_COLUMNS, **csv_options)
        writer.writerows(
            make_edge_case_title(rng, rng.choice([None, "s1", f"n{i}"]))
            for i in range(count)
        )
        return buffer.getvalue()

    def make_row_with_year(year: str) -> str:
        return f"s1,Movie,T,,,,,{year},,,,\n"

    csv_texts = [
        f"{HEADER}\r\n{generate_csv_rows(30)}",
        f"\ufeff\n{HEADER}\n\n{generate_csv_rows(20, quoting=csv.QUOTE_ALL)}\r\n\n",
        f"{HEADER}\n{generate_csv_rows(5).rstrip()}",
        f"{HEADER},extra\n{generate_csv_rows(3)}",
        ",".join(f'"{name}"' for name in reversed(schema.CSV_HEADER))
        + "\n"
        + generate_csv_rows(3),
        f"{HEADER}\n"
        + "".join(
            map(make_row_with_year, ["+7", "-0", '"0012"', '""', str(2**63 - 1)])
        ),
        f"{HEADER}\n"
        + "".join(
            map(
                make_row_with_year, ["2019.0", " 2019", "٢٠١٩", "+", str(2**63), "2019"]
            )
        ),
        f"{HEADER}\n{make_row_with_year('x')}too,short\n \n{make_row_with_year('1,')}",
        f'{HEADER}\n{generate_csv_rows(2)}s9,Movie,"cut off',
        HEADER.replace("cast", "Cast").replace("rating", " rating")
        + "\n"
        + generate_csv_rows(2),
        *("", "\ufeff", "\r\n\n", HEADER, HEADER + "\n", '"'),
    ]
    landed_at = datetime(2025, 1, 4)
    return [
        {
            "file_id": 7 * i - 7,
            "file_path": "a.csv",
            "landed_at": landed_at,
            "csv_text": text,
        }
        for i, text in enumerate([*csv_texts, csv_texts[0]])
    ]


def _generate_title_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in rng.sample(range(1000), 200):
        show_id = rng.choice([None, "s1", *(f"s{i}" for i in range(5, 400, 6))])
        change_type = rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"])
        hour = 12 * rng.randrange(8)
        delay = rng.choice([-1, 0, 1, 1.01, 480])
        changes.append(
            make_change(
                change_id,
                hour,
                kind=change_type,
                delay=delay,
                **make_edge_case_title(rng, show_id),
            )
        )
    return changes + rng.sample(changes, 20)


def _generate_title_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for show_id in [None, *(f"s{i}" for i in range(40))]:
        base_row = make_edge_case_title(rng, show_id)
        # versions[::3] and versions[1:3] contain different rows but the same set of values in each column.
        versions = [
            {**base_row, "title": name, "rating": rating}
            for name in (None, "")
            for rating in "GR"
        ]
        current_rows = [base_row]
        for month in range(5):
            if rng.random() < 0.6:
                current_rows = rng.choice(
                    [
                        [],
                        [base_row],
                        [base_row, base_row],
                        versions[::3],
                        versions[1:3],
                        versions[:1],
                    ]
                )
            rows += [
                {"snapshot_date": date(2025, 1, 1) + timedelta(31 * month), **row}
                for row in current_rows
            ]
    return rows


def _generate_selections(
    rng: random.Random, list_column: str, items: list[str | None]
) -> list[dict]:
    def sample_filter_values(values: list[str | None]) -> list[str | None] | None:
        return rng.choice(
            [None, None, [], rng.choices(values, k=1), rng.choices(values, k=4)]
        )

    years = [None, None, None, 2010, 2017, 2019, 2021, -(2**63), 2**63 - 1]
    return [
        {
            "selection_id": selection_id,
            "show_types": sample_filter_values(_CHOICES["show_type"]),
            list_column: sample_filter_values(items),
            "year_lo": rng.choice(years),
            "year_hi": rng.choice(years),
        }
        for selection_id in [*range(-3, 70), 2**40]
    ]
