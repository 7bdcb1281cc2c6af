"""End-to-end CLI tests, from file ingestion to dashboards."""

import uuid
from datetime import date

import pytest

from showloom import schema
from showloom.cli import main
from showloom.registry import get_all_queries
from showloom.sources.warehouse import Warehouse
from tests.helpers import (
    make_change,
    csv_text,
    data_folder,
    collect_sorted,
    title,
    write_files,
    write_parquet,
)


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_writes_results(spark, tmp_path, capsys):
    args = ["query", "type_split", data_folder("sf0.001")]
    assert main(args) == 0
    assert "TV Show" in capsys.readouterr().out
    assert main([*args, "--output", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.usefixtures("spark")
def test_missing_namespace_fails_fast(caplog):
    assert main(["refresh", "no/such/folder", "--namespace", "nowhere"]) == 2
    assert "'nowhere' does not exist" in caplog.text


def test_commands_run_end_to_end(spark, tmp_path):
    namespace = f"catalog_{uuid.uuid4().hex}"

    def run(*args):
        return main(
            [
                *map(str, args),
                "--namespace",
                namespace,
                "--location",
                str(tmp_path / "tables"),
            ]
        )

    write_files(
        tmp_path, {"landing/a.csv": csv_text([title("s1"), title("s2"), title("s2")])}
    )
    write_parquet(
        tmp_path / "changes" / "0.parquet",
        [make_change(1, 0, "s2", listed_in="Capers")],
        schema.CHANGES_SCHEMA,
    )
    write_parquet(
        tmp_path / "export.parquet",
        [{"snapshot_date": date(2025, 1, 1), **title("s1")}],
        schema.SNAPSHOTS_SCHEMA,
    )

    assert run("test") == 2
    assert run("refresh", tmp_path / "landing") == 1
    assert run("merge", tmp_path / "changes") == 0
    assert run("test") == run("coverage") == 0
    assert run("view-dashboard", "--genres", "Capers") == 0
    assert (
        run("publish")
        == run("studies", "--years", 2000, 2019, "--years", 2020, 2020)
        == 0
    )
    assert run("history", tmp_path / "export.parquet") == 0
    assert run("stream", "daily-quality", tmp_path / "changes") == 0
    warehouse = Warehouse(spark, namespace)
    assert collect_sorted(warehouse.read("catalog_listing"), "show_id") == [("s2",)]
    assert collect_sorted(warehouse.read("top_directors_per_type")) == [
        (2, "Movie", "Ana", 2, 1)
    ]
    assert (
        warehouse.read("title_history").count()
        == warehouse.read("daily_change_quality").count()
        == 1
    )
