"""Tests for validating and loading CSV files. The malformed files are synthetic test data."""

import csv
import itertools

import pytest

from showloom import schema
from showloom.errors import DataQualityError, LandingError
from showloom.plans import loading, refresh
from showloom.sources.csv_records import MAX_WHOLE_FILE_BYTES
from showloom.sources.datasets import land_deliveries, read_dataset
from showloom.sources.deliveries import write_landing_files
from showloom.sources.landing import LandedFiles
from showloom.sources.warehouse import Warehouse
from tests.helpers import (
    HEADER,
    assert_matches_spec,
    csv_text,
    sort_rows,
    collect_sorted,
    title,
    write_files,
)


def load(warehouse, folder, strict=False):
    files = LandedFiles.open(warehouse.spark, str(folder))
    loading.check_landing(warehouse, files)
    return loading.load_raw(warehouse, files, strict)


def test_write_landing_files_preserves_bytes(spark, odd_folder, tmp_path):
    deliveries_df = read_dataset(spark, odd_folder, "landed_files")
    write_landing_files(deliveries_df, str(tmp_path))
    written = {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written == {
        f"titles_{row.file_id}.csv": row.csv_text.encode()
        for row in deliveries_df.collect()
    }


@pytest.mark.parametrize("whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 0])
def test_csv_round_trip_preserves_arbitrary_text(
    spark, set_conf, tmp_path, whole_file_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": "20000"})
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\0", "#", "\ufeff", "é"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [
        title(text, title=text, description=text)
        for text in [*texts, 'a "long" line\n' * 5000]
    ]
    csv_options = {
        "minimal.csv": {},
        "quoted.csv": {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"},
    }
    write_files(
        tmp_path,
        {name: csv_text(rows, **options) for name, options in csv_options.items()},
    )

    files = LandedFiles.open(spark, str(tmp_path), whole_file_bytes)
    assert collect_sorted(
        files.titles(files.verdicts()), *schema.TITLE_COLUMNS
    ) == sort_rows(row.values() for row in rows * 2)


def test_validation_and_load_match_spec_when_files_are_split(
    spark, set_conf, warehouse, odd_folder
):
    folder = land_deliveries(spark, odd_folder)
    set_conf({"spark.sql.files.maxPartitionBytes": "700"})
    files = LandedFiles.open(spark, folder, whole_file_bytes=0)
    validation_df = loading.check_landing(warehouse, files).report
    assert_matches_spec(
        validation_df.drop("path", "reason", "bad_records"), "landing_check", odd_folder
    )
    assert_matches_spec(
        loading.get_rejected_files(warehouse).drop("path"),
        "raw_load_rejects",
        odd_folder,
    )
    assert_matches_spec(loading.load_raw(warehouse, files), "raw_load", odd_folder)


def test_missing_or_empty_landing_folder_raises(spark, tmp_path):
    with pytest.raises(LandingError, match="does not exist"):
        LandedFiles.open(spark, str(tmp_path / "absent"))
    with pytest.raises(LandingError, match="holds no file"):
        LandedFiles.open(spark, str(tmp_path))


def test_landing_check_passes_only_if_all_files_are_valid(spark, warehouse, tmp_path):
    write_files(tmp_path, {"odd name [1] 100%.csv": csv_text([title("s1")])})
    assert loading.check_landing(
        warehouse, LandedFiles.open(spark, str(tmp_path))
    ).passed
    write_files(tmp_path, {"nothing.csv": ""})
    result = loading.check_landing(warehouse, LandedFiles.open(spark, str(tmp_path)))
    assert not result.passed
    assert collect_sorted(result.report, "status") == [("empty",), ("ok",)]


def test_reload_overwrites_raw_table(warehouse, tmp_path, caplog):
    write_files(tmp_path, {"a.csv": csv_text([title("s1"), title("s2")])})
    load(warehouse, tmp_path)
    with caplog.at_level("INFO", "showloom"):
        assert collect_sorted(load(warehouse, tmp_path), "show_id") == [
            ("s1",),
            ("s2",),
        ]
    assert "s2 | Movie | Title s2 | 2019 | PG | 90 min" in caplog.text


def test_load_skips_files_that_arrive_after_validation(spark, warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "é [1].csv": csv_text([title("s1")]),
            "é [2].csv": csv_text([title("s2")]) + "short\n",
        },
    )
    loading.check_landing(warehouse, LandedFiles.open(spark, str(tmp_path)))
    write_files(tmp_path, {"late.csv": csv_text([title("s3")])})
    assert collect_sorted(
        loading.load_raw(warehouse, LandedFiles.open(spark, str(tmp_path))), "show_id"
    ) == [("s1",)]


def test_failed_load_preserves_existing_table(warehouse, tmp_path):
    valid_csv = csv_text([title("s2")])
    write_files(
        tmp_path, {"first/a.csv": csv_text([title("s1")]), "bare/a.csv": HEADER}
    )
    write_files(
        tmp_path, {"mixed/a.csv": valid_csv, "mixed/b.csv": valid_csv + "too,short\n"}
    )
    load(warehouse, tmp_path / "first")

    with pytest.raises(LandingError, match="b.csv was refused .field_count."):
        load(warehouse, tmp_path / "mixed", strict=True)
    with pytest.raises(DataQualityError, match="no rows"):
        load(warehouse, tmp_path / "bare")
    assert collect_sorted(warehouse.read(schema.RAW_TABLE), "show_id") == [("s1",)]
    assert collect_sorted(load(warehouse, tmp_path / "mixed"), "show_id") == [("s2",)]


def test_refresh_joins_rejected_files_after_coalescing_splits(
    warehouse, tmp_path, monkeypatch, capsys
):
    original_replace = Warehouse.replace

    def explain_and_replace(self, name, df, **options):
        if name == schema.RAW_TABLE:
            df.explain()
        return original_replace(self, name, df, **options)

    monkeypatch.setattr(Warehouse, "replace", explain_and_replace)
    write_files(
        tmp_path,
        {
            "a.csv": csv_text([title("s1")]),
            "b.csv": csv_text([title("s2")]) + "short\n",
        },
    )
    refresh.refresh_catalog(warehouse, str(tmp_path))
    plan = capsys.readouterr().out
    assert plan.index("BroadcastHashJoin") < plan.index("Coalesce")
    assert collect_sorted(warehouse.read(schema.RAW_TABLE), "show_id") == [("s1",)]


def test_load_with_many_splits_joins_rejected_files_once_per_task(
    spark, set_conf, warehouse, tmp_path, capsys
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1m"})
    valid_files = {f"{i}.csv": csv_text([title(f"s{i}")]) for i in range(40)}
    write_files(
        tmp_path, {**valid_files, "bad.csv": csv_text([title("refused")]) + "short\n"}
    )
    files = LandedFiles.open(spark, str(tmp_path))
    titles_df = files.titles(loading.check_landing(warehouse, files).report)
    titles_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("BroadcastHashJoin") < plan.index("Coalesce")
    assert collect_sorted(titles_df, "show_id") == sort_rows(
        (f"s{i}",) for i in range(40)
    )
