"""Tests for exactly-once streaming ingestion across micro-batches, failures and restarts."""

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from showloom import schema
from showloom.sources.datasets import read_dataset
from showloom.sources.warehouse import Warehouse
from showloom.streaming import landing
from tests.helpers import assert_matches_spec, fail_once, collect_sorted, write_files


@pytest.fixture
def warehouse(spark, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    return Warehouse.create(
        spark, f"live_{uuid.uuid4().hex}", str(tmp_path / "warehouse")
    )


def test_loads_files_exactly_once_despite_crash_and_late_arrival(
    spark, warehouse, odd_folder, tmp_path, monkeypatch
):
    files = read_dataset(spark, odd_folder, "landed_files").collect()
    landing_dir = tmp_path / "landing"

    def write_and_ingest(part, target_warehouse, mtime):
        contents = {
            f"day [{part}] 5%/titles_{file.file_id}.csv": file.csv_text
            for file in files[part::3]
        }
        write_files(landing_dir, contents)
        for name in contents:
            os.utime(landing_dir / name, (mtime, mtime))
        landing.start_landing_load(
            target_warehouse, str(landing_dir), files_per_batch=4
        ).awaitTermination()

    write_and_ingest(0, warehouse, mtime=1.7e9)
    failing_replace_batch = fail_once(
        Warehouse.replace_batch, landing.STREAMED_TITLES, afterwards=True
    )
    monkeypatch.setattr(Warehouse, "replace_batch", failing_replace_batch)
    with pytest.raises(StreamingQueryException):
        write_and_ingest(1, warehouse, mtime=1.7e9)
    reopened = Warehouse(spark, warehouse.namespace)
    write_and_ingest(2, reopened, mtime=1e9)

    assert_matches_spec(
        reopened.read(landing.STREAMED_TITLES).select(*schema.TITLE_COLUMNS),
        "raw_load",
        odd_folder,
    )
    report_df = landing.build_file_report(reopened)
    assert_matches_spec(
        report_df.select("file_id", "loaded", "row_count"),
        "stream_landing_load",
        odd_folder,
    )
    reasons = {reason for (reason,) in collect_sorted(report_df, "reason")}
    assert reasons == {
        None,
        "empty",
        "broken",
        "missing_columns",
        "field_count",
        "bad_year",
    }


def test_zero_byte_file_is_recorded_once_when_alone_in_batch(warehouse, tmp_path):
    for contents in (
        {"a.csv": "", "_hidden/b.csv": ""},
        {"deep/er/c.csv": "", ".d.csv": ""},
        {"e.csv": "text"},
    ):
        write_files(tmp_path / "landing", contents)
        landing.start_landing_load(
            warehouse, str(tmp_path / "landing")
        ).awaitTermination()
    results_df = warehouse.read(landing.STREAMED_LANDING_RESULTS).selectExpr(
        "right(path, 5)", "reason", "batch_id"
    )
    assert collect_sorted(results_df) == [
        ("a.csv", "empty", 0),
        ("c.csv", "empty", 1),
        ("e.csv", "missing_columns", 2),
    ]
