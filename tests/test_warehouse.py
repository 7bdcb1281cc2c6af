"""Tests for safe table replacement and scratch storage of intermediate data."""

import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from showloom.errors import CatalogError, MissingNamespaceError
from showloom.sources.scratch import (
    materialize,
    materialize_summary,
    new_scratch_folder,
)
from showloom.sources.warehouse import Warehouse
from tests.helpers import collect_sorted


def test_error_names_missing_namespace_or_table(spark, warehouse):
    with pytest.raises(MissingNamespaceError, match="nowhere"):
        Warehouse(spark, "nowhere")
    with pytest.raises(CatalogError, match="nothing"):
        warehouse.read("nothing")


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 90).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert warehouse.read("numbers").count() == 3


def test_reader_keeps_snapshot_and_view_reads_latest_version(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    warehouse.create_view(
        "doubled", f"SELECT id * 2 AS id FROM {warehouse.qualified('numbers')}"
    )
    warehouse.replace("numbers", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("doubled").count()) == (3, 5)


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    assert warehouse.replace("numbers", spark.range(3).toDF("number")).columns == [
        "number"
    ]


def test_only_replaced_versions_are_listed_as_superseded(spark, warehouse):
    (replaced_dir,) = {
        Path(file).parent.name
        for file in warehouse.replace("numbers", spark.range(3)).inputFiles()
    }
    warehouse.replace("numbers", spark.range(0))
    warehouse.create_batched("batches", "id long")
    warehouse.replace_batch("batches", spark.range(2), 0)
    assert [Path(folder).name for folder in warehouse.superseded_folders()] == [
        replaced_dir
    ]


def test_replace_rejects_managed_table_and_preserves_its_data(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(CatalogError, match="managed"):
        warehouse.replace("theirs", spark.range(5))
    assert warehouse.read("theirs").count() == 3


def test_all_table_types_use_warehouse_location_and_are_visible_across_sessions(
    spark, tmp_path
):
    location = tmp_path / "it's a folder"
    warehouse = Warehouse.create(spark, f"kept_{uuid.uuid4().hex}", str(location))
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(9, 10))
    warehouse.create_view(
        "doubled", f"SELECT id * 2 AS id FROM {warehouse.qualified('numbers')}"
    )
    warehouse.create_batched("batches", "id long")
    for size in (5, 1):
        warehouse.replace_batch("batches", spark.range(size), 7)

    warehouse = Warehouse(spark.newSession(), warehouse.namespace)
    assert collect_sorted(warehouse.read("doubled")) == [(0,), (2,), (18,)]
    assert collect_sorted(warehouse.read("batches")) == [(0, 7)]
    assert len(warehouse.superseded_folders()) == 2
    assert len(spark.catalog.listTables(warehouse.namespace, "numbers*")) == 2
    assert list(tmp_path.iterdir()) == [location]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_small_summaries_use_single_partition(spark):
    small_df, large_df = (
        materialize_summary(spark.range(size, numPartitions=4))
        for size in (10, 200_000)
    )
    assert small_df.rdd.getNumPartitions() == 1 < large_df.rdd.getNumPartitions()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(CatalogError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "rows")
