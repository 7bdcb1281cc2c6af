"""Helpers for starting streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showloom.errors import CatalogError
from showloom.session import session_defaults
from showloom.sources.folders import path_exists
from showloom.sources.warehouse import Warehouse

# Late-arriving changes are never dropped, so state is never evicted and must be stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_new_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int,
) -> DataFrame:
    """Stream new files from a folder and its subfolders, including late-arriving files."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(folder, file_format, schema, **options)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    create_table: Callable[[], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the streaming query that maintains a table, calling `create_table` first if the table is missing.

    With a `trigger_interval` such as "1 minute", it runs until stopped; otherwise it processes available data and stops.
    On restart, Spark replays the unfinished micro-batch with the same ID, so `write_batch` must be idempotent.
    """
    checkpoint_path = f"{warehouse.location}/_checkpoints/{table}"
    if not warehouse.exists(table):
        if path_exists(warehouse.spark, checkpoint_path):
            raise CatalogError(
                f"{checkpoint_path} shows that the stream has run before, but {table} is missing."
            )
        create_table()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with session_defaults(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint_path)
