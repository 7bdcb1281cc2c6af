"""Streaming ingestion of CSV files from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from showloom.operators.counting import count_by
from showloom.schema import TITLES_SCHEMA
from showloom.sources.folders import escape_glob, list_empty_files
from showloom.sources.landing import VALIDATION_RESULT_SCHEMA, LandedFiles, file_id
from showloom.sources.warehouse import Warehouse
from showloom.streaming.runner import read_new_files, start_stream

STREAMED_TITLES = "raw_titles_streamed"
STREAMED_LANDING_RESULTS = "landing_verdicts_streamed"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_landing_load(
    warehouse: Warehouse,
    folder: str,
    trigger_interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append each valid new file to `raw_titles_streamed` exactly once and record all validation results.

    The stream tracks new files and passes up to `files_per_batch` at a time to the batch reader, which accepts
    or rejects each file as a whole and splits large ones. Each micro-batch overwrites its own partition in
    both tables, so replays are idempotent.
    """

    def create_tables() -> None:
        warehouse.create_batched(STREAMED_LANDING_RESULTS, VALIDATION_RESULT_SCHEMA)
        warehouse.create_batched(
            STREAMED_TITLES, f"path string, {TITLES_SCHEMA.toDDL()}"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Zero-byte files trigger a micro-batch but produce no rows, so they must be listed separately.
        processed_df = warehouse.read(STREAMED_LANDING_RESULTS).where(
            (col("batch_id") < batch_id) & (col("size_bytes") == 0)
        )
        zero_byte_df = list_empty_files(warehouse.spark, folder).join(
            processed_df, "path", "left_anti"
        )
        files = LandedFiles.at(
            warehouse.spark,
            [escape_glob(path) for (path,) in batch_df.collect()],
            zero_byte_df,
        )
        validation_df = warehouse.replace_batch(
            STREAMED_LANDING_RESULTS, files.verdicts(), batch_id
        )
        warehouse.replace_batch(STREAMED_TITLES, files.titles(validation_df), batch_id)

    files_df = read_new_files(
        warehouse.spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    )
    return start_stream(
        files_df.select("path"),
        warehouse,
        STREAMED_TITLES,
        write_batch,
        create_tables,
        trigger_interval,
    )


def build_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the `loaded` flag, rejection reason and loaded row count for each file the stream has processed."""
    row_counts_df = count_by(warehouse.read(STREAMED_TITLES), "path", name="row_count")
    return (
        warehouse.read(STREAMED_LANDING_RESULTS)
        .select("path", "reason")
        .join(row_counts_df, "path", "left")
        .select(
            "path",
            file_id().alias("file_id"),
            isnull("reason").alias("loaded"),
            "reason",
            "row_count",
        )
        .fillna({"row_count": 0})
    )
