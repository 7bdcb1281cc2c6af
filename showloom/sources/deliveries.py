"""Export a table of delivered CSV files to a landing folder."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_format, lit

from showloom.sources.folders import resolve_filesystem


def write_landing_files(deliveries_df: DataFrame, folder: str) -> None:
    """Write each row's csv_text, byte for byte, to `<folder>/<month landed>/titles_<file_id>.csv`.

    Executors write to a temporary file and rename it when complete, so streams never see partial files and
    task retries are idempotent. Paths are built from the ID and timestamp, never from text in the data.
    """
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for month, file_name, content in zip(*batch.columns):
                fs.create_dir(f"{root}/{month}")
                temp_path = f"{root}/{month}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{month}/{file_name}")
            yield batch.select(["name"])

    files_df = deliveries_df.select(
        date_format(col("landed_at").cast("date"), "yyyy-MM").alias("month"),
        concat(lit("titles_"), col("file_id").cast("string"), lit(".csv")).alias(
            "name"
        ),
        col("csv_text").cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
