"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, crc32, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showloom.llm.arrays import slices_by_size
from showloom.session import FORCE_SKEW_JOIN_SETTINGS, session_defaults
from showloom.sources.scratch import materialize, new_scratch_folder

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Materialized data is never recomputed, so its upstream shuffle files are safe to delete.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Estimated per-row overhead, which keeps batches of very short texts bounded too.
_ROW_BYTES = 64


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch folder, clean up its shuffle files and read it back."""
    with session_defaults(
        df.sparkSession, SHUFFLE_CLEANUP_CONF | FORCE_SKEW_JOIN_SETTINGS
    ):
        return materialize(df)


def write_table(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new Parquet folder, using the same Spark settings as `store`."""
    with session_defaults(
        df.sparkSession, SHUFFLE_CLEANUP_CONF | FORCE_SKEW_JOIN_SETTINGS
    ):
        df.write.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Use instead of `store` for large rows that are always read in full.

    With `spark.cleaner.referenceTracking.cleanCheckpoints`, Spark deletes the files once they are unreferenced.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Estimate the size of each row in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches so that each holds a bounded amount of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(estimate_row_bytes(batch["text"]), batch_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], Columns], schema_ddl: str, batch_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a text column to a `schema_ddl` struct, calling `func` on size-bounded batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slices_by_size(estimate_row_bytes(texts), batch_bytes):
                yield pa.record_batch(
                    dict(func(texts[rows])), arrow_schema
                ).to_struct_array()

    udf = arrow_udf(map_batches, schema)
    return lambda text: udf(coalesce(text.cast("string"), lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. Downstream filters on them do not re-evaluate the struct."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the input columns, preserving any whose names collide with its outputs."""
    internal_names = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        transform(docs.toDF(*internal_names)).select(internal_names).toDF(*docs.columns)
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of `doc_id` cast to string. Returns null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
