"""Store token ids in ORC files, sorted by document id.

A token folder contains two ORC tables. `tokens` has one row per document and one file per doc_id range. ORC stores
the token ids and array lengths with integer run-length encoding, in stripes that Spark reads in parallel. Each
row group has an index entry with its min/max doc_id and a Bloom filter, so a lookup reads only the row groups
that may contain the document. `parts` has one metadata row per file and is written last.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from showloom.llm.arrays import list_array, list_values
from showloom.llm.frames import SHUFFLE_CLEANUP_CONF, rebatch_by_size
from showloom.llm.tokenizing import SLICE_BYTES, make_shared_encoder
from showloom.session import session_defaults

_TOKENS_SCHEMA = (
    "doc_id long, part int, ids array<int>, n_tokens long, start_in_part long"
)
_PARTITIONS_SCHEMA = "part int, first_doc_id long, last_doc_id long, documents long, n_tokens long, start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control split size and data skipping granularity."""

    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending doc_id order.

    Null or empty text produces only `end_id`. Rows with duplicate doc_ids are all written, ordered by text hash,
    and null doc_ids sort last. Other columns are dropped. An existing token folder is never overwritten.
    """
    spark = docs.sparkSession
    # Including the source partition id in the range key lets identical rows spread across multiple files.
    keyed_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    keyed_df = keyed_df.withColumns(
        {"tie": xxhash64("text"), "source": spark_partition_id()}
    )
    sort_keys = col("doc_id").asc_nulls_last(), "tie", "source"
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encode = make_shared_encoder(spark, tokenizer_path, end_id)
    encoded_df = sorted_df.mapInArrow(
        lambda batches: _encode_partition(batches, encode), _TOKENS_SCHEMA
    )
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        encoded_df.write.options(**layout.options()).orc(f"{folder}/tokens")

    token_count = F.sum("n_tokens")
    start_offset = F.sum(token_count).over(Window.orderBy("part")) - token_count
    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    parts_df = tokens_df.groupBy("part").agg(
        F.min("doc_id"), F.max("doc_id"), count("*"), token_count, start_offset
    )
    parts_df.toDF(
        "part", "first_doc_id", "last_doc_id", "documents", "n_tokens", "start"
    ).write.orc(f"{folder}/parts")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the documents in a token folder, optionally filtered to `doc_ids`.

    Returns `doc_id`, `start` (the total token count of all preceding documents), `n_tokens` and `ids`.
    Downstream filters on doc_id are also pushed down to the row indexes and Bloom filters.
    """
    tokens_df = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    if doc_ids is not None:
        tokens_df = tokens_df.where(col("doc_id").isin(*doc_ids))
    # Small enough to broadcast: one 12-byte row per file.
    parts_df = broadcast(
        spark.read.schema(_PARTITIONS_SCHEMA)
        .orc(f"{folder}/parts")
        .select("part", "start")
    )
    start_offset = (col("start") + col("start_in_part")).alias("start")
    return tokens_df.join(parts_df, "part").select(
        "doc_id", start_offset, "n_tokens", "ids"
    )


def ids_checksum(token_ids: Column) -> Column:
    """Compute the CRC-32 of a token id array, serialized as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = list_values(id_lists)
        return pa.array(
            map(crc32, np.split(values.astype("<i4", copy=False), offsets[1:-1])),
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "long")(token_ids)


def _encode_partition(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        token_ids, offsets = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "ids": list_array(token_ids, offsets),
                "n_tokens": np.diff(offsets),
                "start_in_part": tokens_written + offsets[:-1],
            }
        )
        tokens_written += offsets[-1]
