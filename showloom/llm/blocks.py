"""Compressed document blocks of a few megabytes, for operators that make multiple passes over the corpus.

Each block is one row of a checkpoint. Corpus-wide results are keyed by block id and cogrouped with the blocks,
so text is shuffled in compressed form and group size does not grow with the corpus, even with heavily duplicated
ids or texts. Documents are never split: a block exceeds its target size by at most its last document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showloom.llm.frames import Columns, checkpoint, rebatch_by_size, estimate_row_bytes

BLOCK_BYTES = 4 << 20

_KNOWN_COLUMNS = {"doc_id": "long", "text": "string"}


@dataclass(frozen=True)
class Blocks:
    """Checkpointed blocks, with the documents' original column names and internal schema."""

    stored: DataFrame
    names: list[str]
    schema: StructType
    count: int
    total_bytes: int
    block_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Split each partition of the documents into blocks, without a shuffle, and checkpoint them."""
        df = docs.toDF(
            *(
                name if name in _KNOWN_COLUMNS else f"other_{i}"
                for i, name in enumerate(docs.columns)
            )
        )
        known_columns = _KNOWN_COLUMNS.keys() & df.columns
        df = df.withColumns(
            {name: col(name).cast(_KNOWN_COLUMNS[name]) for name in known_columns}
        )
        # These accumulators only size later shuffles, so double counting on task retries is harmless.
        num_blocks, total_bytes = (
            docs.sparkSession.sparkContext.accumulator(0) for _ in range(2)
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, batch in enumerate(
                rebatch_by_size(batches, block_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                num_blocks.add(1)
                total_bytes.add(int(estimate_row_bytes(batch["text"]).sum()))
                yield pa.record_batch(
                    {"block": [block_id], "payload": [_serialize_block(batch)]}
                )

        blocks_df = checkpoint(df.mapInArrow(pack_blocks, "block long, payload binary"))
        return cls(
            blocks_df,
            docs.columns,
            df.schema,
            num_blocks.value,
            total_bytes.value,
            block_bytes,
        )

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block's id and documents, returning rows with the given `schema`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    yield from func(block_id.as_py(), _deserialize_block(payload)).cast(
                        arrow_schema
                    ).to_batches()

        return self.stored.mapInArrow(map_batches, schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the rows of `side_input`, cogrouped by `block`."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )

        def map_cogroup(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _deserialize_block(block["payload"][0]),
                side_rows,
            ).cast(arrow_schema)

        return (
            self.stored.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(map_cogroup, schema)
        )

    def annotate(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Add the columns in `schema`, computed by `func` from each block's documents and `side_input` rows."""
        added = StructType.fromDDL(schema)
        retained = {
            name: field
            for name, field in zip(self.names, self.schema)
            if name.lower() not in added.names
        }
        internal_names = [field.name for field in retained.values()]

        def add_columns(_: int, docs: pa.Table, side_rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    **{name: docs[name] for name in internal_names},
                    **func(docs, side_rows),
                }
            )

        return self.map_with(
            side_input, add_columns, StructType([*retained.values(), *added])
        ).toDF(*retained, *added.names)


def _serialize_block(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write(docs)
    return sink.getvalue().to_pybytes()


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
