"""Tests for the pipeline on a corpus with injected test cases. The toxic texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from showloom.llm.tables import CORPUS_TABLES, read_table
from showloom.llm.tokenizing import resolve_tokenizer_path
from showloom.sources.scratch import materialize
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    generate_text,
    table,
)

ITEM = generate_text(1000, 30)
PASSAGE = generate_text(1001, 60)
TOXIC = [
    (doc_id, f"{generate_text(doc_id, 60)} you stupid worthless idiot")
    for doc_id in range(200, 240)
]
CLEAN = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(100, 200)]
INJECTED_DOCUMENTS = [
    (300, generate_text(100, 150)),
    (301, replace_random_words(generate_text(101, 150), 1, 1)),
    (302, f"{generate_text(302, 80)}<{PASSAGE}>"),
    (303, f"[{PASSAGE}]{generate_text(303, 80)}"),
    (304, f"{generate_text(304, 80)} {ITEM} {generate_text(305, 80)}"),
]
ROWS = [*EDGE_CASE_DOCUMENTS, *CLEAN, *TOXIC, *INJECTED_DOCUMENTS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in ROWS
        ],
        "labels": [(doc_id, None, int(doc_id >= 200)) for doc_id in range(110, 230)]
        + [(None, None, None)],
        "benchmark": [(1, ITEM), (None, None)],
    }
    for name, rows in tables.items():
        table(spark, rows, CORPUS_TABLES[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_rows_and_preserves_conflicting_columns(
    spark, folder
):
    conflicting_columns = dict.fromkeys(
        ["is_toxic", "is_first", "kept", "n_bytes", "leaks", "length"], lit("own")
    )
    docs_df = read_table(spark, folder, "documents").withColumns(conflicting_columns)
    expected_ids = [doc_id for doc_id, _ in ROWS]
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(200, 240), [7, 300, 301], [], [304]]
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted(docs_df, "doc_id", *conflicting_columns) == sort_rows(
            (doc_id, *["own"] * len(conflicting_columns)) for doc_id in expected_ids
        )

    changed_rows = {
        (row.doc_id, row.text, row.n_chars)
        for row in docs_df.collect()
        if (row.doc_id, row.text) not in ROWS
    }
    assert changed_rows == {
        (9, "x", 1),
        (303, f"[]{generate_text(303, 80)}", len(generate_text(303, 80)) + 2),
    }
    assert collect_sorted(
        corpus_pipeline.run_pipeline(spark, folder).where("piece = 0"), "doc_id"
    ) == collect_sorted(docs_df, "doc_id")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, read_table(spark, folder, "documents").limit(0), folder).collect()
        == []
    )


def test_cli_writes_token_ids_of_cleaned_documents(spark, folder, tmp_path):
    corpus_pipeline.main(
        [folder, f"{tmp_path}/sequences", "--run-dir", f"{tmp_path}/run"]
    )
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    actual = [
        (doc_id, piece.tolist())
        for row in sequences
        for doc_id, piece in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for row in spark.read.parquet(
        f"{tmp_path}/run/benchmark_decontamination/*"
    ).collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected += [
            (row.doc_id, ids[start : start + 4096])
            for start in range(0, len(ids), 4096)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    assert max(len(row.ids) for row in sequences) == 4 * 4096


def test_cli_rejects_existing_output_path(spark, folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([folder, str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
