"""Contract tests for all operators: edge-case rows, empty inputs and extra columns."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from showloom.llm.decontamination import find_leaks
from showloom.llm.jaccard_join import JaccardJoin
from showloom.llm.ngram_lm import score_texts
from showloom.llm.order_minhash import with_fingerprints
from showloom.llm.packing import split_into_pieces, pack_pieces
from showloom.llm.quality_model import fit_quality_model, score_quality
from showloom.llm.suffix_dedup import remove_repeats
from showloom.llm.token_files import read_token_files, write_token_files
from showloom.llm.tokenizing import resolve_tokenizer_path
from showloom.llm.toxicity import fit_chain, score_toxicity
from showloom.llm.url_filter import fit_url_model, classify_urls
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    table,
)

# Names the operators use for intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "block",
    "row",
    "size",
    "digest",
    "item",
    "group",
    "pool",
    "source",
    "tie",
    "words",
    "other_2",
    "a.`b",
)


def labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id = 7) AS label")


def leaks(docs):
    benchmark_df = table(
        docs.sparkSession,
        [(1, generate_text(7, 30), None)],
        "item_id long, question string, answer string",
    )
    return find_leaks(docs, benchmark_df)


def verdicts(docs):
    model = fit_url_model(docs.selectExpr("text AS url", "doc_id = 7 AS blocked"))
    return classify_urls(docs.withColumnRenamed("text", "url"), model)


def packed(docs):
    return pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path("word_bpe_49k.json"), 1, 200_000
        ),
        200_000,
    )


OPERATORS = {
    "leaks is_contaminated": leaks,
    "n_shingles component_id group_size is_first": lambda docs: JaccardJoin(
        docs
    ).groups(),
    "categories toxicity is_toxic": lambda docs: score_toxicity(
        docs,
        fit_chain(docs, labels(docs), {"rude": col("label"), "toxic": col("label")}),
    ),
    "host path block_probability rule verdict": verdicts,
    "fingerprint": with_fingerprints,
    "n_bytes removed kept": remove_repeats,
    "held_out n_tokens n_known train_tokens base_score score": lambda docs: score_texts(
        docs, col("doc_id") > 7
    ),
    "piece start length ids sequence_id offset": packed,
    "score predicted": lambda docs: score_quality(
        docs, fit_quality_model(docs, labels(docs))
    ),
}


@pytest.mark.parametrize("results", OPERATORS)
def test_preserves_extra_columns_overwrites_outputs_and_handles_empty_input(
    spark, results
):
    sentinel = datetime(2025, 1, 2, 3, 4, 5)
    extra_columns = dict.fromkeys(
        [*PASSTHROUGH_COLUMNS, *results.split()], lit(sentinel)
    )
    result_df = OPERATORS[results](
        create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(extra_columns)
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and len(set(result_df.columns)) == len(
        result_df.columns
    )
    assert all(row[name] == sentinel for row in rows for name in PASSTHROUGH_COLUMNS)
    assert not any(row[name] == sentinel for row in rows for name in results.split())

    empty_result_df = OPERATORS[results](
        create_documents_df(spark, []).withColumns(extra_columns)
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=len)
def test_token_files_ignore_extra_columns(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys([*PASSTHROUGH_COLUMNS, "ids", "part", "start"], lit("x"))
    )
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    result_df = read_token_files(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids",
    ] and result_df.count() == len(rows)
