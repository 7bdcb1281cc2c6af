"""Test encoding against the reference tokenizer, and the storage of token IDs in ORC files."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from showloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from showloom.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.helpers import sort_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "́",
    "\0",
    "'",
    "'s",
    "'ll",
]
FRAGMENTS += [
    "the",
    "E",
    "Σ",
    "İ",
    "12",
    ".",
    ",",
    "!?",
    "\r\n",
    "日本",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "with a prefix space"],
)
def encoders(request):
    if request.param.endswith(".json"):
        tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
            encoding="utf-8"
        )
    else:
        config = json.loads(
            Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(
                encoding="utf-8"
            )
        )
        config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
        tokenizer_json = json.dumps(config)
    return Encoder(tokenizer_json, cached_pieces=200), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_unicode_word_encoding_matches_full_text_tokenization(encoders):
    encoder, tokenizer = encoders
    letters = [letter for letter in map(chr, range(0x700)) if letter.isalpha()]
    text = " ".join(
        f"{first}{second} a{first} {first}"
        for first, second in zip(letters, letters[7:] + letters)
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_token_ids_round_trip_in_order_with_start_offsets(spark, as_if_large, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [*EDGE_CASE_DOCUMENTS, *((99 - n, generate_text(n, n)) for n in range(60))]
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_path, end_id=0
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )

    files = sorted((tmp_path / "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) == 3
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == sorted(stored_doc_ids, key=lambda n: (n is None, n or 0))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), tokenizer_path, end_id=0
        )


def test_run_length_encoding_keeps_uncompressed_files_small(spark, tmp_path):
    docs = create_documents_df(spark, [(1, " a" * 100_000)])
    layout = OrcLayout(compression="none")
    write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path("byte_bpe_50k.json"), 0, layout
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "tokens").glob("*.orc")) < 5000
    )


def count_scanned_rows(df):
    """Run a query on the `tokens` table and return the ORC scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, set_conf, tmp_path
):
    rows = [(2 * i, generate_text(i, 20)) for i in range(6000)]
    layout = OrcLayout(stripe_bytes=200_000, compression="none")
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
        layout,
    )
    (file,) = map(orc.ORCFile, (tmp_path / "tokens").glob("*.orc"))
    assert file.nstripes > 1 and file.row_index_stride == 1000

    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "100000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    partition_sizes_df = (
        read_token_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.count() > 1
    assert [
        row.doc_id
        for row in read_token_files(spark, str(tmp_path), [4000, 4001]).collect()
    ] == [4000]
    assert (
        0 < count_scanned_rows(read_token_files(spark, str(tmp_path), [4000])) <= 1000
    )
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(read_token_files(spark, str(tmp_path), [4001])) == 0
