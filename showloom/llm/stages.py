"""Corpus pipeline stages. Each takes a Spark session, a documents DataFrame and the input data directory.

Filtering stages preserve their input columns and keep null and empty texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from showloom.llm.decontamination import to_cloze_items, remove_contaminated
from showloom.llm.jaccard_join import remove_near_duplicates
from showloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from showloom.llm.suffix_dedup import remove_duplicate_spans
from showloom.llm.tables import read_table
from showloom.llm.tokenizing import resolve_tokenizer_path
from showloom.llm.toxicity import (
    ToxicityChain,
    fit_chain,
    seeded_categories,
    remove_toxic,
)

SEQUENCE_TOKENS = 4096


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic."""
    return remove_toxic(docs, fit_toxicity_chain(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, recompute `n_chars` and drop fully duplicated documents."""
    deduped = remove_duplicate_spans(docs)
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, load_benchmark_items(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's token id checksum and position."""
    return pack_pieces(
        _tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Like `pack_sequences`, but return one row per sequence, containing its token ids."""
    return assemble_sequences(pack_pieces(_tokenize_into_pieces(docs), SEQUENCE_TOKENS))


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the labelled documents. Labels lack categories, so these come from seed words."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_chain(
        docs, labels.where("toxic IS NOT NULL"), seeded_categories(col("toxic"))
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark texts as cloze question-answer pairs."""
    return to_cloze_items(read_table(spark, data_dir, "benchmark"))


def _tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    return split_into_pieces(
        docs.select("doc_id", "text"),
        tokenizer_path,
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
