"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    length,
    lit,
    sha2,
    struct,
    transform,
)

from showloom.llm import stages
from showloom.llm.decontamination import find_leaks
from showloom.llm.frames import assign_fold
from showloom.llm.jaccard_join import JaccardJoin
from showloom.llm.ngram_lm import score_texts
from showloom.llm.quality_model import fit_quality_model, score_quality
from showloom.llm.suffix_dedup import remove_repeats
from showloom.llm.tables import read_table
from showloom.llm.token_files import ids_checksum, read_token_files, write_token_files
from showloom.llm.tokenizing import resolve_tokenizer_path
from showloom.llm.toxicity import score_toxicity
from showloom.sources.scratch import new_scratch_folder


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best-match metrics."""
    annotated = find_leaks(
        _read_texts(spark, data_dir), stages.load_benchmark_items(spark, data_dir)
    )
    best_match = array_max(
        transform("leaks", lambda leak: struct(leak["score"], leak.alias("leak")))
    )["leak"]
    metrics = [
        best_match[name].alias(name)
        for name in ("item_id", "score", "question_overlap", "answer_overlap")
    ]
    return annotated.select(
        "doc_id",
        "is_contaminated",
        array_size("leaks").cast("long").alias("n_items"),
        *metrics,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return (
        JaccardJoin(_read_texts(spark, data_dir))
        .groups()
        .select("doc_id", "n_shingles", "component_id", "group_size")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, overall score and per-category probabilities."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), stages.fit_toxicity_chain(spark, data_dir)
    )
    names = scored.schema["categories"].dataType.names
    return scored.select(
        "doc_id",
        "is_toxic",
        "toxicity",
        *(col("categories")[n].alias(f"p_{n}") for n in names),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC files, read them back and return each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    checksum = ids_checksum(col("ids")).alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes and return each document's removal counts and remaining-text hash."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    return score_texts(
        _read_texts(spark, data_dir), held_out=assign_fold(10) == 0
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in a 4,096-token training sequence."""
    return stages.pack_sequences(spark, _read_texts(spark, data_dir), data_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained on two thirds of the ids."""
    held_out = coalesce(assign_fold(3) == 1, lit(True)).alias("held_out")
    docs = _read_texts(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id", held_out, "score", "predicted"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
