"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, keep one document per near-duplicate cluster, remove later occurrences of repeated
passages, drop documents that contain benchmark items, and pack the rest into sequences of 4,096 tokens.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from showloom.llm import stages
from showloom.llm.frames import write_table
from showloom.llm.runs import run_stages
from showloom.session import build_session
from showloom.sources.folders import path_exists

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return each chunk's position in the packed sequences."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write its training sequences, with their token ids, as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--run-dir",
        help="a folder for each stage's result; give it again to continue a stopped run",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("showloom").setLevel(logging.INFO)

    spark = build_session()
    if path_exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    cleaned_df = run_stages(spark, STAGES[:-1], args.data_dir, args.run_dir)
    write_table(stages.build_training_sequences(cleaned_df), args.output)


if __name__ == "__main__":
    main()
