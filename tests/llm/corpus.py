"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "vé", "ri", "po", "du", "ßa", "zo")
VOCABULARY = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ("", *SYLLABLES)
]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random vocabulary words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(VOCABULARY)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


# Covers nulls, blanks, unusual characters, a very long text, a duplicate row, an id with two texts and extreme ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\v\f "),
    (4, "One"),
    (5, "ÀB İstanbul ΣΟΦΟΣ é ́x 日本語　 のテキスト 🙂   a\x00b it's  'll\n\n  end "),
    (6, generate_text(6, 30_000)),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (8, generate_text(80, 30)),
    (8, generate_text(81, 30)),
    (9, "x" * 3000),
    (None, generate_text(9, 25)),
    (None, None),
    (-(2**63), generate_text(10, 25)),
    (2**63 - 1, generate_text(10, 25).upper()),
]


def table(spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def create_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")
