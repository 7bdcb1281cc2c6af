"""Detect benchmark items in training documents using BM25 retrieval followed by n-gram overlap verification.

Items are split into chunks of at most `piece_words` words and indexed with BM25. Every passage of every document
is used as a query. Passages are twice as long as chunks and overlap by half, so a copied chunk is fully contained
in one of them. Scores are normalized so that a chunk scores 1 against itself, and block-max WAND retrieves all
chunks scoring at least `min_score`. Bag-of-words matching can give false positives, so each candidate is verified
by matching n-grams of its question and answer against the text around the passage.

A verbatim excerpt may cover too little of any chunk to reach `min_score`. Every n-gram of `verbatim_words` words
is therefore also looked up among the item n-grams, and an exact match retrieves the item regardless of score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from showloom.llm import arrays
from showloom.llm.frames import (
    Columns,
    apply_preserving_columns,
    store,
    make_text_udf,
    with_struct_fields,
)
from showloom.llm.wand import InvertedIndex
from showloom.llm.words import Words, split_normalized_words
from showloom.operators.counting import union_by_name

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Scores are fixed-point integers; this value represents 1.0.
_SCORE_SCALE = 50_000

_LEAKS_SCHEMA = "leaks array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    The overlap of a question or answer is the fraction of its words covered by n-grams of `run_words` words that
    also occur in the text; one shorter than `run_words` must match in full. An item has leaked if it scores at
    least `min_score` and both overlaps reach `min_overlap`, or, regardless of score, if the text contains
    `verbatim_words` consecutive words of it.
    """

    piece_words: int = 32
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    verbatim_words: int = 13


def to_cloze_items(benchmark: DataFrame) -> DataFrame:
    """Convert each `text` to a cloze item, with the last third of its words as answer and the rest as question."""
    words = regexp_extract_all(col("text").cast("string"), lit(r"\S+"), 0)
    question_len = ceil(array_size(words) * 2 / 3).cast("int")
    parts = {
        "question": F.slice(words, 1, question_len),
        "answer": F.slice(words, question_len + 1, question_len),
    }
    return benchmark.select(
        "item_id", *(array_join(part, " ").alias(name) for name, part in parts.items())
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Annotate each document with the benchmark items (`item_id`, `question`, `answer`) found in its full text.

    Matching ignores case and punctuation. `leaks` lists matches by id with their best retrieval `score`,
    `question_overlap` and `answer_overlap`, and `is_contaminated` flags documents with any match. A null or empty
    question or answer is not required to match and has a null overlap. Items with no words and null or empty
    texts never match. Duplicate items count once.

    The index is sent to tasks in shards of about `shard_words` words. Each additional shard costs one more scan of
    the texts, from which only the leaks are materialized. Shard size does not affect the result.
    """
    items = _tokenize_items(items)
    num_shards = (
        items.agg(F.sum(array_size("words"))).first()[0] or 0
    ) // shard_words + 1
    items = items.withColumn("shard", pmod(xxhash64("item"), lit(num_shards)))
    postings = store(build_bm25_postings(items, criteria.piece_words))

    def find_shard_leaks(shard_id: int) -> Column:
        shard_items, shard_postings = (
            df.where(col("shard") == shard_id).toArrow() for df in (items, postings)
        )
        return _search_shard(
            _Shard.of(shard_items, shard_postings, criteria.verbatim_words), criteria
        )

    leaks = find_shard_leaks(0)
    if num_shards > 1:
        docs = _with_materialized_leaks(
            docs, map(find_shard_leaks, range(1, num_shards))
        )
        leaks = concat("leaks", leaks)
    docs = with_struct_fields(docs, struct(sort_array(leaks).alias("leaks")))
    return docs.withColumn("is_contaminated", array_size("leaks") > 0)


def remove_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving the input columns."""
    return apply_preserving_columns(
        docs, lambda df: find_leaks(df, items, criteria).where("NOT is_contaminated")
    )


def build_bm25_postings(items: DataFrame, chunk_words: int) -> DataFrame:
    """Compute the `impact` of each `term` on each chunk (`piece`): its fraction of the chunk's BM25 self-score."""
    num_chunks = ceil(array_size("words") / chunk_words)
    words = items.select(
        "shard", "item", array_size("words") / num_chunks, posexplode("words")
    )
    words = words.toDF("shard", "item", "span", "position", "term")
    chunk_keys = ["shard", "item", "piece"]
    terms = words.withColumn("piece", floor(col("position") / col("span"))).groupBy(
        *chunk_keys, "term"
    )
    terms = store(terms.agg(count("*").alias("frequency")))
    lengths = terms.groupBy(*chunk_keys).agg(F.sum("frequency").alias("length"))
    total_chunks, mean_length = lengths.agg(
        count("*"), coalesce(avg("length"), lit(1.0))
    ).first()

    doc_freq = count("*")
    term_freq = col("frequency")
    idf = terms.groupBy("term").agg(
        log1p((total_chunks - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    tf_weight = (
        term_freq
        * (_K1 + 1)
        / (term_freq + _K1 * (1 - _B + _B * col("length") / mean_length))
    )
    weighted = (
        terms.join(idf, "term")
        .join(lengths, chunk_keys)
        .withColumn("weight", col("idf") * tf_weight)
    )
    normalized_weight = col("weight") / F.sum("weight").over(
        Window.partitionBy(*chunk_keys)
    )
    return weighted.select(
        *chunk_keys, "term", ceil(normalized_weight * _SCORE_SCALE).alias("impact")
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize and deduplicate items, adding a surrogate key (`item`), hashed `words` and question length (`asked`)."""

    def hash_words(texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        return {"words": arrays.list_array(words.hashes.view(np.int64), words.offsets)}

    tokenize = make_text_udf(hash_words, "words array<long>")
    parts = [
        tokenize(col(name))["words"].alias(name) for name in ("question", "answer")
    ]
    distinct_items = items.select(col("item_id").cast("long"), *parts).distinct()
    words = concat("question", "answer").alias("words")
    question_len = array_size("question").alias("asked")
    keyed_items = store(
        distinct_items.select(
            "item_id", words, question_len, monotonically_increasing_id().alias("item")
        )
    )
    return keyed_items.where("size(words) > 0")


def _with_materialized_leaks(docs: DataFrame, searches: Iterator[Column]) -> DataFrame:
    """Run each search in a separate scan and join back the combined `leaks`. Duplicate texts share one stored row."""
    digest = sha2(col("text").cast("string"), 256)
    hits = (
        store(
            docs.select(digest.alias("digest"), explode(leaks).alias("leak")).distinct()
        )
        for leaks in searches
    )
    leaks_df = store(
        union_by_name(hits).groupBy("digest").agg(collect_list("leak").alias("leaks"))
    )
    joined = (
        docs.drop("leaks")
        .join(leaks_df, digest == leaks_df["digest"], "left")
        .drop(leaks_df["digest"])
    )
    return joined.withColumn("leaks", coalesce("leaks", array()))


class _Shard(NamedTuple):
    """A subset of the items, with their words as a ragged array and an inverted index of their chunks."""

    item_ids: list[int | None]
    asked: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    piece_items: np.ndarray
    index: InvertedIndex
    # Sorted n-gram hashes for exact matching, and the item index of each.
    runs: np.ndarray
    run_items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, postings: pa.Table, verbatim_words: int) -> "_Shard":
        words, offsets = arrays.list_values(items["words"])
        item_rows = (
            pc.index_in(postings["item"], items["item"].combine_chunks())
            .to_numpy()
            .astype(np.int64)
        )
        chunk_keys, chunk_ids = np.unique(
            item_rows << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        terms = postings["term"].to_numpy().view(np.uint64)
        impacts = postings["impact"].to_numpy().astype(np.uint16)
        index = InvertedIndex.of(terms, chunk_ids, impacts)
        ids = items["item_id"].to_pylist()
        question_lens = items["asked"].to_numpy()
        ngrams = arrays.hash_windows(words.view(np.uint64), verbatim_words)
        ngram_items = arrays.row_numbers(offsets)[: len(ngrams)].astype(np.int32)
        starts = np.flatnonzero(
            np.arange(len(ngrams)) + verbatim_words <= offsets[ngram_items + 1]
        )
        starts = starts[np.argsort(ngrams[starts], kind="stable")]
        starts = starts[
            np.union1d(
                arrays.run_offsets(ngrams[starts]),
                arrays.run_offsets(ngram_items[starts]),
            )[:-1]
        ]
        return cls(
            ids,
            question_lens,
            words.view(np.uint64),
            offsets,
            chunk_keys >> 32,
            index,
            ngrams[starts],
            ngram_items[starts],
        )


def _search_shard(shard: _Shard, criteria: LeakCriteria) -> Column:
    def search_batch(texts: pa.Array) -> Columns:
        leaks_by_row = [{} for _ in range(len(texts))]
        words = split_normalized_words(texts)
        for row, start, item, score in (
            _retrieve_candidates(shard, words, criteria) if shard.item_ids else ()
        ):
            item_words = shard.words[shard.offsets[item] : shard.offsets[item + 1]]
            doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            margin = len(item_words) + criteria.piece_words
            context = doc_words[
                max(start - margin, 0) : start + 2 * criteria.piece_words + margin
            ]
            if overlaps := _verify_leak(
                item_words, shard.asked[item], context, criteria
            ):
                metric_pairs = zip(
                    (score, *overlaps), leaks_by_row[row].get(item, (0.0, 0.0, 0.0))
                )
                leaks_by_row[row][item] = [
                    None if new is None else max(new, best)
                    for new, best in metric_pairs
                ]
        return {
            "leaks": [
                [(shard.item_ids[item], *metrics) for item, metrics in leaks.items()]
                for leaks in leaks_by_row
            ]
        }

    return make_text_udf(search_batch, _LEAKS_SCHEMA)(col("text"))["leaks"]


def _retrieve_candidates(
    shard: _Shard, words: Words, criteria: LeakCriteria
) -> Iterator[tuple[int, int, int, float]]:
    """Return (document row, passage word offset, item index, score) for each BM25 or exact n-gram hit."""
    # Each text is split into segments of `stride` words; passage i spans segments i and i + 1.
    stride = criteria.piece_words
    passage_counts = np.maximum((np.diff(words.offsets) - 1) // stride, 1)
    passage_offsets = arrays.lengths_to_offsets(passage_counts)
    term_ids = shard.index.term_numbers(words.hashes)
    indexed_positions = np.flatnonzero(term_ids >= 0)
    rows = arrays.row_numbers(words.offsets)[indexed_positions]
    segments = (indexed_positions - words.offsets[rows]) // stride
    passage_ids = [
        passage_offsets[rows] + np.clip(segments - lag, 0, passage_counts[rows] - 1)
        for lag in (0, 1)
    ]
    passage_terms = np.sort(
        np.concatenate(
            [passage << 32 | term_ids[indexed_positions] for passage in passage_ids]
        )
    )
    passage_terms = passage_terms[arrays.run_offsets(passage_terms)[:-1]]

    query_offsets = np.searchsorted(
        passage_terms, np.arange(passage_offsets[-1] + 1) << 32
    )
    threshold = max(round(criteria.min_score * _SCORE_SCALE), 1)
    query_terms = passage_terms & 0xFFFFFFFF
    hits = shard.index.search(query_terms, query_offsets, threshold)
    hits[:, 1] = shard.piece_items[hits[:, 1]]

    rows, positions, items = _find_exact_ngram_matches(
        shard, words, criteria.verbatim_words
    )
    exact_passages = passage_offsets[rows] + np.minimum(
        positions // stride, passage_counts[rows] - 1
    )
    exact_only_keys = np.setdiff1d(
        exact_passages << 32 | items, hits[:, 0] << 32 | hits[:, 1]
    )
    exact_hits = []
    for passage, item in zip(exact_only_keys >> 32, exact_only_keys & 0xFFFFFFFF):
        query = query_terms[query_offsets[passage] : query_offsets[passage + 1]]
        chunk_range = np.searchsorted(shard.piece_items, [item, item + 1])
        exact_hits.append(
            (passage, item, shard.index.scores(query, *chunk_range).max())
        )

    passage, item, score = np.vstack([hits, *exact_hits]).T
    rows = np.searchsorted(passage_offsets, passage, "right") - 1
    starts = (passage - passage_offsets[rows]) * stride
    scores = np.minimum(score / _SCORE_SCALE, 1)
    return zip(rows.tolist(), starts.tolist(), item.tolist(), scores.tolist())


def _find_exact_ngram_matches(
    shard: _Shard, words: Words, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document row, word offset and item index of every n-gram shared by a document and an item."""
    ngrams = arrays.hash_windows(words.hashes, n)
    lower_bounds = np.searchsorted(shard.runs, ngrams)
    starts = np.flatnonzero(lower_bounds < len(shard.runs))
    starts = starts[shard.runs[lower_bounds[starts]] == ngrams[starts]]
    match_counts = (
        np.searchsorted(shard.runs, ngrams[starts], "right") - lower_bounds[starts]
    )
    items = shard.run_items[arrays.ranges(lower_bounds[starts], match_counts)]
    starts = np.repeat(starts, match_counts)
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    within_doc = starts + n <= words.offsets[rows + 1]
    return (
        rows[within_doc],
        (starts - words.offsets[rows])[within_doc],
        items[within_doc],
    )


def _verify_leak(
    item_words: np.ndarray,
    question_len: int,
    context: np.ndarray,
    criteria: LeakCriteria,
) -> list[float | None] | None:
    """Return the question and answer overlaps if the item has leaked into `context`, otherwise None."""

    def match_ngrams(words: np.ndarray, n: int) -> np.ndarray:
        return np.isin(arrays.hash_windows(words, n), arrays.hash_windows(context, n))

    def compute_overlap(words: np.ndarray) -> float:
        n = min(criteria.run_words, len(words))
        return float(np.convolve(match_ngrams(words, n), np.ones(n, bool)).mean())

    overlaps = [
        compute_overlap(part) if len(part) else None
        for part in (item_words[:question_len], item_words[question_len:])
    ]
    if all(overlap is None or overlap >= criteria.min_overlap for overlap in overlaps):
        return overlaps
    return overlaps if match_ngrams(item_words, criteria.verbatim_words).any() else None
