"""Score texts with an n-gram language model, implemented as a weighted backoff automaton.

Every n-gram in the training texts is counted, with no count cut-off or vocabulary limit. The model is larger than
its corpus, so it is never collected: each block of documents receives the counts for its own n-grams and builds
only the part of the automaton that its texts can reach.

Each history seen in training is a state, and each n-gram is an arc from its history. If a state has no arc for the
next word, its failure arc backs off to the history that is one word shorter and applies the backoff weight
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models", 2003).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from showloom.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    row_numbers,
    row_sums,
    stable_argsort,
)
from showloom.llm.blocks import BLOCK_BYTES, Blocks
from showloom.llm.counts import KeyCounts, aggregate_corpus_counts, decode_global_counts
from showloom.llm.frames import Columns
from showloom.llm.words import split_words

_RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

# End-of-text token, which is also the entire history for the first word of the next text.
_END_TOKEN_HASH = GOLDEN_RATIO_64
_ROOT = 0
_LANE_TOKENS = 32


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation that gives more weight to more frequent histories.

    P(w | h) = (count(h w) + prior(h) * P(w | shorter h)) / (count(h) + prior(h)), where
    prior(h) = spread * count(h) ** growth. The prior grows like the number of distinct continuations under Heaps'
    law, which approximates Witten-Bell smoothing. Unigrams use additive smoothing with pseudocount `added`, and all
    out-of-vocabulary words share one extra vocabulary entry.
    """

    added: float = 0.1
    spread: float = 8.0
    growth: float = 0.75


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the documents where `held_out` is false, and score all documents with it.

    Text is split on whitespace, with A-Z lowercased and an end token appended. Adds `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total tokens in the training set), and the log10
    probability of the text under the unigram model (`base_score`) and under the full model (`score`).

    A null or empty text yields only the end token. A null `held_out` is treated as true, and duplicate rows are all
    counted. With no training data, every token is out of vocabulary and both scores are 0.
    To score one corpus with a model trained on another, pass their union.
    """
    if order < 1:
        raise ValueError("order must be positive.")
    flagged_docs = docs.withColumn("held_out", coalesce(held_out, lit(True)))
    held_out_index = flagged_docs.columns.index("held_out")
    blocks = Blocks.of(flagged_docs, block_bytes)

    def count_ngrams(batch: pa.Table) -> list[KeyCounts]:
        ngrams_by_order, offsets = _extract_ngrams(batch["text"], order)
        is_training = np.append(
            False, np.repeat(~batch.column(held_out_index).to_numpy(), np.diff(offsets))
        )
        return [
            (
                ngrams.keys,
                np.bincount(
                    ngrams.at[is_training & (ngrams.at >= 0)],
                    minlength=len(ngrams.keys),
                ),
            )
            for ngrams in ngrams_by_order
        ]

    counts = aggregate_corpus_counts(blocks, count_ngrams, key_bits=48)
    unigram_totals = (
        counts.where("tally = 0").agg(F.sum("total"), F.sum("distinct_keys")).first()
    )
    train_tokens, vocab_size = (total or 0 for total in unigram_totals)

    def score_block(batch: pa.Table, block_counts: pa.Table) -> Columns:
        ngrams_by_order, offsets = _extract_ngrams(batch["text"], order)
        train_counts = [
            decode_global_counts(block_counts, order_index)
            for order_index in range(order)
        ]
        unigram_probs = (train_counts[0] + smoothing.added) / (
            train_tokens + smoothing.added * (vocab_size + 1)
        )
        tokens = ngrams_by_order[0].at
        rows = row_numbers(offsets)
        log_probs = _Automaton.of(
            ngrams_by_order, train_counts, unigram_probs, smoothing
        ).traverse(tokens, order - 1)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(train_counts[0][tokens[1:]] > 0, offsets),
            "train_tokens": np.full(len(batch), train_tokens),
            "base_score": np.bincount(rows, np.log10(unigram_probs)[tokens[1:]]),
            "score": np.bincount(rows, log_probs[1:]),
        }

    return blocks.annotate(counts, score_block, _RESULT_SCHEMA)


class _NGrams(NamedTuple):
    """The distinct n-grams of a single order in a token stream."""

    keys: np.ndarray
    # Index of the n-gram ending at each stream position, or -1 if it would cross a document boundary.
    at: np.ndarray
    # End position of an arbitrary occurrence of each n-gram.
    where: np.ndarray


def _extract_ngrams(
    texts: pa.ChunkedArray, order: int
) -> tuple[list[_NGrams], np.ndarray]:
    """Return the n-grams of the stream `end text end text ... end`, and text offsets excluding its first token."""
    words = split_words(texts)
    stream = np.insert(words.hashes, words.offsets, _END_TOKEN_HASH)
    ngrams_by_order = []
    hashes = stream
    is_valid = np.ones(len(stream), bool)
    for length in range(1, order + 1):
        if length > 1:
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + stream)
            is_valid = np.append(
                False,
                (is_valid & (stream != _END_TOKEN_HASH) if length > 2 else is_valid)[
                    :-1
                ],
            )
        ngram_indexes = np.full(len(stream), -1, np.int32)
        keys, ngram_indexes[is_valid] = distinct(hashes[is_valid])
        end_positions = np.empty(len(keys), np.int32)
        end_positions[ngram_indexes[is_valid]] = np.flatnonzero(is_valid)
        ngrams_by_order.append(_NGrams(keys, ngram_indexes, end_positions))
    return ngrams_by_order, words.offsets + np.arange(len(words.offsets))


class _Automaton(NamedTuple):
    """Arcs sorted by state * labels + label, and one failure arc per state. Weights are log10 probabilities."""

    labels: int
    arcs: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams_by_order: list[_NGrams],
        train_counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> "_Automaton":
        tokens = ngrams_by_order[0].at
        n_labels = len(unigram_probs)
        arcs = []
        failure_arcs = [(np.array([_ROOT], np.int32), np.zeros(1))]
        for length, (ngrams, counts) in enumerate(
            zip(ngrams_by_order, train_counts), 1
        ):
            label = tokens[ngrams.where]
            if length == 1:
                # The root has an arc for every word, including out-of-vocabulary words.
                has_arc = np.ones(n_labels, bool)
                probability = unigram_probs
                source = suffix_target = np.full(n_labels, _ROOT, np.int32)
            else:
                history = ngrams_by_order[length - 2].at[ngrams.where - 1]
                suffix = ngrams_by_order[length - 2].at[ngrams.where]
                has_arc = counts > 0
                history_count = np.maximum(train_counts[length - 2], 1)
                prior = smoothing.spread * history_count**smoothing.growth
                probability = (counts + prior[history] * probability[suffix]) / (
                    history_count + prior
                )[history]
                source = target[history]
                suffix_target = target[suffix]

            # N-grams that can be histories become states; the rest lead to their longest suffix that is a state.
            states = np.flatnonzero(
                (counts > 0)
                & (length < len(ngrams_by_order))
                & ((length == 1) | (label != tokens[0]))
            )
            target = suffix_target.copy()
            target[states] = sum(
                len(targets) for targets, _ in failure_arcs
            ) + np.arange(len(states))
            backoff = -np.log10(
                1 + counts[states] ** (1 - smoothing.growth) / smoothing.spread
            )
            failure_arcs.append((suffix_target[states], backoff))

            # Longer n-grams have higher source state ids, so sorting within each length sorts all arcs.
            keys = source.astype(np.int64) * n_labels + label
            arc_indexes = np.flatnonzero(has_arc)[stable_argsort(keys[has_arc])]
            arcs.append(
                (
                    keys[arc_indexes],
                    target[arc_indexes],
                    np.log10(probability[arc_indexes]),
                )
            )
        return cls(
            n_labels,
            *map(np.concatenate, zip(*arcs)),
            *map(np.concatenate, zip(*failure_arcs))
        )

    def traverse(self, tokens: np.ndarray, context_length: int) -> np.ndarray:
        """Return the log10 probability of each token, reading from left to right.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last
        `context_length` tokens, so each lane recovers its initial state by reading that many tokens before its start.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT, np.int64)
        weights = np.zeros((context_length + _LANE_TOKENS, len(lane_starts)))
        for step, step_weights in enumerate(weights, -context_length):
            # Process lanes in state order to keep arc lookups in the CPU cache.
            label = tokens.take(lane_starts + step, mode="clip")
            pending = stable_argsort(states)
            while len(pending):
                state = states[pending]
                arc_key = state * self.labels + label[pending]
                arc = np.minimum(
                    np.searchsorted(self.arcs, arc_key), len(self.arcs) - 1
                )
                found = self.arcs[arc] == arc_key
                step_weights[pending] += np.where(
                    found, self.arc_weights[arc], self.failure_weights[state]
                )
                states[pending] = np.where(
                    found, self.arc_targets[arc], self.failure_targets[state]
                )
                pending = pending[~found]
        return weights[context_length:].T.ravel()[: len(tokens)]
