"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from showloom.llm.ngram_lm import Smoothing, score_texts
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    tokenize_words,
)

START, END = object(), object()


class ReferenceModel:
    def __init__(self, texts, order, smoothing=Smoothing()):
        self.order, self.smoothing = order, smoothing
        events = [event for text in texts for event in self.events(text)]
        self.counts = Counter(
            (history[start:], word)
            for history, word in events
            for start in range(len(history) + 1)
        )
        self.histories = Counter(
            history[start:]
            for history, _ in events
            for start in range(len(history) + 1)
        )
        self.vocabulary = {word for _, word in events}

    def events(self, text):
        tokens = [START, *tokenize_words(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, word):
        count = self.counts[history, word]
        history_count = self.histories[history]
        if not history:
            return (count + self.smoothing.added) / (
                history_count + self.smoothing.added * (len(self.vocabulary) + 1)
            )
        prior = self.smoothing.spread * history_count**self.smoothing.growth
        backoff_prob = self.probability(history[1:], word)
        return (
            (count + prior * backoff_prob) / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def scores(self, text):
        events = self.events(text)
        unigram_score = sum(
            math.log10(self.probability((), word)) for _, word in events
        )
        ngram_score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            len(events),
            sum(word in self.vocabulary for _, word in events),
            self.histories[()],
            unigram_score,
            ngram_score,
        )


def test_reference_probabilities_sum_to_one_for_every_history():
    model = ReferenceModel(["a b a b c", "", "b c c"], 3)
    for history in [*model.histories, ("c", "a"), ("new", "b")]:
        assert sum(
            model.probability(history, word) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, replace_random_words(generate_text(n % 7, 300), n, 60))
            for n in range(20, 80)
        ),
    ]
    rows += [(90, "never seen before"), (91, "a"), (92, "a a a a a a"), (93, "a a b")]
    held_out = {doc_id: doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order
    )
    scored_df = score_texts(
        create_documents_df(spark, rows),
        col("doc_id") % 3 == 0,
        order,
        block_bytes=30_000,
    ).drop("text")
    assert_same_rows(
        scored_df.collect(),
        [(doc_id, held_out[doc_id], *model.scores(text)) for doc_id, text in rows],
    )


def test_word_order_affects_held_out_scores(spark):
    text = generate_text(1, 100)
    rows = [
        (0, text),
        (1, " ".join(reversed(text.split()))),
        *((n, replace_random_words(text, n, 20)) for n in range(2, 20)),
    ]
    original_row, reversed_row = (
        score_texts(create_documents_df(spark, rows), col("doc_id") < 2)
        .orderBy("doc_id")
        .take(2)
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_texts(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    ).drop("text")
    assert_same_rows(
        scored_df.collect(),
        [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)],
    )
