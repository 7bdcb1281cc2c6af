"""Score toxicity by category with a chain of linear classifiers.

Each classifier is a logistic regression on hashed term frequencies and the probabilities predicted earlier in the
chain (Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", 2011). In training,
those probabilities are out-of-fold: they come from models that never saw the document, so later classifiers learn
how reliable the earlier ones are on unseen text.

Word stems are added as extra features, so the classifiers generalize to inflections absent from the training data.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when, xxhash64

from showloom.llm import arrays
from showloom.llm.frames import (
    Columns,
    apply_preserving_columns,
    make_text_udf,
    with_struct_fields,
)
from showloom.llm.linear import LogisticModel, Sparse, fit_logistic
from showloom.llm.words import split_normalized_words

# Keywords used to assign categories to texts already labelled as toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_FEATURE_BITS = 22

# Stemming by truncation works for any language that inflects with suffixes.
_STEM_CHARACTERS = 4

# A word's rate is its count per this many words; shorter texts are treated as having this length.
_RATE_WORDS = 100

# Minimum G statistic against the label for a word to be selected as a feature (p = 0.01).
_MIN_G_STATISTIC = 6.6

# A word must also be this many times as common in positive texts as in negative ones. This excludes words that only
# indicate a language or topic, which would otherwise account for nearly all nonzero entries in the training matrix.
_MIN_LIFT = 3


class _CategoryClassifier(NamedTuple):
    """One category's selected word hashes, in ascending order, and its fitted model."""

    words: np.ndarray
    model: LogisticModel

    def probabilities(self, rates: Sparse, earlier: np.ndarray) -> np.ndarray:
        return self.model.probabilities(
            _select_word_columns(rates, self.words).with_columns(earlier)
        )


class ToxicityChain(NamedTuple):
    """One classifier per category, in execution order."""

    links: Mapping[str, _CategoryClassifier]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rates = _word_rates(texts)
        probs = np.zeros((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.probabilities(rates, probs)])
        return probs


def seeded_categories(
    toxic: Column, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> dict[str, Column]:
    """Derive category labels from a binary toxicity label, which is included as the last category.

    A toxic text belongs to every category for which it contains a seed word.
    """
    is_toxic = toxic.cast("boolean")
    patterns = {
        name: rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
        for name, words in seed_words.items()
    }
    seed_labels = {
        name: when(is_toxic, col("text").rlike(pattern))
        for name, pattern in patterns.items()
    }
    return {name: label.otherwise(is_toxic) for name, label in seed_labels.items()} | {
        "toxic": is_toxic
    }


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_rows: int = 20_000,
    folds: int = 5,
    penalty: float = 0.02,
) -> ToxicityChain:
    """Fit a classifier chain on at most `max_rows` labelled documents, sampled by doc_id hash.

    `labels` must have a doc_id. `categories` maps each category, in chain order, to a label expression over the
    other `labels` columns and the text. Null labels are ignored for that category. Rows are deduplicated by doc_id
    and then by text, taking the maximum text and labels. Positive examples are upweighted to balance the classes,
    so probabilities assume equal class priors. A category with no positive examples predicts 0.
    """
    sample = _labelled_sample(docs, labels, categories, max_rows)
    (words, offsets), (values, _) = arrays.list_values(
        sample["words"]
    ), arrays.list_values(sample["rates"])
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), np.diff(offsets))
    rates = Sparse(rows, words, values, (len(sample), 1 << _FEATURE_BITS))
    fold_ids = sample["digest"].to_numpy() % folds

    classifiers = {}
    earlier_probs = np.zeros((len(sample), 0))
    for i, name in enumerate(categories):
        label = sample[f"label_{i}"]
        has_label = label.is_valid().to_numpy()
        is_positive = label.fill_null(False).to_numpy()
        classifiers[name] = _fit_link(
            rates, earlier_probs, is_positive, has_label, penalty
        )
        if len(classifiers) < len(categories):
            out_of_fold_probs = np.zeros(len(sample))
            for in_fold in (fold_ids == fold for fold in range(folds)):
                fold_classifier = _fit_link(
                    rates, earlier_probs, is_positive, has_label & ~in_fold, penalty
                )
                out_of_fold_probs[in_fold] = fold_classifier.probabilities(
                    rates, earlier_probs
                )[in_fold]
            earlier_probs = np.column_stack([earlier_probs, out_of_fold_probs])
    return ToxicityChain(classifiers)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add `categories` (a struct of probabilities), `toxicity` (their maximum) and `is_toxic`.

    Null or empty text scores the same as a text that contains none of the selected features.
    """
    category_names = list(chain.links)

    def score_batch(texts: pa.Array) -> Columns:
        probs = chain.probabilities(texts)
        max_probs = probs.max(axis=1)
        categories = pa.StructArray.from_arrays(list(probs.T), category_names)
        return {
            "categories": categories,
            "toxicity": max_probs,
            "is_toxic": max_probs >= threshold,
        }

    fields = ", ".join(f"`{name}`: double" for name in category_names)
    schema = f"categories struct<{fields}>, toxicity double, is_toxic boolean"
    return with_struct_fields(docs, make_text_udf(score_batch, schema)(col("text")))


def remove_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold in every category, with their columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, chain, threshold).where("NOT is_toxic")
    )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, categories: Mapping[str, Column], max_rows: int
) -> pa.Table:
    """Collect word rates and labels for the distinct sampled texts, in deterministic order."""
    texts_df = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    ids_df = (
        labels.select("doc_id")
        .distinct()
        .join(texts_df.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids_df = broadcast(ids_df.orderBy(xxhash64("doc_id")).limit(max_rows))
    texts_df = (
        texts_df.join(sampled_ids_df, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    labelled_df = texts_df.join(labels.drop("text"), "doc_id")
    label_aggs = [
        F.max(label.cast("boolean")).alias(f"label_{i}")
        for i, label in enumerate(categories.values())
    ]
    deduplicated_df = (
        labelled_df.groupBy("text")
        .agg(*label_aggs)
        .withColumn("digest", xxhash64("text"))
    )

    def extract_features(texts: pa.Array) -> Columns:
        rates = _word_rates(texts)
        offsets = np.searchsorted(rates.rows, np.arange(len(texts) + 1))
        return {
            "words": arrays.list_array(rates.columns, offsets),
            "rates": arrays.list_array(rates.values, offsets),
        }

    features = make_text_udf(extract_features, "words array<int>, rates array<float>")(
        col("text")
    )
    return (
        with_struct_fields(deduplicated_df, features)
        .drop("text")
        .toArrow()
        .sort_by("digest")
    )


def _word_rates(texts: pa.Array) -> Sparse:
    words = split_normalized_words(texts)
    hashes = np.stack([words.hashes, arrays.mix64(words.stems(_STEM_CHARACTERS))])
    features = (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    packed_keys = np.sort(
        arrays.row_numbers(words.offsets) << _FEATURE_BITS | features, axis=None
    )
    run_offsets = arrays.run_offsets(packed_keys)
    rows, columns = np.divmod(packed_keys[run_offsets[:-1]], 1 << _FEATURE_BITS)
    rates = (
        np.diff(run_offsets)
        * _RATE_WORDS
        / np.maximum(np.diff(words.offsets), _RATE_WORDS)[rows]
    )
    return Sparse(
        rows,
        columns.astype(np.int32),
        np.log1p(rates, dtype=np.float32),
        (len(texts), 1 << _FEATURE_BITS),
    )


def _fit_link(
    rates: Sparse,
    earlier: np.ndarray,
    positive: np.ndarray,
    used: np.ndarray,
    penalty: float,
) -> _CategoryClassifier:
    words = _select_features(rates, positive & used, used)
    positive_weight = max((used & ~positive).sum() / max((used & positive).sum(), 1), 1)
    row_weights = used * np.where(positive, positive_weight, 1.0)
    return _CategoryClassifier(
        words,
        fit_logistic(
            _select_word_columns(rates, words).with_columns(earlier),
            positive,
            row_weights,
            penalty,
        ),
    )


def _select_features(
    rates: Sparse, positive: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Select words that are significantly more common in positive texts, using a G-test and a minimum lift."""
    words, pos_with = np.unique(rates.columns[positive[rates.rows]], return_counts=True)
    doc_freq = np.bincount(rates.columns[used[rates.rows]])[words]
    n_docs, n_positive = used.sum(), positive.sum()

    def log_likelihood(*counts: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(sum(counts), 1))
            for count in counts
        )

    pos_without = n_positive - pos_with
    split_ll = log_likelihood(pos_with, doc_freq - pos_with) + log_likelihood(
        pos_without, n_docs - doc_freq - pos_without
    )
    g_statistic = 2 * (split_ll - log_likelihood(n_positive, n_docs - n_positive))
    has_min_lift = (
        pos_with * (n_docs - n_positive)
        >= _MIN_LIFT * (doc_freq - pos_with) * n_positive
    )
    return words[(g_statistic >= _MIN_G_STATISTIC) & has_min_lift]


def _select_word_columns(rates: Sparse, words: np.ndarray) -> Sparse:
    """Select the columns of `rates` that correspond to the given word hashes."""
    is_selected = np.zeros(rates.shape[1], bool)
    is_selected[words] = True
    entries = np.flatnonzero(is_selected[rates.columns])
    columns = np.searchsorted(words, rates.columns[entries])
    return Sparse(
        rates.rows[entries],
        columns,
        rates.values[entries],
        (rates.shape[0], len(words)),
    )
