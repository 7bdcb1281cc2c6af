"""Document quality scoring with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007), which makes the model linear in a fixed number of features. Each partition computes a partial sum
of the normal equations, so training uses all labelled rows and collects only one small matrix to the driver.
Isotonic regression maps the ridge scores to probabilities. It is fitted on leave-one-out scores, which have a
closed form for ridge regression.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    std,
)

from showloom.llm.arrays import list_array, list_values
from showloom.llm.frames import Columns, store, make_text_udf, with_struct_fields
from showloom.llm.text_statistics import STATISTICS, compute_text_statistics

_ROWS_PER_PARTITION = 25_000

# Broadcast up to this many labels so statistics are computed only for labelled documents, not the whole corpus.
_MOST_BROADCAST_LABELS = 1_000_000

# Bin width and score range for calibration. Ridge scores can fall outside this range and are clipped to the edge bins.
_BIN_WIDTH = 0.002
_LOWEST_SCORE = -1.0
_HIGHEST_SCORE = 2.0


class _FourierFeatures(NamedTuple):
    """Random Fourier features approximating a Gaussian kernel on standardised statistics, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


class QualityModel(NamedTuple):
    """A fitted ridge regression model and its piecewise linear calibration curve."""

    features: _FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features.of(statistics) @ self.weights, self.knots, self.probabilities
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 5.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents listed in `labels` (`doc_id`, `label` 0 or 1), using only their text.

    `bandwidth` is the kernel bandwidth in standard deviations. Null ids and labels are ignored, and multiple
    labels for one id are averaged. If no document is labelled, the model scores every text 0.5.
    """
    examples = store(_build_training_examples(docs, labels))
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = [
        array(*(coalesce(agg_fn(column), lit(0.0)) for column in columns))
        for agg_fn in (avg, std)
    ]
    count, means, stddevs = examples.agg(F.count("*"), *moments).first()
    rng = np.random.default_rng(seed)
    scales = bandwidth * np.maximum(stddevs, 0.01)
    frequencies = rng.normal(size=(len(STATISTICS), n_features)) / scales[:, None]
    feature_map = _FourierFeatures(
        np.array(means), frequencies, rng.uniform(0, 2 * np.pi, n_features)
    )
    if not count:
        return QualityModel(
            feature_map, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
        )

    examples = examples.coalesce(count // _ROWS_PER_PARTITION + 1)
    equations = _normal_equations(examples, feature_map)
    # Use eigh as the matrix is symmetric. A general inverse can also deadlock OpenBLAS once the JVM has started.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic(*_binned_scores(examples, feature_map, weights, inverse)),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    Null and empty texts are scored normally, with all statistics set to 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        scores = model.scores(compute_text_statistics(texts))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, predicted int")(col("text"))
    )


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins in ascending score order. Return each pool's mean score and label."""
    pools = []
    for pool in np.column_stack([scores * counts, labels * counts, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.transpose(pools)
    return score_sums / sizes, np.clip(label_sums / sizes, 0, 1)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `statistics` and `label` for each labelled document, without shuffling the text."""
    targets = labels.select("doc_id", col("label").cast("double")).dropna()
    targets = store(targets.groupBy("doc_id").agg(avg("label").alias("label")))
    stats_udf = make_text_udf(
        lambda texts: {"statistics": _rows(compute_text_statistics(texts))},
        "statistics array<double>",
    )
    texts = docs.select("doc_id", "text")
    statistics = stats_udf(col("text"))
    if targets.count() <= _MOST_BROADCAST_LABELS:
        examples = with_struct_fields(
            texts.join(broadcast(targets), "doc_id"), statistics
        )
    else:
        examples = with_struct_fields(texts, statistics).join(targets, "doc_id")
    return examples.select("statistics", "label")


def _normal_equations(examples: DataFrame, feature_map: _FourierFeatures) -> np.ndarray:
    """Compute Z'[Z y] over all examples by summing within each partition, then aggregating by matrix row."""
    size = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for features, labels in _iter_feature_batches(batches, feature_map):
            total += features.T @ np.column_stack([features, labels])
        yield pa.record_batch({"row": np.arange(size), "sums": _rows(total)})

    def merge_sums(partials: pa.Table) -> pa.Table:
        total = (
            list_values(partials["sums"])[0]
            .reshape(len(partials), -1)
            .sum(axis=0, keepdims=True)
        )
        return pa.table({"row": partials["row"][:1], "sums": _rows(total)})

    schema = "row long, sums array<double>"
    sums = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
        .toArrow()
    )
    return list_values(sums.sort_by("row")["sums"])[0].reshape(size, -1)


def _binned_scores(
    examples: DataFrame,
    feature_map: _FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Bin the leave-one-out scores and return each bin's mean score, mean label and count, in ascending order."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for features, labels in _iter_feature_batches(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            yield pa.record_batch(
                {
                    "score": (features @ weights - leverage * labels) / (1 - leverage),
                    "label": labels,
                }
            )

    clipped = least(greatest("score", lit(_LOWEST_SCORE)), lit(_HIGHEST_SCORE))
    scores = examples.mapInArrow(score_leave_one_out, "score double, label double")
    bins = scores.groupBy(floor(clipped / _BIN_WIDTH)).agg(
        avg("score"), avg("label"), F.count("*")
    )
    return tuple(np.array(sorted(bins.collect()))[:, 1:].T)


def _iter_feature_batches(
    batches: Iterator[pa.RecordBatch], feature_map: _FourierFeatures, rows: int = 2000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = list_values(batch["statistics"])[0].reshape(
            len(batch), len(STATISTICS)
        )
        for start in range(0, len(batch), rows):
            yield feature_map.of(statistics[start : start + rows]), batch[
                "label"
            ].to_numpy()[start : start + rows]


def _rows(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
