"""A naive Bayes classifier for rows whose features are arrays of tokens.

The model is a table with one row per token, listing the labels it co-occurs with, so neither the vocabulary nor the
number of labels is limited. MLlib's version would hold a vector the size of the vocabulary for every label in one
process.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    size,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from showloom.operators.counting import count_by, with_running_total, union_by_name
from showloom.operators.ranking import top_k_order
from showloom.sources.scratch import materialize

# Pseudo-count added to every token, split across labels in proportion to their priors. This keeps a rare token
# from dominating the score.
_SMOOTHING = 40.0

# Weights are fixed-point integers (millionths), so that scores do not depend on summation order.
_WEIGHT_SCALE = 1e6

# A `vote` packs a label index and a weight into one integer. The weight takes this many low bits, ample for the
# logarithm of any count.
_WEIGHT_BITS = 32

# Broadcast up to this many weights, those of the most frequent tokens. The rest use a shuffle join.
_MOST_BROADCAST_WEIGHTS = 500_000

_SCORES_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the feature columns (`evidence`), the `label_count` labels, and the token weights.

    `labels` has each `label` with its index (`number`) and prior (`share`). `weights` has each `token` with its
    frequency (`sightings`) and packed weights (`votes`), one per label it co-occurs with. A label's score is its log
    prior plus the weights of a row's tokens. Weights are relative to that of an unseen token-label pair, so unseen
    pairs need not be stored.
    """

    evidence: Sequence[Column]
    labels: DataFrame
    weights: DataFrame
    label_count: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, label: str, features: Sequence[Column]
    ) -> NaiveBayes:
        """Fit the model on all labelled rows. Each column in `features` must be an array of distinct strings."""
        tokens = _explode_tokens(
            train_df, col(label).cast("string").alias("label"), features
        )
        counts = materialize(count_by(tokens, "token", "label", name="seen"))
        frequencies = counts.where(col("token") == _bias_token())
        total, label_count = frequencies.agg(F.sum("seen"), count("*")).first()
        prior = (col("seen") / lit(total)).alias("share")
        label_index = (
            row_number()
            .over(Window.orderBy(*top_k_order("seen", "label")))
            .cast("long")
        )
        labels = materialize(
            frequencies.select("label", label_index.alias("number"), prior)
        )

        weight = F.round(
            log1p(col("seen") / (_SMOOTHING * col("share"))) * _WEIGHT_SCALE
        ).cast("long")
        # Among labels that co-occur with none of a row's tokens, only the most frequent can be predicted.
        weight = when(col("token") != _bias_token(), weight).when(col("number") == 1, 0)
        packed_weight = (shiftleft("number", _WEIGHT_BITS) + weight).alias("vote")
        pairs = (
            counts.join(labels, "label")
            .select("token", "seen", packed_weight)
            .repartition("token")
        )
        weights = pairs.groupBy("token").agg(
            F.sum("seen").alias("sightings"), collect_list("vote").alias("votes")
        )
        return cls(features, labels, materialize(weights), label_count)

    def predict(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return `columns` with each row's most likely label (`prediction`, a string) and probability (`confidence`).

        Both are null only if the training set was empty.
        """
        tokenized = materialize(
            df.select(*columns, _token_array(self.evidence).alias("evidence"))
        )
        # Deduplicate so that rows with identical features share one `case` id and are scored once.
        cases = materialize(
            tokenized.select("evidence")
            .distinct()
            .withColumn("case", monotonically_increasing_id())
        )
        tokens = cases.select("case", explode("evidence").alias("token"))
        token_weights = self._votes(tokens, self._tasks(cases.count()))
        sums = token_weights.groupBy("lane", "case", "number").agg(
            F.sum("weight").alias("weight")
        )
        priors = (
            broadcast(self.labels)
            if self.label_count <= _MOST_BROADCAST_WEIGHTS
            else self.labels
        )
        scores = sums.join(priors, "number").withColumn(
            "score", log("share") + col("weight") / _WEIGHT_SCALE
        )

        # Sum in a fixed order so that identical features get exactly the same probabilities.
        rank_window = Window.partitionBy("lane", "case").orderBy(
            *top_k_order("score", "label")
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        unseen_prior = greatest(1 - F.sum("share").over(full_window), lit(0.0))
        normalizer = F.sum(exp(col("score") - col("best"))).over(
            full_window
        ) + unseen_prior * exp(-col("best"))
        predictions = (
            scores.withColumns(
                {
                    "best": first("score").over(rank_window),
                    "place": row_number().over(rank_window),
                }
            )
            .select(
                "case",
                "place",
                col("label").alias("prediction"),
                (1 / normalizer).alias("confidence"),
            )
            .where(col("place") == 1)
        )
        # Use a digest as the join key to avoid shuffling the feature arrays again.
        digest = unhex(sha2(col("evidence").cast("string"), 256)).alias("evidence")
        predictions_by_digest = cases.select("case", digest).join(predictions, "case")
        result = tokenized.select(*columns, digest).join(
            predictions_by_digest, "evidence", "left"
        )
        return result.select(*columns, "prediction", "confidence")

    def _votes(self, tokens: DataFrame, tasks: int) -> DataFrame:
        """Unpack each token's label indices (`number`) and `weight` values, with `case` hash-partitioned to `lane`."""
        tokens = tokens.withColumn("lane", pmod(F.hash("case"), lit(tasks)))
        packed_weights = self._with_votes(tokens, tasks).select(
            "lane", "case", explode("votes").alias("vote")
        )
        label_index = shiftright("vote", _WEIGHT_BITS)
        weight = col("vote") % 2**_WEIGHT_BITS
        return packed_weights.select(
            "lane", "case", label_index.alias("number"), weight.alias("weight")
        )

    def _with_votes(self, tokens: DataFrame, tasks: int) -> DataFrame:
        """Repartition by `lane`, then attach the packed weights (`votes`) of each `token`.

        The number of labels per token grows with the training set. Weights that are not broadcast are therefore
        shuffled once to each partition that needs them, instead of with every occurrence of the token.
        """
        if (cutoff := self._broadcast_cutoff()) is None:
            return tokens.repartitionById(tasks, "lane").join(
                broadcast(self.weights), "token"
            )

        is_common = col("sightings") > cutoff
        common = broadcast(
            self.weights.where(is_common).select("token", col("votes").alias("common"))
        )
        rare_keys = (
            tokens.join(common, "token", "left_anti")
            .select("lane", "token")
            .repartition("token")
            .distinct()
        )
        rare = rare_keys.join(
            self.weights.where(~is_common).select("token", col("votes").alias("rare")),
            "token",
        )
        # The row holding the weights has a null `case`, so it sorts first.
        token_window = Window.partitionBy("lane", "token").orderBy(
            asc_nulls_first("case")
        )
        return (
            union_by_name([tokens, rare])
            .repartitionById(tasks, "lane")
            .withColumn("rare", first("rare").over(token_window))
            .where(isnotnull("case"))
            .join(common, "token", "left")
            .withColumn("votes", coalesce("common", "rare"))
        )

    def _broadcast_cutoff(self) -> int | None:
        """Return the frequency of the most frequent token whose weights do not fit the broadcast; None if all fit."""
        sizes = self.weights.groupBy((-col("sightings")).alias("rarity")).agg(
            F.sum(size("votes")).alias("size")
        )
        excess = with_running_total(sizes, "rarity", "size", "so_far").where(
            col("so_far") > _MOST_BROADCAST_WEIGHTS
        )
        return excess.agg(-F.min("rarity")).first()[0]

    def _tasks(self, num_cases: int) -> int:
        """Choose enough tasks to use every core and bound the scores per task, capped to avoid very small tasks."""
        cores = self.weights.sparkSession.sparkContext.defaultParallelism
        return min(
            max(num_cases * self.label_count // _SCORES_PER_TASK + 1, cores),
            num_cases // _MIN_ROWS_PER_TASK + 1,
        )


def area_under_roc(scored: DataFrame, label: str, score: str) -> float | None:
    """Compute ROC AUC with scores rounded to four decimals. Return None unless both classes are present."""
    bins = scored.groupBy(F.round(score, 4).alias("level")).agg(
        count_if(col(label)).cast("double").alias("trues"),
        count_if(~col(label)).alias("falses"),
    )
    negatives_below = F.sum("falses").over(Window.orderBy("level")) - col("falses") / 2
    concordant_pairs = bins.withColumn("wins", col("trues") * negatives_below)
    return concordant_pairs.agg(
        try_divide(F.sum("wins"), F.sum("trues") * F.sum("falses"))
    ).first()[0]


def _explode_tokens(
    rows: DataFrame, key: Column, features: Sequence[Column]
) -> DataFrame:
    """Explode each row into (`key`, token) pairs, hashing each token with the index of its feature column."""
    arrays = rows.select(
        key, posexplode(array(lit([""]), *features)).alias("list", "tokens")
    )
    exploded = arrays.withColumn("tokens", explode("tokens"))
    return exploded.withColumn("token", xxhash64("list", "tokens")).drop(
        "list", "tokens"
    )


def _token_array(features: Sequence[Column]) -> Column:
    """Return the same tokens as `_explode_tokens`, in one array per row.

    Spark evaluates this form without codegen, which would slow down training.
    """

    def hash_tokens(index: int, texts: Column) -> Column:
        return coalesce(
            transform(texts, lambda text: xxhash64(lit(index), text)), array()
        )

    return concat(
        array(_bias_token()),
        *(hash_tokens(index, texts) for index, texts in enumerate(features, 1)),
    )


def _bias_token() -> Column:
    """Return the token added to every row. Its counts are the label frequencies."""
    return xxhash64(lit(0), lit(""))
