"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalizes to
URLs that are similar to the labelled ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from showloom.llm import arrays
from showloom.llm.frames import Columns, make_text_udf, with_struct_fields
from showloom.llm.linear import LogisticModel, Sparse, fit_logistic

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# These characters cannot occur in a host or path, so they are safe to use as delimiters.
_EDGE, _BETWEEN = "#", "?"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


class UrlModel(NamedTuple):
    """A model that predicts the probability that a URL should be blocked."""

    gram_lengths: tuple[int, ...]
    feature_bits: int
    regression: LogisticModel


def extract_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if absent."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_df: DataFrame,
    gram_lengths: tuple[int, ...] = (3, 4, 5),
    feature_bits: int = 18,
    max_rows: int = 20_000,
    penalty: float = 0.01,
) -> UrlModel:
    """Fit the classifier on at most `max_rows` distinct URLs from a DataFrame with `url` and `blocked` columns.

    URLs are sampled by hash. Rows with a null label are ignored, and conflicting labels resolve to blocked.
    If there are no blocked examples, the model allows every URL.
    """
    valid_df = labelled_df.select(
        _url_feature_text(col("url")).alias("address"), col("blocked").cast("boolean")
    ).dropna()
    deduplicated_df = valid_df.groupBy("address").agg(F.max("blocked").alias("blocked"))
    sample = (
        deduplicated_df.orderBy(xxhash64("address"), "address")
        .limit(max_rows)
        .toArrow()
    )
    ngrams = _hash_ngrams(
        sample["address"].combine_chunks(), gram_lengths, feature_bits
    )

    # Optimize only over the features that occur in the sample.
    active_features, columns = np.unique(ngrams.columns, return_inverse=True)
    compact_matrix = Sparse(
        ngrams.rows, columns, ngrams.values, (len(sample), len(active_features))
    )
    model = fit_logistic(
        compact_matrix, sample["blocked"].to_numpy(), np.ones(len(sample)), penalty
    )
    weights = np.zeros(1 << feature_bits)
    weights[active_features] = model.weights
    return UrlModel(gram_lengths, feature_bits, LogisticModel(weights, model.bias))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, `rule` and `verdict` to a DataFrame with a `url` column.

    The matching rule with the longest combined host and path takes precedence and is recorded in `rule`. Ties go to
    the longer host, then to block rules. If no rule matches, `rule` is null and the model decides. A null URL or one
    without `://` has an empty host and path, matches no rule and gets the model's verdict for empty input.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"Every rule needs a host and the verdict {ALLOW} or {BLOCK}.")

    def score_batch(url_texts: pa.Array) -> Columns:
        ngrams = _hash_ngrams(url_texts, model.gram_lengths, model.feature_bits)
        return {"block_probability": model.regression.probabilities(ngrams)}

    url = col("url")
    host = col("host")
    path = col("path")
    parsed_df = pages.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    scored_df = with_struct_fields(
        parsed_df,
        make_text_udf(score_batch, "block_probability double")(_url_feature_text(url)),
    )

    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    rule_outcomes = []
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        domain = rule.host.lower()
        matches_rule = (
            (host == domain) | host.endswith(f".{domain}")
        ) & path.startswith(rule.path)
        rule_outcomes.append(
            when(matches_rule, array(lit(domain + rule.path), lit(rule.verdict)))
        )
    outcome = coalesce(*rule_outcomes, array(lit(None), model_verdict))
    return scored_df.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _HOST_AND_PATH_PATTERN, group), lit("")
    )


def _url_feature_text(url: Column) -> Column:
    return concat(
        lit(_EDGE),
        extract_host(url),
        lit(_EDGE + _BETWEEN + _EDGE),
        extract_path(url),
        lit(_EDGE),
    )


def _hash_ngrams(
    url_texts: pa.Array, gram_lengths: tuple[int, ...], feature_bits: int
) -> Sparse:
    """Hash host and path n-grams separately, L2-normalizing each part so a long path cannot outweigh the host."""
    parts = pc.split_pattern(url_texts, _BETWEEN).flatten()
    char_hashes = arrays.mix64(
        np.frombuffer("".join(parts.to_pylist()).encode("utf-32-le"), "<u4")
    )
    part_lengths = pc.utf8_length(parts).to_numpy()
    part_indices, hashes = [], []
    for n in gram_lengths:
        counts = np.maximum(part_lengths - n + 1, 0)
        part_indices.append(np.repeat(np.arange(len(parts)), counts))
        hashes.append(
            arrays.hash_windows(char_hashes, n)[
                arrays.ranges(arrays.lengths_to_offsets(part_lengths)[:-1], counts)
            ]
        )
    part_indices = np.concatenate(part_indices)
    rows, is_path = np.divmod(part_indices, 2)
    columns = arrays.mix64(
        np.concatenate(hashes) + is_path.astype(np.uint64)
    ) >> np.uint64(64 - feature_bits)
    values = 1 / np.sqrt(np.bincount(part_indices)[part_indices])
    return Sparse(
        rows, columns.astype(np.int64), values, (len(url_texts), 1 << feature_bits)
    )
