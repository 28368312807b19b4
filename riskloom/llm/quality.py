"""Text quality scoring by ordinal regression with a cumulative logit link.

A single weight vector over hashed tokens gives each text a latent quality score. Ordered thresholds split
that scale into grades: the probability of a grade above the k-th is ``sigmoid(quality - thresholds[k])``
(McCullagh, "Regression Models for Ordinal Data", 1980). Unlike multiclass classification, this uses the
order of the ratings, and every cutoff ranks the documents identically.

Features are lowercased words, their stems, and runs of punctuation. Two additional features count
words that repeat the previous word (``_ECHO``) and words that end in an uppercase letter (``_SHOUT``).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    map_column_chunks,
    stored,
    sanitize_text,
    with_struct_fields,
)
from riskloom.llm.ragged import (
    RaggedArray,
    Runs,
    hash_runs,
    to_list_array,
    to_struct_array,
)
from riskloom.workspace import discard

FEATURE_BITS = 18

# Limits on the training sample: the number of rated texts and their total feature count.
SAMPLE_ROWS, SAMPLE_FEATURES = 10_000, 5_000_000

_STEM_BYTES = 6
_ECHO, _SHOUT = 0, 1
_WORD, _MARK = 1, 2
_LOWERCASE_TABLE = bytes(range(256)).lower()
_BYTE_CLASS_TABLE = bytes(
    _WORD if byte > 0x7F or chr(byte).isalnum() else _MARK if byte > 0x20 else 0
    for byte in range(256)
)
_FAINT_SHARE, _COMMON_SHARE = 0.01, 0.05
_MAX_STEPS = 200
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-5


class QualityModel(NamedTuple):
    """An ordinal model: the observed ``grades`` (ascending), the ``thresholds`` between them, and token ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        ratings_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_features: int = SAMPLE_FEATURES,
        penalty: float = 0.1,
        text: str = "text",
        doc_id: str = "doc_id",
        grade: str = "grade",
    ) -> QualityModel:
        """Fit a model to ``ratings_df``, which holds document ids and integer grades (higher is better).

        Texts are sampled by hash and never truncated. The sample is limited by ``sample_rows`` and by
        ``sample_features`` (distinct tokens, summed over texts). Ratings without an id, a grade or a matching
        document are ignored. Rows are deduplicated, but conflicting grades for a document are all kept.
        With no ratings the model has no grades; with a single grade it predicts that grade for every text.
        """
        texts_df = docs_df.select(
            F.col(doc_id).alias("doc"), sanitize_text(text).alias("text")
        )
        labels_df = ratings_df.select(
            F.col(doc_id).alias("doc"), F.col(grade).cast("long").alias("grade")
        )
        labels_df = labels_df.dropna().distinct().join(texts_df, "doc", "semi")
        sampled_labels_df = stored(
            labels_df.orderBy(F.xxhash64("doc", "grade")).limit(sample_rows)
        )
        examples_df = texts_df.join(F.broadcast(sampled_labels_df), "doc").distinct()
        features_col = map_column_chunks(
            _extract_arrow_features,
            F.col("text"),
            "features array<int>, values array<float>",
        )
        sample_key = F.xxhash64("doc", "grade", "text").alias("draw")
        sample_df = stored(
            examples_df.select("grade", sample_key, features_col.alias("x")).select(
                "grade", "draw", "x.*"
            )
        )

        sizes = (
            sample_df.select("draw", F.size("features"))
            .orderBy("draw")
            .limit(sample_rows)
            .toArrow()
        )
        keys_in_budget = sizes.column(0).to_numpy()[
            np.cumsum(sizes.column(1).to_numpy()) <= sample_features
        ]
        is_sampled = (
            F.col("draw") <= int(keys_in_budget[-1])
            if len(keys_in_budget)
            else F.lit(False)
        )
        table = sample_df.where(is_sampled).toArrow().sort_by("draw")
        discard(sampled_labels_df, sample_df)
        grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(1 << FEATURE_BITS))
        features = RaggedArray.of_lists(table["features"])
        values = RaggedArray.of_lists(table["values"]).data
        _, weights = _fit_ordinal_regression(
            features, values, levels, penalty, _feature_relevance(features, levels)
        )
        # Refit with features scaled by their first-pass weights, so informative ones shrink less and the rest more.
        importance = np.abs(weights)
        importance[importance < _FAINT_SHARE * importance.max()] = 0
        return cls(
            grades,
            *_fit_ordinal_regression(features, values, levels, penalty, importance),
        )

    def grade(
        self,
        docs_df: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``keep`` columns.

        ``keep`` is true if that probability is at least ``min_probability``. Null or blank text gets the
        lowest grade with probability 1. If the model has no grades, both scores are null and ``keep`` is false.
        Each result depends only on the row's full text, so duplicate rows get identical results. There is no
        shuffle, the broadcast holds ``2 ** FEATURE_BITS`` weights, and empty input stays empty.
        Other columns are preserved unless they share a name with an output column.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(tuple(self))

        def predict(texts: pa.Array) -> pa.Array | list:
            grades, thresholds, weights = broadcast_model.value
            if not len(grades):
                return [(None, None, False)] * len(texts)
            features, values = _extract_features(texts)
            quality = np.bincount(
                features.owners(), weights[features.data] * values, len(texts)
            )
            prob_above = (
                _sigmoid(quality[:, None] - thresholds) * (features.sizes > 0)[:, None]
            )
            prob_at_least = np.pad(prob_above, ((0, 0), (1, 1)), constant_values=(1, 0))
            tail_prob = prob_at_least[:, np.searchsorted(grades, min_grade)]
            expected_grade = grades[0] + (prob_above * np.diff(grades)).sum(axis=1)
            return to_struct_array(
                expected_grade=expected_grade,
                tail_probability=tail_prob,
                keep=tail_prob >= min_probability,
            )

        schema = "expected_grade double, tail_probability double, keep boolean"
        return with_struct_fields(
            docs_df, map_column_chunks(predict, sanitize_text(text), schema)
        )


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct hashed features and the square roots of their relative frequencies."""
    raw = RaggedArray.of_bytes(texts)
    lowercased = raw.translate(_LOWERCASE_TABLE).data
    byte_classes = raw.translate(_BYTE_CLASS_TABLE).data

    def hash_tokens(runs: Runs) -> np.ndarray:
        """Hash each run, packing its row index and feature index into one integer."""
        tokens = hash_runs(lowercased, runs)
        return tokens.owners() << FEATURE_BITS | (
            tokens.data >> (64 - FEATURE_BITS)
        ).view(np.int64)

    runs = raw.runs(byte_classes == _WORD)
    words = hash_tokens(runs)
    sizes = runs.ends - runs.starts
    rows = words >> FEATURE_BITS << FEATURE_BITS
    ends_uppercase = raw.data[runs.ends - 1] != lowercased[runs.ends - 1]
    starts, bounds = RaggedArray(runs.starts, runs.bounds).where(sizes > _STEM_BYTES)
    keys = [
        words,
        hash_tokens(Runs(starts, starts + _STEM_BYTES, bounds)),
        hash_tokens(raw.runs(byte_classes == _MARK)),
    ]
    keys += [
        rows[1:][words[1:] == words[:-1]] | _ECHO,
        rows[ends_uppercase & (sizes > 1)] | _SHOUT,
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = unique_keys >> FEATURE_BITS
    features = RaggedArray(
        unique_keys & ((1 << FEATURE_BITS) - 1),
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )
    return features, np.sqrt(counts / RaggedArray(counts, features.bounds).sums()[rows])


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    features, values = _extract_features(texts)
    return to_struct_array(
        features=to_list_array(*features),
        values=to_list_array(values.astype(np.float32), features.bounds),
    )


def _fit_ordinal_regression(
    features: RaggedArray,
    values: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    relevance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by maximum likelihood, with an L2 penalty that decreases with ``relevance``."""
    rows, n_thresholds = features.owners(), levels.max()
    is_active = relevance[features.data] > 0
    active_features, columns = np.unique(features.data[is_active], return_inverse=True)
    rows, values = (
        rows[is_active],
        values[is_active] * relevance[active_features][columns],
    )

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        """Compute thresholds from the first one and the log gaps, a parameterization that keeps them ordered."""
        return np.cumsum(np.append(params[0], np.exp(params[1:n_thresholds])))

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate(([-np.inf], get_thresholds(params), [np.inf]))
        weights = params[n_thresholds:]
        quality = np.bincount(rows, values * weights[columns], len(levels))
        lower_margin = quality - edges[levels]
        upper_margin = edges[levels + 1] - quality
        gap_factor = -np.expm1(-(lower_margin + upper_margin))
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        prob_below = _sigmoid(-lower_margin)
        prob_above = _sigmoid(-upper_margin)
        gap_term = 1 / gap_factor - 1
        threshold_grad = (
            np.bincount(levels, prob_below + gap_term)[1:]
            - np.bincount(levels, prob_above + gap_term)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:n_thresholds])
        )
        weight_grad = (
            np.bincount(
                columns, values * (prob_above - prob_below)[rows], len(active_features)
            )
            + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            (gap_grad, weight_grad)
        )

    best_params = _minimize_lbfgs(
        loss_and_grad, np.zeros(n_thresholds + len(active_features))
    )
    weights = np.zeros(1 << FEATURE_BITS)
    weights[active_features] = best_params[n_thresholds:] * relevance[active_features]
    return get_thresholds(best_params), weights


def _feature_relevance(features: RaggedArray, levels: np.ndarray) -> np.ndarray:
    """Score each feature by its absolute log-count ratio minus two standard errors, maximized over grade cutoffs.

    Scaling by this score lets a few informative words outweigh the many rare ones that overfit the sample.
    A common feature may be informative through its term frequency, so its relevance is at least 1.
    """
    doc_freqs = np.bincount(features.data, minlength=1 << FEATURE_BITS)
    relevance = doc_freqs >= _COMMON_SHARE * len(levels)
    for cutoff in range(levels.max()):
        is_above = np.repeat(levels > cutoff, features.sizes)
        base_rate = (is_above.sum() + 1) / (len(is_above) + 2)
        counts_above = np.bincount(features.data[is_above], minlength=len(doc_freqs))
        log_ratio = np.log(
            (counts_above / base_rate + 2)
            / ((doc_freqs - counts_above) / (1 - base_rate) + 2)
        )
        std_error = 1 / np.sqrt((doc_freqs + 1e-9) * base_rate * (1 - base_rate))
        relevance = np.maximum(relevance, np.abs(log_ratio) - 2 * std_error)
    return relevance


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Minimize the loss using limited-memory BFGS with a backtracking line search."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(1.0, np.linalg.norm(step))
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        while not (trial := loss_and_grad(params + step))[0] <= loss + 1e-4 * (
            grad @ step
        ):
            step = step / 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
