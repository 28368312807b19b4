"""Unsupervised anomaly scoring for payments.

The model is the empirical distribution of each feature, as in Li et al., "ECOD: Unsupervised
Outlier Detection Using Empirical Cumulative Distribution Functions", 2022. A payment's raw score is
the sum of the negative log tail probabilities of its features. Fitting is a single aggregation into
fixed-size histograms, and scoring is an array lookup.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.functions.values import large_literal
from riskloom.models.features import build_payment_features
from riskloom.operators.skew import look_up
from riskloom.workspace import materialize

# Features for which higher values are more suspicious.
SIGNALS = (
    "size",
    "size_vs_mean",
    "recent_count",
    "micro_count",
    "speed",
    "country_novelty",
    "device_novelty",
)

# Shrink account means towards zero (by half at this many payments) so one attack cannot set the baseline.
_ACCOUNT_BASELINE_PAYMENTS = 500

_NUM_BINS = 512
_BINS_PER_UNIT = 10


def compute_anomaly_scores(
    transactions: DataFrame, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Compute each scorable payment's ``anomaly_score``, from 0 (normal) towards 1 (anomalous)."""
    signals = materialize(
        subtract_account_means(build_payment_features(transactions, config))
    )
    score = anomaly_score(fit_tail_scores(signals))
    return signals.select("seq", "account_id", score.alias("anomaly_score"))


def subtract_account_means(features: DataFrame) -> DataFrame:
    """Subtract the smoothed account mean from each signal, so routinely high activity is not anomalous."""
    means = (
        F.sum(name) / (F.count("*") + _ACCOUNT_BASELINE_PAYMENTS) for name in SIGNALS
    )
    baselines = features.groupBy("account_id").agg(F.array(*means).alias("habit"))
    residuals = (
        (F.col(name) - F.col("habit")[i]).alias(name) for i, name in enumerate(SIGNALS)
    )
    return look_up(features, baselines, "account_id", "inner").select(
        "seq", "account_id", *residuals
    )


def fit_tail_scores(
    features: DataFrame, signals: Sequence[str] = SIGNALS
) -> dict[str, list[float]]:
    """For each signal and bin, compute the negative log of the fraction of payments in or above that bin."""
    binned = features.select(
        F.posexplode(F.array(*map(_bin_index, signals))).alias("signal", "bin")
    )
    histograms = np.zeros((len(signals), _NUM_BINS))
    # The collect is bounded: at most one row per signal and bin.
    for signal_idx, bin_idx, count in binned.groupBy("signal", "bin").count().collect():
        histograms[signal_idx, bin_idx] = count
    tail_counts = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1] + 1
    return dict(zip(signals, np.log(tail_counts[:, :1] / tail_counts).tolist()))


def anomaly_score(tail_scores: Mapping[str, list[float]]) -> Column:
    """Return one minus the geometric mean of a payment's tail probabilities."""
    total = sum(
        large_literal(table, "array<double>")[_bin_index(name)]
        for name, table in tail_scores.items()
    )
    return 1 - F.exp(-total / len(tail_scores))


def _bin_index(name: str) -> Column:
    clamped = F.least(
        F.greatest(F.col(name) * _BINS_PER_UNIT, F.lit(0)), F.lit(_NUM_BINS - 1)
    )
    return clamped.cast("int")
