"""Logistic regression on rule indicators, estimating how strongly each rule predicts confirmed fraud.

Seven rules fire in at most 128 combinations, so counts per combination are sufficient statistics.
A single Spark aggregation computes them for any number of payments, and the exact fit needs no
further pass over the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, RuleConfig
from riskloom.operators.feedback import with_verdict
from riskloom.operators.rules import RULE_NAMES, build_rules
from riskloom.schemas import DOUBLE, LONG, TEXT, build_schema
from riskloom.sources.tables import create_empty_df

WEIGHTS_SCHEMA = build_schema(term=TEXT, odds_ratio=DOUBLE, support=LONG)

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200


def learn_rule_weights(
    history: DataFrame,
    feedback: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    l2_penalty: float = 0.0005,
) -> DataFrame:
    """Estimate the odds ratio of each rule and the intercept. Return no rows unless both classes occur.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of the squared rule weights.
    """
    spark = history.sparkSession
    rule_flags = (rule.fires.alias(rule.name) for rule in build_rules(config))
    counts = (
        with_verdict(
            history.select("seq", "transaction_id", *rule_flags), feedback, "inner"
        )
        .groupBy(*RULE_NAMES)
        .agg(F.count("*").alias("payments"), F.count_if("verdict").alias("frauds"))
        .toArrow()
    )
    payment_counts = counts["payments"].to_numpy()
    fraud_counts = counts["frauds"].to_numpy()
    if fraud_counts.sum() in (0, payment_counts.sum()):
        return create_empty_df(spark, WEIGHTS_SCHEMA)
    design = np.column_stack(
        [*(counts[name].to_numpy() for name in RULE_NAMES), np.ones(len(counts))]
    )
    weights = _fit_logistic_regression(
        design,
        payment_counts / payment_counts.sum(),
        fraud_counts / payment_counts,
        l2_penalty,
    )
    result = {
        "term": [*RULE_NAMES, "INTERCEPT"],
        "odds_ratio": np.exp(weights),
        "support": payment_counts @ design.astype(np.int64),
    }
    return spark.createDataFrame(pa.table(result), WEIGHTS_SCHEMA)


def _fit_logistic_regression(
    design: np.ndarray,
    sample_weight: np.ndarray,
    fraud_rate: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit with Newton's method, capping the step size at 1. The last column is the unpenalised intercept."""
    ridge = np.append(np.full(design.shape[1] - 1, 2 * l2_penalty), 0.0)
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_weight * (predicted - fraud_rate)) + ridge * weights
        )
        hessian = (
            design.T * (sample_weight * predicted * (1 - predicted))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(1.0, step_norm)
        if step_norm < _CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError("the logistic fit did not converge")
