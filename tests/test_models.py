"""Test models for holdout accuracy and data leakage."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskloom.config import WEEK_MS
from riskloom.models import (
    anomalies,
    fraud_model,
    pattern_model,
    rule_weights,
    segments,
)
from riskloom.models.features import build_payment_features
from riskloom.operators.history import with_history
from riskloom.plans import all_plans, models
from riskloom.plans.inputs_sql import SCORABLE, VERDICTS, WITH_SCORED
from riskloom.schemas import FEEDBACK
from riskloom.sources.tables import read_table
from tests.compare import assert_same_rows, connect, run_sql
from tests.made_up import (
    delivered,
    make_df,
    payment,
    report,
    make_edge_case_transactions,
)


def labels(data_dir):
    sql = f"""WITH {SCORABLE}
        SELECT seq, is_fraud, fraud_pattern, arrival_ms >= max(arrival_ms) OVER () - {WEEK_MS} AS held_out
        FROM scorable"""
    return connect(data_dir).execute(sql).df()


def auc(df: pd.DataFrame, score_col: str) -> float:
    positives, negatives = (
        df.loc[df.is_fraud.isin([x]), score_col].to_numpy() for x in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_features_do_not_leak_future_data(spark, small_slices):
    rows = make_edge_case_transactions(300, seed=4)
    prefix_features = build_payment_features(make_df(spark, rows[:150])).collect()
    full_run_features = build_payment_features(make_df(spark, rows)).where(
        F.col("seq") < rows[150]["seq"]
    )
    assert_same_rows(full_run_features.collect(), prefix_features)
    assert np.isfinite([row[4:] for row in prefix_features]).all()


def test_rule_weights_match_fit_on_unaggregated_rows(spark, sample_dir):
    sql = f"{WITH_SCORED}, {VERDICTS} SELECT fires, verdict FROM scored JOIN verdicts USING (transaction_id)"
    examples = run_sql(sample_dir, sql)
    training_rows = [
        (Vectors.dense(rule_flags), float(label)) for rule_flags, label in examples
    ]
    regression = LogisticRegression(regParam=0.001, standardization=False, tol=1e-10)
    reference_model = regression.fit(
        spark.createDataFrame(training_rows, ["features", "label"]).coalesce(1)
    )

    weights = models.learn_rule_weights(spark, sample_dir).collect()

    expected = np.exp([*reference_model.coefficients, reference_model.intercept])
    assert [row.odds_ratio for row in weights] == pytest.approx(expected, rel=1e-3)
    trigger_counts = np.sum([rule_flags for rule_flags, _ in examples], axis=0)
    assert [row.support for row in weights] == [*trigger_counts, len(examples)]


def test_rule_weights_require_both_classes_and_default_to_one_for_untriggered_rules(
    spark,
):
    rows = [payment(0, 9000.0, transaction_id="x"), payment(9000, transaction_id="y")]
    history = with_history(make_df(spark, delivered(rows)))
    reports = [report(1, "x", True, 0), report(2, "y", False, 0)]
    assert rule_weights.learn_rule_weights(
        history, make_df(spark, reports[:1], FEEDBACK)
    ).isEmpty()
    weights = rule_weights.learn_rule_weights(
        history, make_df(spark, reports, FEEDBACK)
    ).collect()
    assert weights[0].odds_ratio > 100
    assert [row[1:] for row in weights[1:7]] == [(1.0, 0)] * 6


def test_fraud_model_outperforms_rules_without_label_or_feedback_leakage(
    spark, sample_dir, tmp_path
):
    transactions = read_table(spark, sample_dir, "transactions")
    feedback = read_table(spark, sample_dir, "model_feedback")
    first_run = fraud_model.retrain(transactions, feedback, str(tmp_path))

    scores = first_run.scores.toPandas().merge(
        labels(sample_dir).query("held_out"), how="outer"
    )
    assert (
        scores.fraud_probability.between(0, 1).all() and scores.held_out.notna().all()
    )
    assert auc(scores, "fraud_probability") >= 0.85
    saved_report = json.loads((tmp_path / "v1" / "report.json").read_text())
    assert saved_report["model_auc"] == pytest.approx(
        auc(scores, "fraud_probability"), abs=1e-3
    )
    assert saved_report["model_auc"] > saved_report["rules_auc"]

    is_after_cutoff = F.unix_millis("reported_at") >= saved_report["cutoff_ms"]
    second_run = fraud_model.retrain(
        transactions.withColumns(
            {"is_fraud": F.lit(True), "fraud_pattern": F.lit("")}
        ).repartition(3),
        feedback.withColumn(
            "confirmed_fraud", F.col("confirmed_fraud") != is_after_cutoff
        ),
        str(tmp_path),
    )
    assert (first_run.version, second_run.version) == (1, 2)
    assert_same_rows(second_run.scores.collect(), first_run.scores.collect())


def test_fraud_model_scores_with_empty_training_set(spark, tmp_path):
    transactions = make_df(spark, delivered([payment(device_id=None)]))
    result = fraud_model.retrain(
        transactions, make_df(spark, [], FEEDBACK), str(tmp_path)
    )
    assert result.scores.collect() == [(1, "a", 0.5)]


def test_classifies_patterns_without_holdout_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    holdout_frauds = labels(data_dir).query("held_out and is_fraud == True")
    keep_label = ~F.col("seq").isin(holdout_frauds.seq.tolist())
    masked = read_table(spark, data_dir, "transactions").withColumn(
        "fraud_pattern", F.when(keep_label, F.col("fraud_pattern")).otherwise("hidden")
    )
    predictions = pattern_model.classify_patterns(masked).toPandas()
    assert sorted(predictions.seq) == sorted(holdout_frauds.seq)
    assert "hidden" not in set(predictions.predicted_pattern)
    labelled_predictions = predictions.merge(holdout_frauds).dropna(
        subset="fraud_pattern"
    )
    assert (
        labelled_predictions.predicted_pattern == labelled_predictions.fraud_pattern
    ).mean() >= 0.8


@pytest.mark.parametrize("earlier_pattern", [None, "drill"])
def test_classifies_patterns_with_zero_or_one_training_class(spark, earlier_pattern):
    rows = [
        payment(is_fraud=True, fraud_pattern=earlier_pattern, arrival_ms=0),
        payment(is_fraud=True),
    ]
    predictions = pattern_model.classify_patterns(make_df(spark, delivered(rows)))
    assert predictions.collect() == [(2, "a", earlier_pattern)]


def test_classifies_two_patterns_in_session_with_observations(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    amount_by_pattern = {"card_testing": 1.0, "high_amount": 9000.0}
    rows = [
        payment(
            0,
            amount,
            account_id=f"{pattern}{n}",
            is_fraud=True,
            fraud_pattern=pattern,
            arrival_ms=ms,
        )
        for n, ms in enumerate([0] * 20 + [2 * WEEK_MS])
        for pattern, amount in amount_by_pattern.items()
    ]
    predictions = pattern_model.classify_patterns(
        make_df(session, delivered(rows))
    ).orderBy("seq")
    assert [row.predicted_pattern for row in predictions.collect()] == list(
        amount_by_pattern
    )


def test_classifies_patterns_with_more_than_100_classes(spark):
    def make_fraud(pattern, amount, index, arrival_ms=0):
        fields = {"is_fraud": True, "fraud_pattern": pattern, "arrival_ms": arrival_ms}
        return payment(0, amount, account_id=f"{pattern}-{index}", **fields)

    rows = [
        make_fraud(f"common {class_id}", 1.0, i)
        for class_id in range(100)
        for i in range(7)
    ]
    rows += [
        *(make_fraud("rarest", 9000.0, i) for i in range(6)),
        make_fraud(None, 9000.0, 0, 2 * WEEK_MS),
    ]
    predictions = pattern_model.classify_patterns(make_df(spark, delivered(rows)))
    assert predictions.first().predicted_pattern == "rarest"


def test_roc_auc_distinguishes_nearly_equal_scores(spark, either_slicing):
    df = spark.range(300).select(
        (F.col("id") % 2 == 1).alias("is_fraud"), (F.col("id") * 1e-12).alias("s")
    )
    assert fraud_model.compute_roc_auc(df, ["s"]) == {"s": 151 / 300}


def test_segment_clusters_are_compact_and_converged(spark, sample_dir):
    rows = models.account_segments(spark, sample_dir).collect()
    features_sql = f"""WITH {SCORABLE}
        SELECT account_id, ln(count(*)), avg(ln(1 + abs(amount))), ln(count(DISTINCT country))
        FROM scorable GROUP BY 1"""
    assert_same_rows([row[:4] for row in rows], run_sql(sample_dir, features_sql))

    points, segment_ids = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segment_ids].sum()
        <= 0.55 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "amounts, groups", [((0.1, 0.1, 0.1), 1), ((5.0, 5.0, 900.0), 2)]
)
def test_segmentation_with_fewer_distinct_points_than_clusters(spark, amounts, groups):
    rows = delivered(
        payment(0, amount, account_id=f"a{n}") for n, amount in enumerate(amounts)
    )
    assert (
        segments.segment_accounts(make_df(spark, rows))
        .select("segment")
        .distinct()
        .count()
        == groups
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    unlabelled = read_table(spark, sample_dir, "transactions").drop(
        "is_fraud", "fraud_pattern"
    )
    scores = (
        anomalies.compute_anomaly_scores(unlabelled)
        .toPandas()
        .merge(labels(sample_dir), how="outer")
    )
    assert scores.anomaly_score.between(0, 1).all()
    assert auc(scores, "anomaly_score") >= 0.75


@pytest.mark.parametrize(
    "name", [n for n, p in all_plans().items() if p.__module__ == models.__name__]
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert all_plans()[name](spark, empty_dir).collect() == []


def test_models_return_valid_values_for_edge_case_data(spark, unruly_dir, small_slices):
    ground_truth = labels(unruly_dir)
    holdout = ground_truth.query("held_out")

    anomaly_scores = models.unsupervised_anomaly_scores(spark, unruly_dir).toPandas()
    assert (
        sorted(anomaly_scores.seq) == sorted(ground_truth.seq)
        and anomaly_scores.anomaly_score.between(0, 1).all()
    )
    fraud_scores = models.retrain_fraud_model(spark, unruly_dir).toPandas()
    assert (
        sorted(fraud_scores.seq) == sorted(holdout.seq)
        and fraud_scores.fraud_probability.between(0, 1).all()
    )
    predictions = models.classify_fraud_pattern(spark, unruly_dir).toPandas()
    assert sorted(predictions.seq) == sorted(holdout.query("is_fraud == True").seq)
    assert set(predictions.predicted_pattern) <= set(
        ground_truth.fraud_pattern.dropna()
    )
    assert set(models.account_segments(spark, unruly_dir).toPandas().segment) == {
        0,
        1,
        2,
        3,
    }
