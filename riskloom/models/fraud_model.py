"""A fraud classifier trained on labels from reviews and chargebacks."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, WEEK_MS, RuleConfig
from riskloom.models.features import (
    FEATURES,
    holdout_start,
    repartition_for_training,
    build_payment_features,
)
from riskloom.operators.feedback import with_verdict
from riskloom.operators.timeline import Timeline, running_count
from riskloom.sources.files import SharedPath
from riskloom.workspace import materialize

log = logging.getLogger(__name__)


class RetrainingResult(NamedTuple):
    """The saved model's version, its scores on the holdout set, and an evaluation report."""

    version: int
    scores: DataFrame
    report: dict


def retrain(
    transactions: DataFrame,
    feedback: DataFrame,
    model_dir: str,
    holdout_ms: int = WEEK_MS,
    config: RuleConfig = DEFAULT_RULES,
    seed: int = 0,
) -> RetrainingResult:
    """Train on the data available ``holdout_ms`` before the latest arrival, and score the holdout set.

    The model is saved with its report as the next version under ``model_dir``, then reloaded for
    scoring. The report compares the ROC AUC of the model with that of the rules; ``is_fraud`` is
    used only for this evaluation.
    """
    spark = transactions.sparkSession
    features = build_payment_features(transactions, config)
    cutoff = holdout_start(features, holdout_ms)
    is_held_out = F.col("arrival_ms") >= cutoff
    training_feedback = feedback.where(F.unix_millis("reported_at") < cutoff)
    examples = with_verdict(features.where(~is_held_out), training_feedback, "inner")
    examples = materialize(
        examples.select(
            "seq", *FEATURES, F.col("verdict").cast("double").alias("label")
        )
    )
    num_rows, num_frauds = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    model_root = SharedPath(spark, model_dir)
    version = max((int(name[1:]) for name in model_root.names()), default=0) + 1
    version_dir = model_root / f"v{version}"
    _fit(examples, num_rows, num_frauds, seed).save(f"{version_dir}/model")

    scores = apply_model(
        PipelineModel.load(f"{version_dir}/model"), features.where(is_held_out)
    )
    scores = materialize(
        scores.select("seq", "account_id", "fraud_probability", "risk_score")
    )
    labelled = scores.join(
        transactions.where(is_held_out).select("seq", "is_fraud"), "seq"
    )
    auc_by_score = compute_roc_auc(labelled, ["fraud_probability", "risk_score"])
    report = {
        "version": version,
        "cutoff_ms": cutoff,
        "training_rows": num_rows,
        "training_frauds": num_frauds,
        "model_auc": auc_by_score.get("fraud_probability"),
        "rules_auc": auc_by_score.get("risk_score"),
    }
    (version_dir / "report.json").write_text(json.dumps(report, indent=2))
    log.info("retrained the fraud model: %s", report)
    return RetrainingResult(version, scores.drop("risk_score"), report)


def apply_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to the output of :func:`build_payment_features`."""
    scored = model.transform(features)
    if "fraud_probability" in scored.columns:
        return scored
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def compute_roc_auc(
    df: DataFrame, score_cols: list[str], label_col: str = "is_fraud"
) -> dict[str, float]:
    """Compute the ROC AUC of each score column, counting tied positive-negative pairs as 0.5.

    The result is empty unless both classes are present.
    """
    score_counts = materialize(
        df.unpivot(label_col, score_cols, "score", "level")
        .groupBy("score", "level")
        .agg(
            F.count_if(label_col).cast("double").alias("frauds"),
            F.count_if(~F.col(label_col)).alias("others"),
        )
    )
    timeline = Timeline(score_counts, "score", ["level"])
    auc_by_score = (
        timeline.with_earlier(
            timeline.sliced(score_counts), below=running_count(F.col("others"))
        )
        .withColumn("wins", F.col("frauds") * (F.col("below") + F.col("others") / 2))
        .groupBy("score")
        .agg(
            F.try_divide(F.sum("wins"), F.sum("frauds") * F.sum("others")).alias("area")
        )
    )
    return dict(auc_by_score.dropna().collect())


def _fit(
    examples: DataFrame, num_rows: int, num_frauds: int, seed: int
) -> PipelineModel:
    if num_frauds in (0, num_rows):
        # With fewer than two classes, predict the smoothed base rate for every payment.
        base_rate = (num_frauds + 1) / (num_rows + 2)
        statement = f"SELECT *, {base_rate}D AS fraud_probability FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=seed
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(
        repartition_for_training(examples, num_rows)
    )
