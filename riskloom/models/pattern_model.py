"""Multiclass classification of fraudulent payments by attack pattern."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_RULES, WEEK_MS, RuleConfig
from riskloom.models.features import (
    FEATURES,
    holdout_start,
    repartition_for_training,
    build_payment_features,
)
from riskloom.operators.numbering import numbered
from riskloom.operators.skew import look_up
from riskloom.workspace import materialize, materialize_with_count, scratch_folder


def classify_patterns(
    transactions: DataFrame,
    holdout_ms: int = WEEK_MS,
    config: RuleConfig = DEFAULT_RULES,
    seed: int = 0,
) -> DataFrame:
    """Train on earlier fraudulent payments and predict the pattern of those in the last ``holdout_ms``.

    ``predicted_pattern`` is null if there are no labelled training examples.
    """
    features = build_payment_features(transactions, config)
    is_held_out = F.col("arrival_ms") >= holdout_start(features, holdout_ms)
    labels = transactions.where("is_fraud").select("seq", "fraud_pattern")
    frauds = materialize(features.join(labels, "seq"))
    examples = frauds.where(~is_held_out & F.col("fraud_pattern").isNotNull())
    holdout = frauds.where(is_held_out).drop("fraud_pattern")

    # Patterns are supplied by producers and have unbounded cardinality, so avoid collecting them to the driver.
    with numbered(
        examples.select("fraud_pattern").distinct(), ["fraud_pattern"], label=[]
    ) as ranked:
        label_lookup, num_classes = materialize_with_count(
            ranked.withColumn("label", F.col("label").cast("double"))
        )
    if num_classes < 2:
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        # Without this label metadata, the classifier rejects more than 100 classes.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
        labelled = look_up(examples, label_lookup, "fraud_pattern", "inner")
        training = repartition_for_training(labelled, examples.count()).withMetadata(
            "label", label_metadata
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(
            numTrees=30, maxDepth=8, featureSubsetStrategy="0.5", seed=seed
        )
        model = forest.fit(assembler.transform(training))
        if num_classes == 2:
            model = _drop_training_summary(model, transactions.sparkSession)
        predictions = model.transform(assembler.transform(holdout))
    predicted_labels = materialize(
        predictions.select("seq", "account_id", F.col("prediction").alias("label"))
    )
    pattern = F.col("fraud_pattern").alias("predicted_pattern")
    return look_up(predicted_labels, label_lookup, "label").select(
        "seq", "account_id", pattern
    )


def _drop_training_summary(
    model: RandomForestClassificationModel, spark: SparkSession
) -> RandomForestClassificationModel:
    """Save and reload the model to drop its training summary.

    A binary classifier's summary references the session, which cannot be serialized to tasks once
    it has observations.
    """
    path = f"{scratch_folder(spark, 'pattern-model')}/model"
    model.save(path)
    return RandomForestClassificationModel.load(path)
