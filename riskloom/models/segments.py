"""Account segmentation by activity, spend and number of countries."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.validation import scorable
from riskloom.workspace import run_concurrently, materialize

SEGMENT_FEATURES = ("activity", "spend", "reach")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12


def build_account_features(transactions: DataFrame) -> DataFrame:
    """Compute each account's log payment count, mean log amount and log distinct country count."""
    return (
        scorable(transactions)
        .groupBy("account_id")
        .agg(
            F.log(F.count("*")).alias("activity"),
            F.avg(F.log1p(F.abs("amount"))).alias("spend"),
            F.log(F.count_distinct("country")).alias("reach"),
        )
    )


def segment_accounts(
    transactions: DataFrame, num_segments: int = 4, num_restarts: int = 4, seed: int = 0
) -> DataFrame:
    """Return each account's features and ``segment``, using the lowest-cost k-means fit on z-scores."""
    features = materialize(build_account_features(transactions))
    moments = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, moments)
        if (stddev or 0.0) > _MIN_STDDEV
    ]
    if not standardised:
        return features.withColumn("segment", F.lit(0))
    points = features.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed + restart,
            tol=0.01,
            maxIter=40,
            predictionCol="segment",
        )
        for restart in range(num_restarts)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
