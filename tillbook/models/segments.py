"""Merchant segmentation for comparing a merchant's metrics with those of its peers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.times import local_day, local_hour_of_day
from tillbook.operators.keyed import all_not_null
from tillbook.session import checkpoint_dataframe, run_concurrently

FEATURES = [
    "log_count",
    "log_amount",
    "withdrawal_share",
    "night_share",
    "weekend_share",
]

# A standard deviation below this is only rounding error, which standardisation would amplify.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def merchant_features(
    payments: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
) -> DataFrame:
    """Compute the log count, mean log amount and withdrawal, night and weekend shares of paid payments per merchant."""
    count = F.count("*")
    feature_exprs = [
        F.log(count),
        F.avg(F.log1p(F.abs("amount"))),
        F.count_if(codes.is_withdrawal) / count,
        F.count_if(~local_hour_of_day("created_at", zone).between(6, 17)) / count,
        F.count_if(F.weekday(local_day("created_at", zone)) >= 5) / count,
    ]
    paid = payments.filter(
        codes.is_paid & all_not_null("merchant_id", "amount", "created_at")
    )
    return paid.groupBy("merchant_id").agg(
        *(expr.alias(name) for expr, name in zip(feature_exprs, FEATURES))
    )


def merchant_segments(
    payments: DataFrame,
    *,
    segments: int = 5,
    restarts: int = 3,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Return :func:`merchant_features` with a ``segment`` assigned by k-means on the standardised features.

    A single run can converge to a poor local optimum, so the lowest-cost model from ``restarts`` runs is used.
    """
    merchants = checkpoint_dataframe(
        merchant_features(payments, zone=zone, codes=codes)
    )
    feature_stats = merchants.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev is not None and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return merchants.withColumn("segment", F.lit(0))
    training_df = merchants.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        payments.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_df)
        .drop("features")
    )
