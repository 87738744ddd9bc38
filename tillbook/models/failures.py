"""Predict payment failure probability so that observed failure rates can be compared with expected rates."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import zero_if_null, z_score
from tillbook.functions.times import local_hour_of_day
from tillbook.operators.keyed import join_salted, all_not_null, with_merchant_names
from tillbook.session import materialise_parquet

_CONTEXT_FEATURES = ["method", "provider", "size_band", "time_band"]
# Smoothing pseudo-count added to the observed and expected failures and successes of every feature value.
_PRIOR_OUTCOMES = 4.0


@dataclass(frozen=True)
class FailureModel:
    """Additive log-odds model of payment failure, with effects for method, provider, size, time of day and merchant.

    Features are fitted sequentially in that order. A value's effect compares its observed failures with those predicted
    by the preceding features, and is shrunk towards 0 when it has few attempts; unseen values have no effect. Effects
    are kept as DataFrames because the number of codes and merchants is unbounded.
    """

    intercept: float
    effects: dict[str, DataFrame]
    zone: str

    @classmethod
    def fit(
        cls, payments: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
    ) -> FailureModel:
        """Fit the model, scanning ``payments`` once to aggregate counts per combination of feature values."""
        grouped_attempts = _with_context_features(
            _get_labelled_attempts(payments, codes), zone
        ).groupBy(*_CONTEXT_FEATURES, "merchant_id")
        counts = materialise_parquet(
            grouped_attempts.agg(
                F.count("*").alias("attempt_count"),
                F.count_if("is_failed").alias("fail_count"),
            )
        )
        attempts = zero_if_null(F.sum("attempt_count"))
        failures = zero_if_null(F.sum("fail_count"))
        attempt_count, fail_count = counts.agg(attempts, failures).first()

        model = cls(
            math.log((fail_count + 1) / (attempt_count - fail_count + 1)), {}, zone
        )
        expected = F.sum(F.col("attempt_count") * F.col("failure_probability"))
        effect = _smoothed_log_ratio(failures, expected) - _smoothed_log_ratio(
            attempts - failures, attempts - expected
        )
        for feature in [*_CONTEXT_FEATURES, "merchant_id"]:
            feature_effects = materialise_parquet(
                model._predict(counts)
                .groupBy(feature)
                .agg(effect.alias(f"{feature}_effect"))
            )
            model = replace(model, effects=model.effects | {feature: feature_effects})
        return model

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``failure_probability`` without using the payment status or settlement time."""
        return self._predict(_with_context_features(payments, self.zone)).select(
            *payments.columns, "failure_probability"
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        # Spark broadcasts the small effect tables. The merchant join is salted: its key is high-cardinality and skewed.
        joined = df
        for feature, effects in self.effects.items():
            if feature in _CONTEXT_FEATURES:
                joined = joined.join(effects, feature, "left")
            else:
                joined = join_salted(joined, effects, [feature], "left", like=df)
        log_odds = sum(
            (zero_if_null(f"{feature}_effect") for feature in self.effects),
            F.lit(self.intercept),
        )
        return joined.withColumn("failure_probability", 1 / (1 + F.exp(-log_odds)))


def backtest_failure_model(
    payments: DataFrame,
    cutoff: datetime,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Train on payments created before ``cutoff`` and return predictions and outcomes for attempts from then on."""
    model = FailureModel.fit(
        payments.filter(F.col("created_at") < cutoff), zone=zone, codes=codes
    )
    test_df = _get_labelled_attempts(payments, codes).filter(
        F.col("created_at") >= cutoff
    )
    return model.score(test_df).select("payment_id", "is_failed", "failure_probability")


def merchant_excess_failures(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Compare each listed merchant's failures today with the number expected by a model trained on all earlier days.

    Some merchants, such as those taking card payments at night, always have a high failure rate. ``z_score`` highlights
    merchants with more failures than their payment mix and history explain.
    """
    model = FailureModel.fit(
        payments.filter(F.col("created_at") < clock.day_start),
        zone=clock.zone,
        codes=codes,
    )
    today_attempts = _get_labelled_attempts(payments, codes).filter(
        F.col("created_at").between(clock.day_start, clock.now)
    )
    fail_count = F.count_if("is_failed")
    probability = F.col("failure_probability")
    merchant_stats = (
        model.score(today_attempts)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("attempt_count"),
            fail_count.alias("fail_count"),
            F.sum(probability).alias("expected_failures"),
            z_score(
                fail_count,
                F.sum(probability),
                F.sqrt(F.sum(probability * (1 - probability))),
            ).alias("z_score"),
        )
    )
    return with_merchant_names(merchant_stats, merchants)


def _get_labelled_attempts(payments: DataFrame, codes: Codes) -> DataFrame:
    return payments.filter(codes.is_attempt & all_not_null("created_at")).withColumn(
        "is_failed", codes.is_failed
    )


def _with_context_features(payments: DataFrame, zone: str) -> DataFrame:
    time_band = F.floor(local_hour_of_day("created_at", zone) / 3)
    size_band = F.floor(F.log1p(F.abs("amount")))
    return payments.withColumns({"time_band": time_band, "size_band": size_band})


def _smoothed_log_ratio(observed: Column, expected: Column) -> Column:
    return F.log((observed + _PRIOR_OUTCOMES) / (expected + _PRIOR_OUTCOMES))
