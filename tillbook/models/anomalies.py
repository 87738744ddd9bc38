"""Multivariate anomaly detection on each merchant's hourly withdrawals.

A volume threshold misses an account that is drained in ordinary amounts but at night, in quick succession and without
matching sales. This model scores those signals jointly.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import MONEY, zero_if_null, safe_divide, sum_or_zero
from tillbook.functions.times import DAY, HOUR, local_hour_of_day, utc_floor
from tillbook.operators.keyed import all_not_null
from tillbook.operators.ordered import running_sum, scan
from tillbook.session import checkpoint_dataframe

SIGNALS = ["size", "pace", "timing", "drain"]

# Weight, in hours, of the population prior in each merchant's baseline. New merchants rely on the prior alone.
_PRIOR_HOURS = 5
# Signals are log-scaled, so this floor on the standard deviation stops changes of a few percent from looking anomalous.
_MIN_STDDEV = 0.25
# Added to the covariance matrix diagonal to keep it invertible even when signals are perfectly correlated.
_RIDGE = 0.1
_HOURS_PER_BAND = 4


def withdrawal_anomalies(
    payments: DataFrame, *, zone: str = LOCAL_ZONE, codes: Codes = CODES
) -> DataFrame:
    """Score and rank every merchant-hour with a withdrawal; ``review_rank`` 1 is the most anomalous.

    The four signals are hourly volume (``size``), withdrawal count (``pace``), how rarely the merchant withdraws at
    that time of day (``timing``), and withdrawals relative to deposits over the trailing 24 hours (``drain``). Each is
    converted to a z-score against the merchant's other hours. ``anomaly_score`` is the Mahalanobis norm of the z-scores
    with negative (low-risk) values clipped to zero, so correlated signals are not double-counted.
    """
    hourly_signals = checkpoint_dataframe(_compute_signals(payments, zone, codes))
    population_stats = hourly_signals.agg(
        *(
            F.struct(zero_if_null(F.avg(name)), zero_if_null(F.var_pop(name)))
            for name in SIGNALS
        )
    ).first()
    z_scores = {
        f"{name}_z": _leave_one_out_z_score(F.col(name), *moments)
        for name, moments in zip(SIGNALS, population_stats)
    }
    standardised = checkpoint_dataframe(
        hourly_signals.withColumns(z_scores).drop(*SIGNALS)
    )

    clipped_scores = [F.greatest(name, F.lit(0.0)) for name in z_scores]
    whitening_matrix = _compute_whitening_matrix(standardised, list(z_scores)).tolist()
    whitened = [
        sum(score * weight for score, weight in zip(clipped_scores, weights))
        for weights in whitening_matrix
    ]
    top_signal = F.greatest(
        *(
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for z, name in zip(clipped_scores, SIGNALS)
        )
    )
    scored = standardised.withColumns(
        {
            "anomaly_score": F.sqrt(
                sum(component * component for component in whitened)
            ),
            "main_signal": F.when(top_signal["z"] > 0, top_signal["name"]),
        }
    )
    with_sort_key = scored.withColumn("calmness", -F.col("anomaly_score"))
    ranked = scan(
        with_sort_key,
        [],
        ["calmness", "merchant_id", "hour_start"],
        review_rank=running_sum(F.lit(1)),
    )
    return ranked.select(*scored.columns, "review_rank")


def _compute_signals(payments: DataFrame, zone: str, codes: Codes) -> DataFrame:
    merchant_window = Window.partitionBy("merchant_id")
    trailing_24h_window = merchant_window.orderBy(
        F.unix_micros("hour_start")
    ).rangeBetween(HOUR - DAY, 0)
    time_band_window = Window.partitionBy(
        "merchant_id", F.floor(local_hour_of_day("hour_start", zone) / _HOURS_PER_BAND)
    )

    def log_scale(amount: Column | str) -> Column:
        return F.log1p(F.greatest(amount, F.lit(0)))

    return (
        payments.filter(codes.is_transfer & all_not_null("merchant_id", "finalized_at"))
        .groupBy("merchant_id", utc_floor("finalized_at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(codes.is_withdrawal).alias("txn_count"),
            sum_or_zero(F.when(codes.is_withdrawal, F.col("amount"))).alias("volume"),
            sum_or_zero(F.when(codes.is_deposit, F.col("amount"))).alias("inflow"),
        )
        .withColumn("inflow_24h", F.sum("inflow").over(trailing_24h_window).cast(MONEY))
        .withColumn(
            "drain",
            log_scale(F.sum("volume").over(trailing_24h_window))
            - log_scale("inflow_24h"),
        )
        .filter(F.col("txn_count") > 0)
        .withColumns(
            {
                "size": log_scale("volume"),
                "pace": F.log("txn_count"),
                "timing": F.log(
                    (F.count("*").over(merchant_window) + 24 / _HOURS_PER_BAND)
                    / F.count("*").over(time_band_window)
                ),
            }
        )
        .drop("inflow")
    )


def _leave_one_out_z_score(
    signal: Column, population_mean: float, population_variance: float
) -> Column:
    """Return each hour's z-score against the merchant's other hours, so a spike cannot inflate its own baseline."""
    merchant_window = Window.partitionBy("merchant_id")
    effective_count = F.count("*").over(merchant_window) - 1 + _PRIOR_HOURS
    deviation = signal - population_mean
    mean = (F.sum(deviation).over(merchant_window) - deviation) / effective_count
    sum_squares = (
        F.sum(deviation * deviation).over(merchant_window)
        - deviation * deviation
        + _PRIOR_HOURS * population_variance
    )
    return safe_divide(
        deviation - mean,
        F.sqrt(
            F.greatest(
                sum_squares / effective_count - mean * mean, F.lit(_MIN_STDDEV**2)
            )
        ),
    )


def _compute_whitening_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Return the matrix that decorrelates ``columns`` and scales them to unit variance."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    values = df.agg(
        *(zero_if_null(F.covar_pop(columns[i], columns[j])) for i, j in pairs)
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, values):
        covariance[i, j] = covariance[j, i] = value
    return np.linalg.inv(np.linalg.cholesky(covariance + _RIDGE * np.eye(len(columns))))
