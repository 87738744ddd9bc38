"""Predict merchant churn so that at-risk merchants can be contacted while they are still paying fees.

A merchant has churned at a cutoff if it had a paid payment in the preceding 30 days and none in the following week. A
logistic regression is trained on earlier weekly cutoffs, whose outcomes are already known.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import zero_if_null, integer_divide
from tillbook.functions.times import DAY, HOUR, to_micros
from tillbook.operators.keyed import all_not_null
from tillbook.session import materialise_parquet

_HISTORY_DAYS, _WEEK = 30, 7
_RECENT_DAYS = (1, 3, 7, 14)
_REG_PARAM = 0.001


def merchant_churn(
    payments: DataFrame, cutoff: datetime, *, codes: Codes = CODES
) -> DataFrame:
    """Predict next-week churn probability for each merchant id active in the 30 days before ``cutoff``.

    ``churn_probability`` depends only on payments created before the cutoff. ``is_churned`` is the observed outcome,
    so a past cutoff can be used for backtesting. Unless the training data contains both classes, the prediction falls
    back to the probability of an inactive week, assuming active days occur independently at random.
    """
    snapshots = materialise_parquet(
        _build_weekly_snapshots(
            payments.filter(codes.is_paid & all_not_null("merchant_id")), cutoff
        )
    )
    train_df, scoring_df = (
        _with_features(snapshots.filter(condition))
        for condition in ("weeks_back > 0", "weeks_back = 0")
    )
    probability = (1 - F.col("active_days") / (_HISTORY_DAYS + 1)) ** _WEEK
    if train_df.select("is_churned").distinct().count() == 2:
        model = LogisticRegression(regParam=_REG_PARAM).fit(
            train_df.withColumn("label", F.col("is_churned").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(F.col("probability"))[1]
    output_columns = ["merchant_id", "paid_count", "last_paid_at", "is_churned"]
    return scoring_df.select(*output_columns, probability.alias("churn_probability"))


def _build_weekly_snapshots(paid_payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each active merchant's 30-day aggregates and churn label at ``cutoff`` and every earlier weekly cutoff."""
    end_micros = to_micros(cutoff) + to_micros(timedelta(days=_WEEK))
    days_back = integer_divide(end_micros - 1 - F.unix_micros("created_at"), DAY).alias(
        "days_back"
    )
    daily = paid_payments.filter(
        F.col("created_at") < F.timestamp_micros(F.lit(end_micros))
    ).groupBy("merchant_id", days_back)
    daily = daily.agg(F.count("*").alias("count"), F.max("created_at").alias("last_at"))

    # Each day falls in one cutoff's label window, where its age is negative, and in the next few lookback windows.
    max_weeks_back = integer_divide(F.col("days_back"), _WEEK)
    min_weeks_back = F.greatest(
        integer_divide(F.col("days_back") - _HISTORY_DAYS, _WEEK), F.lit(0)
    )
    daily_by_cutoff = daily.withColumn(
        "weeks_back", F.explode(F.sequence(min_weeks_back, max_weeks_back))
    )
    age_days = F.col("days_back") - _WEEK * (F.col("weeks_back") + 1)

    def count_within(days: int) -> Column:
        return zero_if_null(
            F.sum(F.when(age_days.between(0, days - 1), F.col("count")))
        )

    snapshots = daily_by_cutoff.groupBy("merchant_id", "weeks_back").agg(
        count_within(_HISTORY_DAYS).alias("paid_count"),
        F.max(F.when(age_days >= 0, F.col("last_at"))).alias("last_paid_at"),
        F.bool_and(age_days >= 0).alias("is_churned"),
        F.count_if(age_days >= 0).alias("active_days"),
        (F.max(age_days) + 1).alias("days_known"),
        *(count_within(days).alias(f"count_{days}d") for days in _RECENT_DAYS),
    )
    return snapshots.filter("paid_count > 0").withColumn(
        "silent_hours",
        (
            to_micros(cutoff)
            - F.col("weeks_back") * _WEEK * DAY
            - F.unix_micros("last_paid_at")
        )
        / HOUR,
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    """Add ``features``: frequency, recency, and the payments expected since the last one at the historical rate."""
    inactive_days = F.col("silent_hours") / 24
    daily_rate = F.col("paid_count") / (F.col("days_known") - inactive_days + _WEEK)
    feature_columns = [
        "paid_count",
        "active_days",
        "days_known",
        "silent_hours",
        *(f"count_{n}d" for n in _RECENT_DAYS),
    ]
    features = [
        *map(F.log1p, feature_columns),
        F.log1p(daily_rate * inactive_days),
        F.least(daily_rate * inactive_days, F.lit(10.0)),
    ]
    return snapshots.withColumn("features", array_to_vector(F.array(features)))
