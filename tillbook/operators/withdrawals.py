"""Merchant withdrawal aggregations: hourly totals, trailing-window totals and baselines.

Withdrawals are filtered and bucketed by settlement time (``finalized_at``), regardless of when they were requested.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    deviation,
    mean,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
)
from tillbook.functions.times import (
    HOUR,
    floor_to,
    local_day,
    to_local_micros,
    micros_to_timestamp_ntz,
)
from tillbook.operators.keyed import with_merchant_names

BASELINE_DAYS = 30
# Length of each grain in hours, used both as the bucket size within the local day and as the trailing window size.
GRAINS = {"1h": 1, "12h": 12, "1d": 24}

_MEASURES = {"volume": "volume", "count": "txn_count"}
_STATISTICS = {"mean": mean, "std": deviation}

BASELINE_COLUMNS = [
    f"{stat}_{grain}_{measure}"
    for grain in GRAINS
    for measure in _MEASURES
    for stat in _STATISTICS
]
RECENT_COLUMNS = [f"withdrawn_{hours}h" for hours in GRAINS.values()]


def baseline_start(clock: Clock) -> datetime:
    return clock.hours_ago(24 * BASELINE_DAYS)


def hourly_withdrawals(
    payments: DataFrame,
    merchants: DataFrame,
    start: datetime,
    end: datetime,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Aggregate withdrawal count and volume per merchant and non-empty local hour, from ``start`` through ``end``."""
    hourly_totals = (
        _filter_settled_withdrawals(payments, start, end, codes)
        .groupBy("merchant_id", _local_hour(zone))
        .agg(F.count("*").alias("txn_count"), total("amount").alias("volume"))
        .select(
            "merchant_id",
            micros_to_timestamp_ntz(F.col("hour")).alias("hour"),
            F.lit(codes.pay_out).alias("method"),
            "txn_count",
            "volume",
        )
    )
    return with_merchant_names(hourly_totals, merchants).orderBy("merchant_id", "hour")


def withdrawal_buckets(
    payments: DataFrame,
    merchants: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    codes: Codes = CODES,
) -> DataFrame:
    """Aggregate withdrawal count and volume per merchant for each non-empty local hour, half-day and day."""
    buckets = grain_buckets(payments, clock, days=days, codes=codes).select(
        "merchant_id",
        "grain",
        micros_to_timestamp_ntz(F.col("bucket")).alias("bucket_start"),
        "txn_count",
        "volume",
    )
    return with_merchant_names(buckets, merchants)


def withdrawal_baselines(
    payments: DataFrame,
    merchants: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute each merchant's mean and sample standard deviation of volume and count, excluding empty buckets."""
    profiles = withdrawal_profiles(payments, clock, days=days, codes=codes)
    return with_merchant_names(
        profiles.select("merchant_id", *BASELINE_COLUMNS), merchants
    )


def recent_withdrawals(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Sum each merchant's withdrawals over exact trailing windows of 1, 12 and 24 hours. Empty windows are null."""
    settled = _filter_settled_withdrawals(
        payments, clock.hours_ago(max(GRAINS.values())), clock.now, codes
    )
    return with_merchant_names(
        settled.groupBy("merchant_id").agg(*_trailing_totals(clock)), merchants
    )


def withdrawal_profiles(
    payments: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute baselines and trailing totals per merchant id in a single scan."""
    baseline_aggs = [
        F.max(_value_for_grain(grain, f"{stat}_{measure}")).alias(
            f"{stat}_{grain}_{measure}"
        )
        for grain in GRAINS
        for measure in _MEASURES
        for stat in _STATISTICS
    ]
    recent_aggs = [
        F.max(_value_for_grain(grain, "withdrawn")).alias(name)
        for grain, name in zip(GRAINS, RECENT_COLUMNS)
    ]
    grain_stats = grain_statistics(
        grain_buckets(payments, clock, days=days, codes=codes)
    )
    return grain_stats.groupBy("merchant_id").agg(*baseline_aggs, *recent_aggs)


def compute_daily_moments(buckets: DataFrame) -> DataFrame:
    """Compute partial aggregates per merchant and day for :func:`pool_daily_moments`.

    Each row holds the day's totals, plus each grain's bucket count and sums of squared deviations (``scatter_*``).
    """
    aggs = [
        F.max(_value_for_grain("1d", column)).alias(column)
        for column in _MEASURES.values()
    ]
    for grain, recent_column in zip(GRAINS, RECENT_COLUMNS):
        bucket_count = F.count_if(F.col("grain") == grain)
        aggs += [
            bucket_count.alias(f"buckets_{grain}"),
            total(_value_for_grain(grain, "withdrawn")).alias(recent_column),
        ]
        for measure, column in _MEASURES.items():
            squared_deviations = zero_if_null(
                deviation(_value_for_grain(grain, column)) ** 2 * (bucket_count - 1)
            )
            aggs.append(squared_deviations.alias(f"scatter_{grain}_{measure}"))
    return buckets.groupBy(
        "merchant_id", local_day(F.timestamp_micros("bucket"), "UTC").alias("day")
    ).agg(*aggs)


def pool_daily_moments(days: DataFrame) -> DataFrame:
    """Merge the output of :func:`compute_daily_moments` into the same profiles as :func:`withdrawal_profiles`.

    The variance is derived by adding the within-day and between-day sums of squares.
    """
    sum_columns = [*_MEASURES.values(), *(f"buckets_{grain}" for grain in GRAINS)]
    days = days.withColumns(
        {
            f"all_{name}": F.sum(name).over(Window.partitionBy("merchant_id"))
            for name in sum_columns
        }
    )
    baseline_aggs = []
    for grain in GRAINS:
        day_buckets = F.col(f"buckets_{grain}")
        all_buckets = F.col(f"all_buckets_{grain}")
        for measure, column in _MEASURES.items():
            # A common denominator keeps the difference of means exact, so equal buckets have exactly zero variance.
            mean_diff = safe_divide(
                F.col(column) * all_buckets - F.col(f"all_{column}") * day_buckets,
                day_buckets * all_buckets,
            )
            squared_deviations = F.sum(
                F.col(f"scatter_{grain}_{measure}") + day_buckets * mean_diff**2
            )
            baseline_aggs.append(
                safe_divide(F.sum(column), F.sum(day_buckets)).alias(
                    f"mean_{grain}_{measure}"
                )
            )
            baseline_aggs.append(
                F.sqrt(safe_divide(squared_deviations, F.sum(day_buckets) - 1)).alias(
                    f"std_{grain}_{measure}"
                )
            )
    return days.groupBy("merchant_id").agg(
        *baseline_aggs, *(total(name).alias(name) for name in RECENT_COLUMNS)
    )


def grain_statistics(buckets: DataFrame) -> DataFrame:
    """Compute the trailing total and the mean and stddev of bucket volumes and counts per merchant id and grain."""
    stat_aggs = [
        stat_func(F.col(column)).alias(f"{stat}_{measure}")
        for measure, column in _MEASURES.items()
        for stat, stat_func in _STATISTICS.items()
    ]
    return buckets.groupBy("merchant_id", "grain").agg(
        total("withdrawn").alias("withdrawn"), *stat_aggs
    )


def grain_buckets(
    payments: DataFrame,
    clock: Clock,
    *,
    days: int = BASELINE_DAYS,
    weight: Column | int = 1,
    codes: Codes = CODES,
) -> DataFrame:
    """Aggregate ``txn_count`` and ``volume`` per merchant id, ``grain`` and ``bucket`` over the last ``days`` days.

    ``withdrawn`` is the part of the volume that falls within the grain's trailing window. ``weight`` is the number of
    payments that each input row represents.
    """
    hourly_totals = (
        _filter_settled_withdrawals(
            payments, clock.hours_ago(24 * days), clock.now, codes
        )
        .groupBy("merchant_id", _local_hour(clock.zone))
        .agg(
            F.sum(F.lit(weight)).alias("txn_count"),
            sum_or_zero("amount").alias("volume"),
            *_trailing_totals(clock),
        )
    )
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to(F.col("hour"), grain_hours * HOUR).alias("bucket"),
            F.col(recent_column).alias("withdrawn"),
        )
        for (grain, grain_hours), recent_column in zip(GRAINS.items(), RECENT_COLUMNS)
    ]
    # There is now at most one row per merchant and hour, so all downstream steps can reuse one shuffle by merchant.
    return (
        hourly_totals.repartition("merchant_id")
        .select("merchant_id", "txn_count", "volume", F.inline(F.array(*grain_structs)))
        .groupBy("merchant_id", "grain", "bucket")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("volume").alias("volume"),
            total("withdrawn").alias("withdrawn"),
        )
    )


def _value_for_grain(grain: str, column: str) -> Column:
    return F.when(F.col("grain") == grain, F.col(column))


def _filter_settled_withdrawals(
    payments: DataFrame, start: datetime, end: datetime, codes: Codes
) -> DataFrame:
    return payments.filter(
        codes.is_withdrawal & F.col("finalized_at").between(start, end)
    )


def _local_hour(zone: str) -> Column:
    return floor_to(to_local_micros("finalized_at", zone), HOUR).alias("hour")


def _trailing_totals(clock: Clock) -> list[Column]:
    return [
        total(
            F.when(
                F.col("finalized_at") >= clock.hours_ago(hours), zero_if_null("amount")
            )
        ).alias(name)
        for hours, name in zip(GRAINS.values(), RECENT_COLUMNS)
    ]
