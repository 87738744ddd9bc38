"""Payment reliability metrics: outages, failure rate drift, latency, backlog and peak throughput."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import MONEY, integer_divide, sum_or_zero
from tillbook.functions.times import (
    HOUR,
    SECOND,
    floor_to,
    local_day,
    to_micros,
    micros_between,
    add_micros,
    utc_floor,
)
from tillbook.operators.keyed import join_null_safe, all_not_null
from tillbook.operators.ordered import running_sum, scan
from tillbook.session import materialise_parquet


def provider_outages(
    payments: DataFrame,
    *,
    min_attempts: int = 5,
    min_failure_rate: float = 0.5,
    codes: Codes = CODES,
) -> DataFrame:
    """Find runs of consecutive UTC hours in which a provider reached both ``min_attempts`` and ``min_failure_rate``."""
    hourly_counts = _count_attempts_by_hour(payments, codes)
    attempts = F.col("attempt_count")
    failures = F.col("fail_count")
    row_number = F.row_number().over(
        Window.partitionBy("provider").orderBy("hour_start")
    )
    outage_window = Window.partitionBy("provider", "outage")
    outage_hours = (
        hourly_counts.filter(
            (attempts >= min_attempts) & (failures >= attempts * min_failure_rate)
        )
        .withColumn("outage", F.unix_micros("hour_start") - row_number * HOUR)
        .select(
            "provider",
            "hour_start",
            F.min("hour_start").over(outage_window).alias("started_at"),
            add_micros(F.max("hour_start").over(outage_window), HOUR).alias("ended_at"),
            F.sum(attempts).over(outage_window).alias("attempt_count"),
            F.sum(failures).over(outage_window).alias("fail_count"),
        )
    )
    failed_by_merchant = (
        payments.filter(codes.is_failed)
        .groupBy(
            "provider", utc_floor("created_at", HOUR).alias("hour_start"), "merchant_id"
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        failed_by_merchant.join(outage_hours, ["provider", "hour_start"])
        .groupBy("provider", "started_at", "ended_at", "attempt_count", "fail_count")
        .agg(
            sum_or_zero("amount").alias("failed_volume"),
            F.count_distinct("merchant_id").alias("merchants_hit"),
        )
    )


def failure_drift(
    payments: DataFrame,
    *,
    tolerated_percent: int = 15,
    alert_at: int = 10,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute a CUSUM chart of each provider's failures above the tolerated rate, by UTC hour.

    The statistic resets whenever it would fall below 0. This is equivalent to the running sum minus its running
    minimum, so no recursion is needed.
    """
    running_window = Window.partitionBy("provider").orderBy("hour_start")
    hourly_excess = (
        F.col("fail_count") * 100 - F.col("attempt_count") * tolerated_percent
    )
    cusum = (
        F.col("hundredths")
        - F.least(F.min("hundredths").over(running_window), F.lit(0))
    ) * Decimal("0.01")
    return (
        _count_attempts_by_hour(payments, codes)
        .withColumn("hundredths", F.sum(hourly_excess).over(running_window))
        .withColumn("excess_failures", cusum.cast(MONEY))
        .withColumn("is_alert", F.col("excess_failures") >= alert_at)
        .drop("hundredths")
    )


def settlement_latency(
    payments: DataFrame,
    *,
    percentiles: Sequence[int] = (50, 95, 99),
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of settlement latency per local settlement day, provider and method.

    Two passes avoid sorting each group in full. The first builds a histogram of one-second buckets to locate each
    percentile, and the second counts latencies at microsecond precision within those buckets only.
    """
    group_keys = ["day", "provider", "method"]
    latency = micros_between("created_at", "finalized_at")
    settled = payments.filter(
        codes.is_paid & (F.col("finalized_at") >= F.col("created_at"))
    ).select(
        local_day("finalized_at", zone).alias("day"),
        "provider",
        "method",
        latency.alias("latency"),
        integer_divide(latency, SECOND).alias("second"),
    )
    buckets = materialise_parquet(
        _find_percentile_buckets(settled, group_keys, percentiles)
    )
    latency_counts = (
        join_null_safe(settled, buckets, [*group_keys, "second"])
        .groupBy(*buckets.columns, "latency")
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(*group_keys, "second").orderBy("latency")
            ),
        )
    )
    cumulative_count = F.col("before") + F.col("reached")
    return latency_counts.groupBy(*group_keys, "txn_count").agg(
        F.max("mean_seconds").alias("mean_seconds"),
        *(
            (
                F.min(
                    F.when(cumulative_count >= _nearest_rank(percent), F.col("latency"))
                )
                / SECOND
            ).alias(f"p{percent}_seconds")
            for percent in percentiles
        ),
        F.max("max_seconds").alias("max_seconds"),
    )


def open_payment_backlog(
    payments: DataFrame, clock: Clock, *, hours: int = 720, codes: Codes = CODES
) -> DataFrame:
    """Compute each provider's open payment count and amount at each of the last ``hours`` UTC hour boundaries.

    A payment emits a positive delta at its first boundary and a negative delta at the first boundary after it closes,
    so it produces two rows regardless of how long it stays open.
    """
    end_micros = to_micros(clock.now) // HOUR * HOUR + HOUR

    def ceil_to_hour(timestamp_col: str) -> Column:
        return floor_to(F.unix_micros(timestamp_col) + (HOUR - 1), HOUR)

    open_hour = F.greatest(ceil_to_hour("created_at"), F.lit(end_micros - hours * HOUR))
    close_hour = F.least(ceil_to_hour("finalized_at"), F.lit(end_micros))
    deltas = [
        F.struct(hour.alias("hour"), F.lit(sign).alias("sign"))
        for hour, sign in ((open_hour, 1), (close_hour, -1))
    ]
    may_be_open = (F.col("finalized_at") > clock.hours_ago(hours)) | (
        F.col("finalized_at").isNull() & codes.is_open
    )
    provider_window = Window.partitionBy("provider").orderBy("hour")
    backlog = (
        payments.filter(
            may_be_open & (F.col("created_at") <= clock.now) & (open_hour < close_hour)
        )
        .select("provider", "amount", F.inline(F.array(*deltas)))
        .groupBy("provider", "hour")
        .agg(
            F.sum("sign").alias("count_move"),
            sum_or_zero(F.col("sign") * F.col("amount")).alias("amount_move"),
        )
        .withColumns(
            {
                "open_count": F.sum("count_move").over(provider_window),
                "open_amount": F.sum("amount_move").over(provider_window).cast(MONEY),
                "next_move": F.lead("hour").over(provider_window),
            }
        )
    )
    return (
        backlog.filter(F.col("open_count") > 0)
        .withColumn(
            "checked",
            F.explode(F.sequence("hour", F.col("next_move") - HOUR, F.lit(HOUR))),
        )
        .select(
            "provider",
            F.timestamp_micros("checked").alias("checked_at"),
            "open_count",
            "open_amount",
        )
    )


def peak_throughput(
    payments: DataFrame,
    *,
    span: timedelta = timedelta(seconds=60),
    codes: Codes = CODES,
) -> DataFrame:
    """Find each merchant's peak count of paid deposits and withdrawals within ``span``, and when it first occurred.

    The sliding-window count is a running sum that increments when a payment is created and decrements ``span`` later.
    Decrements are applied first when timestamps tie.
    """
    created_micros = F.unix_micros("created_at")
    deltas = [
        F.struct(at.alias("at"), F.lit(sign).alias("sign"))
        for at, sign in ((created_micros, 1), (created_micros + to_micros(span), -1))
    ]
    events = payments.filter(
        codes.is_transfer & all_not_null("merchant_id", "created_at")
    ).select("merchant_id", "payment_id", F.inline(F.array(*deltas)))
    peak_sort_key = F.struct(-F.col("load"), "at")
    return (
        scan(
            events,
            ["merchant_id"],
            ["at", "sign", "payment_id"],
            load=running_sum(F.col("sign")),
        )
        .filter(F.col("sign") > 0)
        .groupBy("merchant_id")
        .agg(
            F.max("load").alias("peak_count"),
            F.timestamp_micros(F.min_by("at", peak_sort_key)).alias("peak_at"),
            F.count("*").alias("txn_count"),
        )
    )


def _count_attempts_by_hour(payments: DataFrame, codes: Codes) -> DataFrame:
    return (
        payments.filter(codes.is_attempt & all_not_null("provider", "created_at"))
        .groupBy("provider", utc_floor("created_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(codes.is_failed).alias("fail_count"),
        )
    )


def _nearest_rank(percent: int) -> Column:
    return integer_divide(F.col("txn_count") * percent + 99, 100)


def _find_percentile_buckets(
    settled: DataFrame, group_keys: list[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the one-second buckets containing a percentile, with group totals and the row count ``before`` each."""
    group_window = Window.partitionBy(*group_keys)
    txn_count = F.sum("count").over(group_window)
    histogram = (
        settled.groupBy(*group_keys, "second")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("latency").cast("double")).alias("waited"),
            F.max("latency").alias("longest"),
        )
        .withColumns(
            {
                "txn_count": txn_count,
                "mean_seconds": F.sum("waited").over(group_window) / txn_count / SECOND,
                "max_seconds": F.max("longest").over(group_window) / SECOND,
                "before": F.sum("count").over(group_window.orderBy("second"))
                - F.col("count"),
            }
        )
    )
    ranks = F.array(*(_nearest_rank(percent) for percent in percentiles))
    contains_rank = F.exists(
        ranks, lambda rank: (rank - F.col("before")).between(1, F.col("count"))
    )
    return histogram.filter(contains_rank).drop("count", "waited", "longest")
