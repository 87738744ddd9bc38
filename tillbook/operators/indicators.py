"""Revenue, throughput and success rates per merchant, as individual metrics, a combined table and a daily history.

Periods are based on ``created_at``. Only merchants present in the merchants table are reported.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    MONEY,
    zero_if_null,
    integer_divide,
    safe_divide,
    total,
    sum_or_zero,
)
from tillbook.functions.times import MINUTE, local_day, to_micros
from tillbook.operators.keyed import all_not_null, with_merchant_names
from tillbook.operators.withdrawals import baseline_start, withdrawal_profiles


def horizon(clock: Clock) -> datetime:
    """Return the start of the lookback window. Earlier payment events do not affect any indicator."""
    return min(clock.day_start, clock.month_start, baseline_start(clock))


def pix_per_minute(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Return the last hour's average number of paid deposits and withdrawals per clock minute, ignoring empty minutes."""
    is_recent_transfer = codes.is_transfer & _created_since(clock.hours_ago(1), clock)
    rate = F.count("*") / _count_active_minutes(F.lit(True), clock)
    return _rank_merchants(
        payments.filter(is_recent_transfer), merchants, "avg_pix_per_minute", rate
    )


def daily_pix_count(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Count today's paid deposits and withdrawals."""
    transfers = payments.filter(
        codes.is_transfer & _created_since(clock.day_start, clock)
    )
    return _rank_merchants(transfers, merchants, "pix_count_day", F.count("*"))


def daily_fee_revenue(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Sum today's paid fees."""
    fees = payments.filter(codes.is_revenue & _created_since(clock.day_start, clock))
    return _rank_merchants(fees, merchants, "fee_revenue_day", total("amount"))


def monthly_fee_revenue(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Sum this month's paid fees."""
    fees = payments.filter(codes.is_revenue & _created_since(clock.month_start, clock))
    return _rank_merchants(fees, merchants, "fee_revenue_month", total("amount"))


def conversion_rate(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Return the fraction of today's payments that are paid, across all methods."""
    payments_today = payments.filter(_created_since(clock.day_start, clock))
    return _rank_merchants(
        payments_today,
        merchants,
        "conversion_rate",
        F.count_if(codes.is_paid) / F.count("*"),
    )


def failure_rate(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Return the fraction of today's payments that failed. Open, expired and refunded payments are not failures."""
    payments_today = payments.filter(_created_since(clock.day_start, clock))
    return _rank_merchants(
        payments_today,
        merchants,
        "failure_rate",
        F.count_if(codes.is_failed) / F.count("*"),
    )


def merchant_indicators(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Return the six metrics above, withdrawal baselines and recent withdrawals, ordered by merchant id.

    A merchant has a row if it has any payment today or a paid fee this month. This is primarily a revenue report,
    so daily revenue and throughput are null for a merchant without a paid fee today, and default to 0 otherwise.

    Payments are scanned twice, once by creation and once by settlement time.
    """
    profiles = withdrawal_profiles(payments, clock, codes=codes)
    return build_indicator_table(
        aggregate_activity(payments, clock, codes=codes), profiles, merchants
    )


def build_indicator_table(
    activity_metrics: DataFrame, profiles: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Join activity metrics and withdrawal profiles into the :func:`merchant_indicators` table."""
    indicators = activity_metrics.join(profiles, "merchant_id", "left")
    # A global sort reads its input twice, first to sample it. The extra shuffle avoids recomputing the baselines.
    return (
        with_merchant_names(indicators, merchants)
        .hint("rebalance", "merchant_id")
        .orderBy("merchant_id")
    )


def indicator_history(
    payments: DataFrame,
    merchants: DataFrame,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Return each merchant's end-of-day revenue, throughput and success rates for every local day with a payment."""
    daily_metrics = (
        payments.filter(all_not_null("created_at"))
        .groupBy(local_day("created_at", zone).alias("day"), "merchant_id")
        .agg(
            sum_or_zero(F.when(codes.is_revenue, F.col("amount"))).alias(
                "fee_revenue_day"
            ),
            F.count_if(codes.is_transfer).alias("pix_count_day"),
            (F.count_if(codes.is_paid) / F.count("*")).alias("conversion_rate"),
            (F.count_if(codes.is_failed) / F.count("*")).alias("failure_rate"),
        )
    )
    month_to_date = Window.partitionBy("merchant_id", F.trunc("day", "month")).orderBy(
        "day"
    )
    return with_merchant_names(daily_metrics, merchants).select(
        "day",
        "merchant_id",
        "merchant",
        "fee_revenue_day",
        F.sum("fee_revenue_day")
        .over(month_to_date)
        .cast(MONEY)
        .alias("fee_revenue_month"),
        "pix_count_day",
        "conversion_rate",
        "failure_rate",
    )


def aggregate_activity(
    payments: DataFrame, clock: Clock, *, weight: Column | int = 1, codes: Codes = CODES
) -> DataFrame:
    """Compute the six creation-time metrics per merchant id in a single pass, using conditional aggregates.

    Input may be pre-aggregated: a row can represent ``weight`` equivalent payments with their summed amount, provided
    they do not span a period boundary.
    """
    is_today = _created_since(clock.day_start, clock)
    is_fee_this_month = codes.is_revenue & _created_since(clock.month_start, clock)
    is_recent_transfer = codes.is_transfer & _created_since(clock.hours_ago(1), clock)

    def weighted_count(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    def if_revenue_today(value: Column) -> Column:
        return F.when(
            weighted_count(is_today & codes.is_revenue) > 0, zero_if_null(value)
        )

    return (
        payments.filter(is_today | is_fee_this_month | is_recent_transfer)
        .groupBy("merchant_id")
        .agg(
            if_revenue_today(
                total(F.when(is_today & codes.is_revenue, F.col("amount")))
            ).alias("fee_revenue_day"),
            if_revenue_today(
                safe_divide(
                    weighted_count(is_recent_transfer),
                    _count_active_minutes(is_recent_transfer, clock),
                )
            ).alias("avg_pix_per_minute"),
            if_revenue_today(weighted_count(is_today & codes.is_transfer)).alias(
                "pix_count_day"
            ),
            total(F.when(is_fee_this_month, F.col("amount"))).alias(
                "fee_revenue_month"
            ),
            safe_divide(
                weighted_count(is_today & codes.is_paid), weighted_count(is_today)
            ).alias("conversion_rate"),
            safe_divide(
                weighted_count(is_today & codes.is_failed), weighted_count(is_today)
            ).alias("failure_rate"),
            F.bool_or(is_today | is_fee_this_month).alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def _created_since(start: datetime, clock: Clock) -> Column:
    return F.col("created_at").between(start, clock.now)


def _count_active_minutes(condition: Column, clock: Clock) -> Column:
    """Count the distinct clock minutes in the last hour with a payment matching ``condition``.

    An hour overlaps at most 61 clock minutes, so a 64-bit bitmap avoids the second shuffle of a distinct count.
    """
    first_minute = to_micros(clock.hours_ago(1)) // MINUTE * MINUTE
    minute_offset = F.when(
        condition, integer_divide(F.unix_micros("created_at") - first_minute, MINUTE)
    ).cast("int")
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute_offset))
    )


def _rank_merchants(
    payments: DataFrame, merchants: DataFrame, metric_name: str, metric_expr: Column
) -> DataFrame:
    metrics = payments.groupBy("merchant_id").agg(metric_expr.alias(metric_name))
    return with_merchant_names(metrics, merchants).orderBy(
        F.desc_nulls_first(metric_name), "merchant_id"
    )
