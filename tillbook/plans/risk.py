"""Queries for withdrawal anomalies, limits and funding."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock, midnight
from tillbook.models import anomalies, forecasts
from tillbook.operators import risk, sketches
from tillbook.operators.withdrawals import BASELINE_DAYS, baseline_start
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.sources.readers import Source, read_table, read_tables


def withdrawal_alerts(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute z-scores for recent withdrawals against each merchant's baselines."""
    tables = read_tables(
        spark, source, "payments", "merchants", since=baseline_start(clock)
    )
    return risk.withdrawal_alerts(*tables, clock)


def withdrawal_alert_backtest(spark: SparkSession, source: Source | str) -> DataFrame:
    """Backtest the hourly withdrawal alert over all past hours."""
    return risk.withdrawal_alert_backtest(read_table(spark, source, "payments"))


def trailing_withdrawal_totals(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the trailing totals that a limit check would have used at the time of each withdrawal."""
    return risk.trailing_withdrawal_totals(read_table(spark, source, "payments"))


def seasonal_withdrawal_baselines(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute each merchant's withdrawal baseline by hour of day, including days with no withdrawals."""
    return risk.seasonal_withdrawal_baselines(
        _read_baseline_payments(spark, source, clock), clock
    )


def clipped_withdrawal_baselines(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute each merchant's hourly withdrawal baseline with outliers removed."""
    return risk.clipped_withdrawal_baselines(
        _read_baseline_payments(spark, source, clock), clock
    )


def approx_amount_quantiles(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per merchant and method."""
    return sketches.approx_amount_quantiles(read_table(spark, source, "payments"))


def withdrawal_anomaly_model(spark: SparkSession, source: Source | str) -> DataFrame:
    """Rank all withdrawal hours by an anomaly score that combines size, velocity, timing and lack of inflow."""
    return anomalies.withdrawal_anomalies(read_table(spark, source, "payments"))


def withdrawal_forecast(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Forecast last week's daily withdrawals per provider as of the day before that week, alongside the actuals."""
    return forecasts.withdrawal_forecast(
        read_table(spark, source, "payments"), clock.last_week, zone=clock.zone
    )


def _read_baseline_payments(
    spark: SparkSession, source: Source | str, clock: Clock
) -> DataFrame:
    since = min(
        baseline_start(clock),
        midnight(clock.today - timedelta(days=BASELINE_DAYS), clock.zone),
    )
    return read_table(spark, source, "payments", since)
