"""Queries for merchant indicators, including withdrawal metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock
from tillbook.jobs.backfill import backfill_indicator_history
from tillbook.jobs.refresh import refresh_indicators
from tillbook.operators import indicators, withdrawals
from tillbook.plans.defaults import PINNED_CLOCK, get_reports
from tillbook.sources.readers import Source, as_source, read_tables


def merchant_indicators(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Publish each merchant's revenue, throughput, success rates and withdrawal metrics."""
    reports = get_reports(spark, output)
    refresh_indicators(as_source(spark, source), reports, clock)
    return reports.indicators.read().drop("refreshed_at")


def indicator_backfill(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Backfill each merchant's end-of-day indicators for all past days."""
    reports = get_reports(spark, output)
    backfill_indicator_history(as_source(spark, source), reports)
    return reports.indicator_history.read()


def pix_per_minute(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute each merchant's paid deposits and withdrawals per active minute over the last hour."""
    return indicators.pix_per_minute(*_tables(spark, source, clock.hours_ago(1)), clock)


def daily_pix_count(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Count today's paid deposits and withdrawals per merchant."""
    return indicators.daily_pix_count(*_tables(spark, source, clock.day_start), clock)


def daily_fee_revenue(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """The fees that each merchant has paid today."""
    return indicators.daily_fee_revenue(*_tables(spark, source, clock.day_start), clock)


def monthly_fee_revenue(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Sum month-to-date fee revenue per merchant."""
    return indicators.monthly_fee_revenue(
        *_tables(spark, source, clock.month_start), clock
    )


def conversion_rate(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute the fraction of today's payments that were paid, per merchant."""
    return indicators.conversion_rate(*_tables(spark, source, clock.day_start), clock)


def failure_rate(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute the fraction of today's payments that failed, per merchant."""
    return indicators.failure_rate(*_tables(spark, source, clock.day_start), clock)


def hourly_withdrawals(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Aggregate each merchant's withdrawals by local hour over the last 30 days."""
    start = withdrawals.baseline_start(clock)
    return withdrawals.hourly_withdrawals(
        *_tables(spark, source, start), start, clock.now, zone=clock.zone
    )


def withdrawal_buckets(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Aggregate each merchant's withdrawals by hour, half-day and day over the last 30 days."""
    return withdrawals.withdrawal_buckets(
        *_tables(spark, source, withdrawals.baseline_start(clock)), clock
    )


def withdrawal_baselines(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute each merchant's hourly, half-day and daily withdrawal baselines."""
    return withdrawals.withdrawal_baselines(
        *_tables(spark, source, withdrawals.baseline_start(clock)), clock
    )


def recent_withdrawals(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Sum each merchant's withdrawal volume over the trailing 1, 12 and 24 hours."""
    return withdrawals.recent_withdrawals(
        *_tables(spark, source, clock.hours_ago(24)), clock
    )


def _tables(
    spark: SparkSession, source: Source | str, since: datetime
) -> list[DataFrame]:
    return read_tables(spark, source, "payments", "merchants", since=since)
