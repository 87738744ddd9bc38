"""Queries for provider reliability and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock, midnight
from tillbook.models import failures
from tillbook.operators import reliability, sketches
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.sources.readers import Source, read_table, read_tables


def provider_outages(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find periods of consecutive hours in which a provider's failure rate was at least 50%."""
    return reliability.provider_outages(read_table(spark, source, "payments"))


def failure_drift(spark: SparkSession, source: Source | str) -> DataFrame:
    """Build a control chart per provider to detect failure rates that stay above tolerance."""
    return reliability.failure_drift(read_table(spark, source, "payments"))


def settlement_latency(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute payment settlement latency by day, provider and method."""
    return reliability.settlement_latency(read_table(spark, source, "payments"))


def open_payment_backlog(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute each provider's hourly backlog of open payments over the last 30 days."""
    return reliability.open_payment_backlog(
        read_table(spark, source, "payments"), clock
    )


def peak_throughput(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute each merchant's all-time peak payment count within a one-minute window."""
    return reliability.peak_throughput(read_table(spark, source, "payments"))


def approx_heavy_merchants(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find heavy hitters: merchants that account for at least 1% of a provider's failures."""
    return sketches.approx_heavy_merchants(read_table(spark, source, "payments"))


def payment_failure_model(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each payment since the start of last week.

    The model is trained on payments before that cutoff.
    """
    cutoff = midnight(clock.last_week, clock.zone)
    return failures.backtest_failure_model(
        read_table(spark, source, "payments"), cutoff, zone=clock.zone
    )


def merchant_excess_failures(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Measure how far each merchant's failures today exceed the expected level, given its payments and history."""
    return failures.merchant_excess_failures(
        *read_tables(spark, source, "payments", "merchants"), clock
    )
