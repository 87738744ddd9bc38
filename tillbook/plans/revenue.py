"""Queries for volume and fee revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock
from tillbook.models import forecasts
from tillbook.operators import revenue, sketches
from tillbook.plans.defaults import PINNED_CLOCK
from tillbook.sources.readers import Source, read_table, read_tables


def payment_volume_cube(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate payments by month, provider and method, with all subtotals."""
    return revenue.payment_volume_cube(read_table(spark, source, "payments"))


def fee_revenue_ranking(spark: SparkSession, source: Source | str) -> DataFrame:
    """Rank merchants by fee revenue within each month, with individual and cumulative revenue shares."""
    return revenue.fee_revenue_ranking(
        *read_tables(spark, source, "payments", "merchants")
    )


def fee_month_comparison(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compare each merchant's month-to-date fees and take rate with the same period last month."""
    tables = read_tables(
        spark, source, "payments", "merchants", since=clock.month_earlier().month_start
    )
    return revenue.fee_month_comparison(*tables, clock)


def merchant_cohort_retention(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute retention and fee revenue for each weekly cohort of new merchants."""
    return revenue.merchant_cohort_retention(read_table(spark, source, "payments"))


def approx_active_merchants(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate daily, weekly and 30-day active merchant counts per provider."""
    return sketches.approx_active_merchants(read_table(spark, source, "payments"))


def fee_month_end_forecast(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    known_days: int = 17,
) -> DataFrame:
    """Forecast last month's fees per merchant as of day ``known_days`` and return them alongside the actuals."""
    cutoff_date = clock.month_earlier().today.replace(day=known_days)
    return forecasts.fee_month_end_forecast(
        read_table(spark, source, "payments"), cutoff_date, zone=clock.zone
    )
