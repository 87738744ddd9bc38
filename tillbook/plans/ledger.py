"""Queries for the payment and adjustment logs, and for refreshing all daily reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.jobs.backfill import backfill_adjustment_history, backfill_payment_log
from tillbook.jobs.refresh import (
    get_publication_status,
    refresh_all,
    refresh_ledger,
    refresh_payment_log,
)
from tillbook.models import reasons
from tillbook.operators import ledger, statements
from tillbook.operators.keyed import union_by_name
from tillbook.plans.defaults import PINNED_CLOCK, get_reports
from tillbook.sources.readers import Source, as_source, read_table, read_tables


def refresh_all_reports(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Publish all five daily reports as of the same time and return their publication status."""
    reports = get_reports(spark, output)
    refresh_all(as_source(spark, source), reports, clock, retry_pause=0)
    return get_publication_status(reports, clock)


def ledger_refresh(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Refresh the payment log, adjustment log and balance report, and return their union."""
    reports = get_reports(spark, output)
    refresh_ledger(as_source(spark, source), reports, clock)
    payments = reports.payment_log.read().withColumn(
        "period", F.col("day").cast("string")
    )
    report_dfs = {
        "payments": payments.withColumnRenamed("volume", "amount"),
        "adjustments": reports.adjustment_log.read().withColumnsRenamed(
            {"minute": "period", "total_amount": "amount"}
        ),
        "balances": reports.balances.read().withColumnRenamed("balance", "amount"),
    }
    return union_by_name(
        df.withColumn("report", F.lit(name)) for name, df in report_dfs.items()
    ).select(
        "report",
        "period",
        "merchant_id",
        "merchant",
        "provider",
        "method",
        "description",
        "txn_count",
        "amount",
    )


def daily_payment_summary(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Aggregate the count and volume of today's paid payments by merchant name, provider and method."""
    tables = read_tables(spark, source, "payments", "merchants", since=clock.day_start)
    return ledger.daily_payment_summary(*tables, clock)


def backoffice_adjustments(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Return today's 100 earliest adjustment totals, grouped by merchant, description and minute."""
    tables = read_tables(
        spark, source, "adjustments", "merchants", since=clock.day_start
    )
    return ledger.backoffice_adjustments(*tables, clock)


def write_daily_log(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Simulate payment log refreshes across a day rollover and a restart, and return the resulting log.

    Refreshes run yesterday at noon and 23:59, today at noon (if reached), and twice at ``clock.now``. Each refresh
    reopens the log, as a restarted process would.
    """
    output_dir = get_reports(spark, output).folder
    refresh_times = [
        clock.day_start + timedelta(minutes=minutes) for minutes in (-720, -1, 720)
    ]
    for as_of in (*refresh_times, clock.now, clock.now):
        if as_of <= clock.now:
            refresh_payment_log(
                as_source(spark, source),
                get_reports(spark, output_dir),
                Clock(as_of, clock.zone),
            )
    return get_reports(spark, output_dir).payment_log.read()


def daily_summary_backfill(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Backfill the payment log for all days."""
    reports = get_reports(spark, output)
    backfill_payment_log(as_source(spark, source), reports)
    return reports.payment_log.read()


def adjustment_log_backfill(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Backfill adjustment totals for all days, without a row limit or deduplication."""
    reports = get_reports(spark, output)
    backfill_adjustment_history(as_source(spark, source), reports)
    return reports.adjustment_history.read()


def adjustment_reversals(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find pairs of offsetting manual credits and debits."""
    return statements.adjustment_reversals(read_table(spark, source, "adjustments"))


def adjustment_reason_groups(spark: SparkSession, source: Source | str) -> DataFrame:
    """Sum adjustments by reason categories learned from their descriptions."""
    return reasons.adjustment_reason_groups(read_table(spark, source, "adjustments"))
