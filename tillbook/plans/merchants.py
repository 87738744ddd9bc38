"""Queries for merchant balances, accounts and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock, midnight
from tillbook.jobs.backfill import rebuild_name_history
from tillbook.models import churn, segments
from tillbook.operators import merchants, statements
from tillbook.plans.defaults import PINNED_CLOCK, get_reports
from tillbook.sources.readers import Source, as_source, read_table, read_tables


def merchant_balances(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the balance owed to each merchant at full precision."""
    return merchants.merchant_balances(read_table(spark, source, "merchants"))


def merchant_balance_report(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the balance owed to each merchant at cent precision, as published by the ledger job."""
    return merchants.merchant_balance_report(read_table(spark, source, "merchants"))


def merchant_min_balance(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the minimum balance for each of the first 1,000 merchants by id."""
    return merchants.merchant_min_balance(read_table(spark, source, "merchants"))


def clean_numeric(spark: SparkSession, source: Source | str) -> DataFrame:
    """Parse the nightly balance strings as numbers and flag unparseable values."""
    snapshots = read_table(spark, source, "merchant_snapshots").select(
        "merchant_id", "taken_at", "balance"
    )
    return merchants.clean_numeric(snapshots, ["balance"])


def merchant_statement(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return all account entries for each merchant, with a running total."""
    return statements.merchant_statement(
        *read_tables(spark, source, "payments", "adjustments")
    )


def merchant_fund_tracing(spark: SparkSession, source: Source | str) -> DataFrame:
    """Match each withdrawal, fee and debit to the inflows that funded it, and report amounts still held or owed."""
    return statements.merchant_fund_tracing(
        *read_tables(spark, source, "payments", "adjustments")
    )


def merchant_closing_balances(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute each merchant's cash flows and closing balance for every day with an account entry."""
    return statements.merchant_closing_balances(
        *read_tables(spark, source, "payments", "adjustments", "merchants")
    )


def merchant_overdrafts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find merchants whose withdrawals exceeded their balance, with the count and size of the overdrafts."""
    return statements.merchant_overdrafts(
        *read_tables(spark, source, "payments", "adjustments", "merchants")
    )


def balance_reconciliation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Reconcile each merchant's nightly balance change against its account entries."""
    tables = read_tables(spark, source, "merchant_snapshots", "payments", "adjustments")
    return statements.balance_reconciliation(*tables)


def merchant_name_history(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the merchant name history table, with a validity period for each name."""
    reports = get_reports(spark, output)
    rebuild_name_history(as_source(spark, source), reports)
    return reports.name_history.read()


def merchant_identity_groups(spark: SparkSession, source: Source | str) -> DataFrame:
    """Group merchant ids that are linked by shared names."""
    return merchants.merchant_identity_groups(
        *read_tables(spark, source, "merchants", "merchant_snapshots")
    )


def merchant_segments(spark: SparkSession, source: Source | str) -> DataFrame:
    """Cluster merchants into five segments by size and behavior."""
    return segments.merchant_segments(read_table(spark, source, "payments"))


def merchant_churn_model(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Predict each active merchant's probability of churn (no paid payments) last week, as of that week's start."""
    return churn.merchant_churn(
        read_table(spark, source, "payments"), midnight(clock.last_week, clock.zone)
    )
