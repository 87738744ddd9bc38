"""Queries for the bank accounts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock
from tillbook.jobs.refresh import refresh_bank_board
from tillbook.models import forecasts
from tillbook.operators import bank
from tillbook.operators.keyed import union_by_name
from tillbook.plans.defaults import PINNED_CLOCK, get_reports
from tillbook.sources.readers import Source, as_source, read_table, read_tables
from tillbook.sources.window import newest_snapshots, poll_accounts


def bank_balance_board(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
    accounts: Sequence[str] = bank.MAIN_ACCOUNTS,
) -> DataFrame:
    """Publish the latest balances of the main accounts as a single row."""
    reports = get_reports(spark, output)
    refresh_bank_board(
        as_source(spark, source), reports, clock, accounts, retry_pause=0
    )
    return reports.bank_board(accounts).read().drop("refreshed_at")


def latest_bank_balances(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Return each account's latest reported balance as of ``clock.now``."""
    return bank.latest_bank_balances(newest_snapshots(as_source(spark, source), clock))


def poll_bank_source(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    accounts: Sequence[str] = bank.MAIN_ACCOUNTS,
    polls: int = 3,
) -> DataFrame:
    """Replay the bank job's most recent polls at one-minute intervals, returning one row per account and poll."""
    poll_clocks = (
        replace(clock, now=clock.now - timedelta(minutes=offset))
        for offset in reversed(range(polls))
    )
    return union_by_name(
        map(
            partial(poll_accounts, as_source(spark, source), accounts=accounts),
            poll_clocks,
        )
    )


def bank_daily_close(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Reconcile each account's daily balance change against its payments and compute its peak funding requirement."""
    return bank.bank_daily_close(
        *read_tables(spark, source, "bank_balances", "payments"), clock
    )


def bank_closing_balances(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Compute the minimum, maximum, closing and mean balance per account and day."""
    return bank.bank_closing_balances(read_table(spark, source, "bank_balances"), clock)


def bank_snapshot_gaps(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Find snapshot gaps longer than a day, during which an account's published balance was stale."""
    return bank.bank_snapshot_gaps(read_table(spark, source, "bank_balances"), clock)


def bank_coverage(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compute the nightly coverage of liabilities to merchants by bank balances."""
    return bank.bank_coverage(
        *read_tables(spark, source, "merchant_snapshots", "bank_balances")
    )


def bank_runway(
    spark: SparkSession, source: Source | str, *, clock: Clock = PINNED_CLOCK
) -> DataFrame:
    """Forecast how long each provider's account will cover withdrawals, and the funding needed for a 30-day runway."""
    return forecasts.bank_runway(
        *read_tables(spark, source, "bank_balances", "payments"), clock
    )


def withdrawal_bank_cover(spark: SparkSession, source: Source | str) -> DataFrame:
    """Check whether each withdrawal was covered by its bank's last known balance."""
    return bank.withdrawal_bank_cover(
        *read_tables(spark, source, "payments", "bank_balances")
    )
