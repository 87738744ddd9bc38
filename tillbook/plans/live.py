"""Queries that run a streaming job over a directory of feed files.

By default, each query processes the available files, stops and returns its output table. Rerunning with the same
``output`` processes only new files. Pass ``trigger=EVERY_MINUTE`` to keep the query running instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.clock import Clock, midnight
from tillbook.plans.defaults import PINNED_CLOCK, get_reports
from tillbook.sources.readers import FileSource, read_stream, read_table
from tillbook.streaming import ledger, monitors
from tillbook.streaming.balances import maintain_merchant_balances
from tillbook.streaming.indicators import maintain_indicators
from tillbook.streaming.runner import AVAILABLE_NOW, Trigger


def stream_merchant_indicators(
    spark: SparkSession,
    source: FileSource | str,
    *,
    read_clock: Callable[[], Clock] = lambda: PINNED_CLOCK,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the indicator table from the payment extract and subsequent changes."""
    job = maintain_indicators(
        read_table(spark, source, "payments"),
        read_stream(spark, source, "payment_changes"),
        partial(read_table, spark, source, "merchants"),
        get_reports(spark, output),
        read_clock,
        trigger=trigger,
    )
    return job.result().drop("refreshed_at")


def stream_daily_payment_summary(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the payment log for all days from the change feed."""
    changes = read_stream(spark, source, "payment_changes")
    read_merchants = partial(read_table, spark, source, "merchants")
    return ledger.maintain_payment_log(
        changes, read_merchants, get_reports(spark, output), trigger=trigger
    ).result()


def stream_backoffice_adjustments(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the adjustment log for all days from the adjustment feed."""
    feed = read_stream(spark, source, "adjustment_feed")
    read_merchants = partial(read_table, spark, source, "merchants")
    return ledger.maintain_adjustment_log(
        feed, read_merchants, get_reports(spark, output), trigger=trigger
    ).result()


def stream_latest_bank_balances(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest reported balance of each bank account."""
    snapshots = read_stream(spark, source, "bank_balances")
    job = ledger.maintain_bank_balances(
        snapshots, get_reports(spark, output), trigger=trigger
    )
    return job.result().select("account", "observed_minute", "balance")


def stream_merchant_net_flow(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each merchant's daily net flow from the payment and adjustment feeds."""
    feeds = (
        read_stream(spark, source, name)
        for name in ("payment_changes", "adjustment_feed")
    )
    return ledger.maintain_net_flows(
        *feeds, get_reports(spark, output), trigger=trigger
    ).result()


def stream_merchant_balances(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Track each merchant's balance from its latest nightly snapshot and the payment and adjustment feeds."""
    feeds = (
        read_stream(spark, source, name)
        for name in ("merchant_snapshots", "payment_changes", "adjustment_feed")
    )
    return maintain_merchant_balances(
        *feeds, get_reports(spark, output), trigger=trigger
    ).result()


def stream_withdrawal_alerts(
    spark: SparkSession,
    source: FileSource | str,
    *,
    clock: Clock = PINNED_CLOCK,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Detect hours since the start of last week in which a merchant's withdrawals far exceeded its baseline."""
    changes = read_stream(spark, source, "payment_changes")
    history = read_table(spark, source, "payments")
    since = midnight(clock.last_week, clock.zone)
    return monitors.maintain_withdrawal_alerts(
        changes, history, get_reports(spark, output), since, trigger=trigger
    ).result()


def stream_withdrawal_bursts(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts of withdrawal requests, which can indicate that an account is being drained."""
    changes = read_stream(spark, source, "payment_changes")
    return monitors.maintain_withdrawal_bursts(
        changes, get_reports(spark, output), trigger=trigger
    ).result()


def stream_provider_failure_rates(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Track provider failure rates over 15-minute windows that slide every 5 minutes."""
    changes = read_stream(spark, source, "payment_changes")
    return monitors.maintain_provider_failure_rates(
        changes, get_reports(spark, output), trigger=trigger
    ).result()


def stream_stuck_payments(
    spark: SparkSession,
    source: FileSource | str,
    *,
    output: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Detect payments that did not reach a final status within 30 minutes."""
    changes = read_stream(spark, source, "payment_changes")
    return monitors.maintain_stuck_payments(
        changes, get_reports(spark, output), trigger=trigger
    ).result()
