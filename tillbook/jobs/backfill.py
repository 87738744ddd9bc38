"""Backfill jobs that build the full history in one run. Rerunning a job overwrites the days it covers."""

from __future__ import annotations

from tillbook.clock import LOCAL_ZONE
from tillbook.operators.indicators import indicator_history
from tillbook.operators.ledger import adjustment_history, payment_log
from tillbook.operators.merchants import merchant_name_history
from tillbook.sinks.reports import Reports
from tillbook.sources.readers import Source


def backfill_payment_log(
    source: Source, reports: Reports, zone: str = LOCAL_ZONE
) -> None:
    """Backfill the payment log, which the ledger job then updates incrementally by day."""
    reports.payment_log.replace_days(
        payment_log(source.table("payments"), source.table("merchants"), zone=zone)
    )


def backfill_adjustment_history(
    source: Source, reports: Reports, zone: str = LOCAL_ZONE
) -> None:
    """Backfill all adjustment totals, including those dropped by the daily report's row limit or deduplication."""
    history = adjustment_history(
        source.table("adjustments"), source.table("merchants"), zone=zone
    )
    reports.adjustment_history.replace_days(history)


def backfill_indicator_history(
    source: Source, reports: Reports, zone: str = LOCAL_ZONE
) -> None:
    """Backfill the end-of-day indicators, since the live table does not retain history."""
    history = indicator_history(
        source.table("payments"), source.table("merchants"), zone=zone
    )
    reports.indicator_history.replace_days(history)


def rebuild_name_history(source: Source, reports: Reports) -> None:
    """Rebuild the merchant name history, used to map log rows keyed by name back to their merchants."""
    reports.name_history.replace(
        merchant_name_history(source.table("merchant_snapshots"))
    )
