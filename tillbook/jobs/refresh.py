"""The indicators, ledger and bank jobs, which refresh the five daily reports."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.functions.numbers import zero_if_null, total
from tillbook.jobs.sheets import build_board_cell_updates
from tillbook.operators.bank import (
    MAIN_ACCOUNTS,
    bank_balance_board,
    latest_bank_balances,
)
from tillbook.operators.indicators import horizon, merchant_indicators
from tillbook.operators.keyed import union_by_name
from tillbook.operators.ledger import backoffice_adjustments, daily_payment_summary
from tillbook.operators.merchants import merchant_balance_report
from tillbook.session import cached, run_concurrently
from tillbook.sinks.reports import Reports, is_current, write_daily_log, write_snapshot
from tillbook.sinks.table import StoredTable
from tillbook.sources.readers import Source
from tillbook.sources.window import newest_snapshots

MAX_CONSECUTIVE_FAILURES = 3
RETRY_DELAY_SECONDS = 60

_log = logging.getLogger(__name__)
_Result = TypeVar("_Result")


def refresh_indicators(source: Source, reports: Reports, clock: Clock) -> None:
    """Overwrite the indicator table. The result can legitimately be empty in the first minutes of a month."""
    indicators = merchant_indicators(
        source.table("payments", since=horizon(clock)), source.table("merchants"), clock
    )
    write_snapshot(reports.indicators, indicators, clock, keep_if_empty=False)


def refresh_payment_log(source: Source, reports: Reports, clock: Clock) -> None:
    summary = daily_payment_summary(
        source.table("payments", since=clock.day_start),
        source.table("merchants"),
        clock,
    )
    write_daily_log(reports.payment_log, summary, clock)


def refresh_adjustment_log(source: Source, reports: Reports, clock: Clock) -> None:
    adjustments = backoffice_adjustments(
        source.table("adjustments", since=clock.day_start),
        source.table("merchants"),
        clock,
    )
    write_daily_log(reports.adjustment_log, adjustments, clock)


def refresh_balances(source: Source, reports: Reports, clock: Clock) -> None:
    write_snapshot(
        reports.balances, merchant_balance_report(source.table("merchants")), clock
    )


def refresh_ledger(source: Source, reports: Reports, clock: Clock) -> None:
    """Overwrite today's partition of the payment and adjustment logs, and the entire balance report.

    The three writes are independent and idempotent, so an interrupted job can simply be rerun.
    """
    steps = (refresh_payment_log, refresh_adjustment_log, refresh_balances)
    run_concurrently(
        source.spark, [partial(step, source, reports, clock) for step in steps]
    )


def refresh_bank_board(
    source: Source,
    reports: Reports,
    clock: Clock,
    accounts: Sequence[str] = MAIN_ACCOUNTS,
    *,
    retry_pause: float = RETRY_DELAY_SECONDS,
) -> list[str]:
    """Update the bank board and its sheet with each account's latest balance, retrying on failure.

    Returns the accounts that have no snapshot. Their previous values are kept in both outputs.
    """
    return with_retries(_refresh_bank_board, retry_pause)(
        source, reports, clock, accounts
    )


def refresh_all(
    source: Source,
    reports: Reports,
    clock: Clock,
    accounts: Sequence[str] = MAIN_ACCOUNTS,
    *,
    retry_pause: float = RETRY_DELAY_SECONDS,
) -> list[str]:
    """Publish all five reports concurrently as of ``clock``, and return the names of those that were refreshed.

    A report that exhausts its retries does not block the others; its error is raised after they finish. A rerun with
    the same clock skips the reports that are already published.
    """
    steps = {
        "indicators": refresh_indicators,
        "payment_log": refresh_payment_log,
        "adjustment_log": refresh_adjustment_log,
        "balances": refresh_balances,
        "bank_board": partial(_refresh_bank_board, accounts=accounts),
    }
    stale_reports = [
        name
        for name, table in _get_daily_report_tables(reports, accounts).items()
        if not is_current(table, clock)
    ]
    jobs = [with_retries(steps[name], retry_pause) for name in stale_reports]
    run_concurrently(
        source.spark, [partial(job, source, reports, clock) for job in jobs]
    )
    return stale_reports


def get_publication_status(
    reports: Reports, clock: Clock, accounts: Sequence[str] = MAIN_ACCOUNTS
) -> DataFrame:
    """Return one row per daily report: its refresh time, and its row count and total amount for the clock's date."""
    amount_columns = {
        "indicators": F.col("fee_revenue_day"),
        "payment_log": F.col("volume"),
        "adjustment_log": F.col("total_amount"),
        "balances": F.col("balance"),
        "bank_board": sum(zero_if_null(f"`{account}`") for account in accounts),
    }
    return union_by_name(
        table.read(None if table.day is None else [clock.today]).select(
            F.lit(name).alias("report"),
            F.lit(table.label("refreshed_at")).cast("string").alias("refreshed_at"),
            F.lit(is_current(table, clock)).alias("is_current"),
            F.count("*").alias("row_count"),
            total(amount_columns[name]).alias("total_amount"),
        )
        for name, table in _get_daily_report_tables(reports, accounts).items()
    )


def with_retries(
    job: Callable[..., _Result], delay_seconds: float = RETRY_DELAY_SECONDS
) -> Callable[..., _Result]:
    """Wrap ``job`` to retry with a fixed delay, raising after :data:`MAX_CONSECUTIVE_FAILURES` failed attempts."""

    def wrapper(*args: object) -> _Result:
        for attempt in range(1, MAX_CONSECUTIVE_FAILURES):
            try:
                return job(*args)
            except Exception:
                _log.exception(
                    "Failure %d of %d; retrying in %s s",
                    attempt,
                    MAX_CONSECUTIVE_FAILURES,
                    delay_seconds,
                )
                time.sleep(delay_seconds)
        return job(*args)

    return wrapper


def log_and_suppress_errors(job: Callable[[], object]) -> Callable[[], None]:
    """Wrap ``job`` to log errors instead of raising, so a loop survives outages and retries on its next iteration."""

    def wrapper() -> None:
        try:
            job()
        except Exception:
            _log.exception(
                "The refresh failed; the reports stay as they are until one succeeds"
            )

    return wrapper


def _get_daily_report_tables(
    reports: Reports, accounts: Sequence[str]
) -> dict[str, StoredTable]:
    return {
        "indicators": reports.indicators,
        "payment_log": reports.payment_log,
        "adjustment_log": reports.adjustment_log,
        "balances": reports.balances,
        "bank_board": reports.bank_board(accounts),
    }


def _refresh_bank_board(
    source: Source, reports: Reports, clock: Clock, accounts: Sequence[str]
) -> list[str]:
    board = reports.bank_board(accounts)
    with cached(
        latest_bank_balances(newest_snapshots(source, clock, accounts))
    ) as latest:
        latest_as_strings = latest.select(
            *(F.col(name).cast("string") for name in latest.columns)
        )
        balances_by_account = {row.account: row for row in latest_as_strings.collect()}
        reports.board_sheet.update(
            build_board_cell_updates(balances_by_account, accounts)
        )
        write_snapshot(board, bank_balance_board(latest, accounts, board.read()), clock)
    missing_accounts = [
        account for account in accounts if account not in balances_by_account
    ]
    if missing_accounts:
        _log.warning(
            "No snapshot of %s; the board keeps its stored values",
            ", ".join(missing_accounts),
        )
    return missing_accounts
