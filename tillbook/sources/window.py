"""Read only the source rows needed for one refresh of the daily reports, regardless of history size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.operators.bank import MAIN_ACCOUNTS, latest_snapshots
from tillbook.operators.indicators import horizon
from tillbook.operators.withdrawals import baseline_start
from tillbook.sources.readers import JdbcSource, Source


def newest_snapshots(
    source: Source, clock: Clock, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest bank snapshot per account as of ``clock``, optionally limited to ``accounts``.

    For JDBC sources the query is pushed down, so only these rows are transferred.
    """
    if isinstance(source, JdbcSource):
        return source.newest_snapshots(clock.now, accounts)
    history = source.table("bank_balances").filter(F.col("observed_at") <= clock.now)
    return latest_snapshots(
        history
        if accounts is None
        else history.filter(F.col("account").isin(*accounts))
    )


def poll_accounts(
    source: Source, clock: Clock, accounts: Sequence[str] = MAIN_ACCOUNTS
) -> DataFrame:
    """Return :func:`newest_snapshots` with ``polled_at``. Accounts without a snapshot get null snapshot columns."""
    account_col = F.explode(
        F.array_distinct(F.lit(list(accounts)).cast("array<string>"))
    ).alias("account")
    requested_accounts = source.spark.range(1).select(
        F.lit(clock.now).alias("polled_at"), account_col
    )
    polled = requested_accounts.join(
        newest_snapshots(source, clock, accounts), "account", "left"
    )
    return polled.select(
        "polled_at", "account", "snapshot_id", "observed_at", "balance"
    )


@dataclass(frozen=True)
class RefreshWindow:
    """A filtered view of ``source`` that produces the same indicator, ledger and bank reports as of ``clock``.

    Filters compare plain columns with literals, so they are pushed down to the database or the Parquet reader. No
    state is kept between refreshes, so updated and backdated rows are always picked up.
    """

    source: Source
    clock: Clock
    accounts: Sequence[str] = MAIN_ACCOUNTS
    codes: Codes = CODES

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def table(self, name: str, since: datetime | None = None) -> DataFrame:
        clock, codes = self.clock, self.codes
        is_created_today = self._since("created_at", clock.day_start)
        if name == "payments":
            return self.source.table(name, since or horizon(clock)).filter(
                is_created_today
                | codes.is_revenue & self._since("created_at", clock.month_start)
                | codes.is_transfer & self._since("created_at", clock.hours_ago(1))
                | codes.is_withdrawal
                & self._since("finalized_at", baseline_start(clock))
            )
        if name == "adjustments":
            return self.source.table(name, clock.day_start).filter(is_created_today)
        if name == "bank_balances":
            return newest_snapshots(self.source, clock, self.accounts)
        return self.source.table(name, since)

    def _since(self, time_column: str, start: datetime) -> Column:
        return F.col(time_column).between(start, self.clock.now)
