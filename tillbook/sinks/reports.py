"""Published report tables, with writers for daily logs and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

from tillbook.clock import Clock
from tillbook.functions.numbers import MONEY
from tillbook.operators.withdrawals import BASELINE_COLUMNS, RECENT_COLUMNS
from tillbook.sinks.sheet import CsvSheet
from tillbook.sinks.table import RETENTION, StoredTable
from tillbook.sources.schemas import AMOUNT, TIMESTAMP, LONG, TEXT, build_schema

_DATE = DateType()
_DOUBLE = DoubleType()


class Reports:
    """The report tables in one output directory. Superseded versions remain readable for ``retention``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, retention: timedelta = RETENTION
    ) -> None:
        self.spark = spark
        self.folder = str(output_dir).rstrip("/")
        self._retention = retention
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str, schema: StructType, **table_options) -> StoredTable:
        """Return the named table. Instances are cached because each tracks the versions it has written."""
        if name not in self._tables or self._tables[name].schema != schema.toNullable():
            path = f"{self.folder}/{name}"
            self._tables[name] = StoredTable(
                self.spark, path, schema, retention=self._retention, **table_options
            )
        return self._tables[name]

    @cached_property
    def indicators(self) -> StoredTable:
        schema = build_schema(
            merchant_id=LONG,
            merchant=TEXT,
            fee_revenue_day=MONEY,
            avg_pix_per_minute=_DOUBLE,
            pix_count_day=LONG,
            fee_revenue_month=MONEY,
            conversion_rate=_DOUBLE,
            failure_rate=_DOUBLE,
            **dict.fromkeys(BASELINE_COLUMNS, _DOUBLE),
            **dict.fromkeys(RECENT_COLUMNS, MONEY),
            refreshed_at=TEXT,
        )
        return self.table("indicators", schema)

    @cached_property
    def payment_log(self) -> StoredTable:
        schema = build_schema(
            day=_DATE,
            merchant=TEXT,
            provider=TEXT,
            method=TEXT,
            txn_count=LONG,
            volume=MONEY,
        )
        return self.table("payment_log", schema, day=F.col("day"))

    @cached_property
    def adjustment_log(self) -> StoredTable:
        schema = build_schema(
            day=_DATE, merchant=TEXT, description=TEXT, total_amount=MONEY, minute=TEXT
        )
        return self.table("adjustment_log", schema, day=F.col("day"))

    @cached_property
    def balances(self) -> StoredTable:
        schema = build_schema(
            merchant=TEXT, balance=AMOUNT, merchant_id=LONG, refreshed_at=TEXT
        )
        return self.table("balances", schema, file_format="csv")

    def bank_board(self, accounts: Sequence[str]) -> StoredTable:
        schema = StructType().add("observed_minute", "timestamp_ntz")
        for account in accounts:
            schema.add(account, AMOUNT)
        return self.table("bank_board", schema.add("refreshed_at", TEXT))

    @cached_property
    def board_sheet(self) -> CsvSheet:
        return CsvSheet(self.spark, f"{self.folder}/sheets/bank_board.csv")

    @cached_property
    def adjustment_history(self) -> StoredTable:
        schema = build_schema(
            day=_DATE,
            minute=TEXT,
            merchant_id=LONG,
            merchant=TEXT,
            description=TEXT,
            entry_count=LONG,
            total_amount=MONEY,
            last_created_at=TIMESTAMP,
        )
        return self.table("adjustment_history", schema, day=F.col("day"))

    @cached_property
    def indicator_history(self) -> StoredTable:
        schema = build_schema(
            day=_DATE,
            merchant_id=LONG,
            merchant=TEXT,
            fee_revenue_day=MONEY,
            fee_revenue_month=MONEY,
            pix_count_day=LONG,
            conversion_rate=_DOUBLE,
            failure_rate=_DOUBLE,
        )
        return self.table("indicator_history", schema, day=F.col("day"))

    @cached_property
    def name_history(self) -> StoredTable:
        schema = build_schema(
            merchant_id=LONG,
            merchant=TEXT,
            valid_from=TIMESTAMP,
            valid_to=TIMESTAMP,
            snapshot_count=LONG,
        )
        return self.table("name_history", schema)


def write_daily_log(table: StoredTable, totals_df: DataFrame, clock: Clock) -> bool:
    """Overwrite the partition for ``clock.today`` with ``totals_df`` and return whether any rows were written.

    The totals are cumulative for the day, so appending would double-count them on every refresh. Other partitions
    are unchanged, and empty input is a no-op.
    """
    return table.replace_days(
        totals_df.withColumn("day", F.lit(clock.today)), **_build_version_labels(clock)
    )


def write_snapshot(
    table: StoredTable,
    report_df: DataFrame,
    clock: Clock,
    *,
    keep_if_empty: bool = True,
) -> bool:
    """Overwrite the entire report, adding a ``refreshed_at`` column, and return whether it was replaced.

    An empty report usually indicates an upstream failure, so by default it does not replace the existing snapshot.
    """
    snapshot_df = report_df.withColumn("refreshed_at", F.lit(clock.stamp))
    return table.replace(
        snapshot_df, keep_if_empty=keep_if_empty, **_build_version_labels(clock)
    )


def is_current(table: StoredTable, clock: Clock) -> bool:
    """Return whether the table was last written with exactly this clock time."""
    return table.label("clock") == _build_version_labels(clock)["clock"]


def _build_version_labels(clock: Clock) -> dict[str, str]:
    return {"clock": clock.local_now.isoformat(), "refreshed_at": clock.stamp}
