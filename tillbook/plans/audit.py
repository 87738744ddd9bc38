"""Data quality and audit queries for the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.clock import Clock
from tillbook.functions.numbers import HIGH_PRECISION_MONEY
from tillbook.jobs.load import copy_source
from tillbook.operators import audit
from tillbook.operators.bank import MAIN_ACCOUNTS
from tillbook.operators.keyed import union_by_name
from tillbook.plans.defaults import PINNED_CLOCK, get_store
from tillbook.sources.readers import Source, as_source, read_table, read_tables
from tillbook.sources.schemas import DATABASE_TABLES
from tillbook.sources.window import RefreshWindow


def read_refresh_window(
    spark: SparkSession,
    source: Source | str,
    *,
    clock: Clock = PINNED_CLOCK,
    accounts: Sequence[str] = MAIN_ACCOUNTS,
) -> DataFrame:
    """Return the id and amount of every source row read by one refresh of the daily reports."""
    window = RefreshWindow(as_source(spark, source), clock, accounts)
    return union_by_name(
        df.select(
            F.lit(table_name).alias("table_name"),
            df[0].alias("row_id"),
            df["amount" if "amount" in df.columns else "balance"]
            .cast(HIGH_PRECISION_MONEY)
            .alias("amount"),
        )
        for table_name, df in zip(DATABASE_TABLES, map(window.table, DATABASE_TABLES))
    )


def source_control_totals(
    spark: SparkSession, source: Source | str, *, output: str | None = None
) -> DataFrame:
    """Copy the four database tables using their declared schemas and return control totals for every copied column."""
    return copy_source(as_source(spark, source), get_store(spark, output))


def source_quality_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the rows in each table that violate each data quality rule the reports depend on."""
    tables = read_tables(
        spark, source, "payments", "merchants", "adjustments", "bank_balances"
    )
    return audit.source_quality_audit(*tables)


def duplicate_payment_suspects(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find suspected duplicate payment submissions."""
    return audit.duplicate_payment_suspects(read_table(spark, source, "payments"))


def payment_audit_sample(spark: SparkSession, source: Source | str) -> DataFrame:
    """Sample paid payments for audit, weighted by amount."""
    return audit.payment_audit_sample(read_table(spark, source, "payments"))
