"""Paid volume and manual adjustment logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE, Clock
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import total
from tillbook.functions.times import local_day, format_local_minute
from tillbook.operators.keyed import join_salted, all_not_null, with_merchant_names

# Maximum number of totals per day in the adjustment report.
ADJUSTMENTS_PER_DAY = 100

_ADJUSTMENT_COLUMNS = ["merchant", "description", "total_amount", "minute"]


def daily_payment_summary(
    payments: DataFrame, merchants: DataFrame, clock: Clock, *, codes: Codes = CODES
) -> DataFrame:
    """Return today's rows of the :func:`payment_log`."""
    return aggregate_volumes_by_name(
        _aggregate_paid_by_merchant_id(
            _filter_created_today(payments, clock), F.lit(clock.today), codes
        ),
        merchants,
    )


def payment_log(
    payments: DataFrame,
    merchants: DataFrame,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Return the count and volume of paid payments per local creation date, merchant name, provider and method."""
    dated_payments = payments.filter(all_not_null("created_at"))
    return aggregate_volumes_by_name(
        _aggregate_paid_by_merchant_id(
            dated_payments, local_day("created_at", zone), codes
        ),
        merchants,
    )


def aggregate_volumes_by_name(
    totals_by_id: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Roll up daily totals from merchant id to name. Ids that share a name are combined; unmatched ids are dropped."""
    return (
        with_merchant_names(totals_by_id, merchants)
        .groupBy("day", "merchant", "provider", "method")
        .agg(F.sum("txn_count").alias("txn_count"), total("volume").alias("volume"))
    )


def backoffice_adjustments(
    adjustments: DataFrame,
    merchants: DataFrame,
    clock: Clock,
    *,
    limit: int | None = ADJUSTMENTS_PER_DAY,
) -> DataFrame:
    """Return today's earliest adjustment totals per merchant, description and minute; ``limit=None`` returns all.

    Identical output rows, such as those of two merchants with the same name, are deduplicated. This happens after the
    limit is applied, so the report may have fewer than ``limit`` rows. Use :func:`adjustment_history` for all totals.
    """
    report_rows = _select_adjustment_rows(
        adjustment_history(
            _filter_created_today(adjustments, clock), merchants, zone=clock.zone
        )
    )
    if limit is not None:
        report_rows = report_rows.orderBy(*_adjustment_sort_order()).limit(limit)
    deduplicated = report_rows.groupBy(*_ADJUSTMENT_COLUMNS).agg(
        F.min("last_created_at").alias("last_created_at")
    )
    return deduplicated.orderBy(*_adjustment_sort_order()).select(*_ADJUSTMENT_COLUMNS)


def adjustment_log(totals: DataFrame, merchants: DataFrame) -> DataFrame:
    """:func:`backoffice_adjustments` for every day of some :func:`adjustment_totals`.

    Spark applies the rank limit before the shuffle as well, so a day's task gets only each partition's first rows.
    """
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(*_adjustment_sort_order())
    )
    ranked = _select_adjustment_rows(
        _join_merchant_names(totals, merchants, totals)
    ).withColumn("rank", rank)
    return (
        ranked.filter(F.col("rank") <= ADJUSTMENTS_PER_DAY)
        .select("day", *_ADJUSTMENT_COLUMNS)
        .distinct()
    )


def adjustment_history(
    adjustments: DataFrame, merchants: DataFrame, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return all adjustment totals for every day, with the merchant id and name (null for unmatched merchants)."""
    return _join_merchant_names(
        adjustment_totals(adjustments, zone=zone), merchants, adjustments
    )


def adjustment_totals(adjustments: DataFrame, *, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the count, sum and latest timestamp of adjustments per local minute, merchant id and description."""
    return (
        adjustments.filter(all_not_null("created_at"))
        .groupBy(
            local_day("created_at", zone).alias("day"),
            format_local_minute("created_at", zone).alias("minute"),
            "merchant_id",
            "description",
        )
        .agg(
            F.count("*").alias("entry_count"),
            total("amount").alias("total_amount"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def merge_candidate_totals(totals: DataFrame) -> DataFrame:
    """Merge partial :func:`adjustment_totals`, keeping those that could still appear in the log as more data arrives.

    Totals with different minutes or descriptions are never merged. Once a day has enough distinct pairs to reach the
    log's limit, its later minutes can therefore be pruned, regardless of future adjustments.
    """
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy("minute", "description")
    )
    ranked = (
        totals.select("day", "minute", "description")
        .distinct()
        .withColumn("place", rank)
    )
    cutoff_minutes = (
        ranked.filter(F.col("place") <= ADJUSTMENTS_PER_DAY)
        .groupBy("day")
        .agg(F.max("minute").alias("last"))
    )
    return (
        totals.join(cutoff_minutes, "day")
        .filter(F.col("minute") <= F.col("last"))
        .groupBy("day", "minute", "merchant_id", "description")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            total("total_amount").alias("total_amount"),
            F.max("last_created_at").alias("last_created_at"),
        )
    )


def _filter_created_today(df: DataFrame, clock: Clock) -> DataFrame:
    return df.filter(F.col("created_at").between(clock.day_start, clock.now))


def _aggregate_paid_by_merchant_id(
    payments: DataFrame, day: Column, codes: Codes
) -> DataFrame:
    return (
        payments.filter(codes.is_paid)
        .groupBy(day.alias("day"), "merchant_id", "provider", "method")
        .agg(F.count("*").alias("txn_count"), total("amount").alias("volume"))
    )


def _join_merchant_names(
    totals: DataFrame, merchants: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    """Add merchant names with a salted join, as free-text descriptions can give a merchant one total per adjustment."""
    named_totals = join_salted(
        totals,
        merchants.select("merchant_id", "merchant"),
        ["merchant_id"],
        "left",
        like=skew_reference,
    )
    return named_totals.select(
        "day",
        "minute",
        "merchant_id",
        "merchant",
        "description",
        "entry_count",
        "total_amount",
        "last_created_at",
    )


def _select_adjustment_rows(named_totals: DataFrame) -> DataFrame:
    return named_totals.select(
        "day", *_ADJUSTMENT_COLUMNS, "last_created_at"
    ).distinct()


def _adjustment_sort_order() -> list[Column]:
    return [
        F.asc_nulls_last(name)
        for name in ("last_created_at", "merchant", "description", "total_amount")
    ]
