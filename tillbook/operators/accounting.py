"""Double-entry bookkeeping for the payment and adjustment feeds.

Bookings are immutable. When a new version changes a payment's value, the old booking is reversed and the new one is
posted, both at that version's arrival time, so closed accounting days never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.codes import CODES, Codes
from tillbook.operators.keyed import all_not_null, union_by_name
from tillbook.operators.ordered import RangePartitioner, preceding_max

ENTRY_KEYS = ["source", "entry_id"]


def build_entry_versions(
    changes: DataFrame, adjustment_feed: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Union both feeds into entry versions, each with its ``booking``, or null if there is nothing to book."""

    def build_booking(debit: str, credit: str, provider: Column) -> Column:
        accounts = F.lit(debit).alias("debit_account"), F.lit(credit).alias(
            "credit_account"
        )
        booking = F.struct(
            *accounts,
            "merchant_id",
            provider.cast("string").alias("provider"),
            "amount",
        )
        return F.when(all_not_null("merchant_id", "amount"), booking)

    payment_booking = (
        F.when(codes.is_deposit, build_booking("bank", "merchant", F.col("provider")))
        .when(codes.is_withdrawal, build_booking("merchant", "bank", F.col("provider")))
        .when(codes.is_revenue, build_booking("merchant", "revenue", F.col("provider")))
    )
    adjustment_booking = build_booking("adjustments", "merchant", F.lit(None))
    payments = changes.select(
        F.lit("payment"), "payment_id", "version", "received_at", payment_booking
    )
    adjustments = adjustment_feed.select(
        F.lit("adjustment"),
        "adjustment_id",
        F.lit(1),
        "received_at",
        adjustment_booking,
    )
    return payments.union(adjustments).toDF(
        *ENTRY_KEYS, "version", "posted_at", "booking"
    )


def get_effective_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming versions that take effect, each with the booking it ``replaced``.

    A version is dropped if a higher one arrived earlier or at the same time. ``existing`` holds the versions already in
    effect, which sort first regardless of arrival time.
    """
    tagged_dfs = [
        df.select(incoming.columns).withColumn("is_new", F.lit(df is incoming))
        for df in (existing, incoming)
    ]
    timeline = union_by_name(tagged_dfs).withColumn("lowness", F.bitwise_not("version"))
    partitioner = RangePartitioner(
        timeline, ENTRY_KEYS, ["is_new", "posted_at", "lowness"]
    )
    scanned = partitioner.scan(
        timeline.distinct(), before=preceding_max(F.struct("version", "booking"))
    )
    effective_versions = scanned.filter(
        "is_new AND (before IS NULL OR version > before.version)"
    )
    return effective_versions.select(
        *incoming.columns, F.col("before.booking").alias("replaced")
    )


def build_journal_rows(effective_versions: DataFrame) -> DataFrame:
    """Build a reversal and a posting for each version that changes the booking, skipping null bookings."""
    reversal = F.col("replaced").withField(
        "debit_account", F.col("replaced.credit_account")
    )
    reversal = reversal.withField("credit_account", F.col("replaced.debit_account"))
    bookings_by_kind = F.create_map(
        F.lit("reversal"), reversal, F.lit("posting"), F.col("booking")
    )
    changed = effective_versions.filter(~F.col("booking").eqNullSafe(F.col("replaced")))
    journal_rows = changed.select(
        "*", F.explode(bookings_by_kind).alias("kind", "booked")
    ).filter(all_not_null("booked"))
    return journal_rows.select(*ENTRY_KEYS, "version", "kind", "posted_at", "booked.*")
