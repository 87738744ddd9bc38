"""Merchant account statements: ledger entries, derived balances and reconciliation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.clock import LOCAL_ZONE
from tillbook.functions.codes import CODES, Codes
from tillbook.functions.numbers import (
    HIGH_PRECISION_MONEY,
    MONEY,
    zero_if_null,
    total,
    sum_or_zero,
)
from tillbook.functions.text import parse_decimal_strict
from tillbook.functions.times import SECOND, local_day, micros_between
from tillbook.operators.keyed import (
    join_salted,
    all_not_null,
    union_by_name,
    with_merchant_names,
)
from tillbook.operators.ordered import (
    RangePartitioner,
    last_non_null,
    previous_row,
    running_sum,
    scan,
)
from tillbook.session import checkpoint_dataframe, materialise_parquet
from tillbook.sources.schemas import AMOUNT, BALANCE

_BOOKING_ORDER = ["booked_at", "source", "entry_id"]


def payment_entry(codes: Codes = CODES) -> Column:
    """Return a payment's ledger entry as a struct, or null if the payment is not booked.

    A paid deposit is a credit, and a paid withdrawal or fee is a debit. The booking time is ``finalized_at``, falling
    back to ``created_at``.
    """
    signed_amount = F.when(F.col("method") == codes.pay_in, F.col("amount")).otherwise(
        -F.col("amount")
    )
    booked_at = F.coalesce("finalized_at", "created_at")
    entry = F.struct(
        "merchant_id",
        booked_at.alias("booked_at"),
        signed_amount.alias("signed_amount"),
    )
    return F.when(_is_booked(codes), entry)


def adjustment_entries(adjustments: DataFrame) -> DataFrame:
    """Convert valid adjustments to ledger entries. Their amounts are already signed."""
    return adjustments.filter(
        all_not_null("merchant_id", "amount", "created_at")
    ).select(
        F.lit("adjustment").alias("source"),
        F.col("adjustment_id").alias("entry_id"),
        "merchant_id",
        F.col("created_at").alias("booked_at"),
        F.col("amount").alias("signed_amount"),
    )


def account_entries(
    payments: DataFrame, adjustments: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Union the ledger entries from payments and adjustments. ``method`` is null for adjustments."""
    booked_payments = payments.filter(_is_booked(codes)).withColumn(
        "entry", payment_entry(codes)
    )
    entries = booked_payments.selectExpr(
        "'payment' AS source", "payment_id AS entry_id", "entry.*", "method"
    )
    return union_by_name([entries, adjustment_entries(adjustments)])


def nightly_balances(snapshots: DataFrame) -> DataFrame:
    """Parse and deduplicate nightly balance snapshots. ``balance`` is null unless its text is a plain number."""
    balance = parse_decimal_strict(F.col("balance"), BALANCE)
    return snapshots.select(
        "merchant_id", "taken_at", balance.alias("balance")
    ).distinct()


def merchant_statement(
    payments: DataFrame, adjustments: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Return each entry with the merchant's running total. Adjustments sort before payments when timestamps tie."""
    entries = account_entries(payments, adjustments, codes=codes).drop("method")
    running_net = running_sum(F.col("signed_amount"))
    statement = scan(entries, ["merchant_id"], _BOOKING_ORDER, running_net=running_net)
    return statement.select(*entries.columns, F.col("running_net").cast(MONEY))


def merchant_fund_tracing(
    payments: DataFrame, adjustments: DataFrame, *, codes: Codes = CODES
) -> DataFrame:
    """Allocate credits to debits in FIFO order, returning the amount and holding time of each allocation.

    Separate running totals of a merchant's credits and debits give each entry a cumulative amount interval. The overlap
    of a credit and a debit is the allocated amount, and any unmatched remainder gets a row with the other side null.
    Every overlap begins at the start of one of its two intervals, so forward-filling the latest credit and debit finds
    all overlaps without a range join.
    """
    amount = F.abs("signed_amount")
    is_debit = F.col("is_debit")
    entries = (
        account_entries(payments, adjustments, codes=codes)
        .drop("method")
        .filter(amount > 0)
    )
    entries = entries.withColumn("is_debit", F.col("signed_amount") < 0)
    running_totals = scan(
        entries, ["merchant_id", "is_debit"], _BOOKING_ORDER, end=running_sum(amount)
    )
    entry = F.struct("source", "entry_id", "booked_at", "end").alias("entry")
    intervals = materialise_parquet(
        running_totals.select(
            "merchant_id", "is_debit", (F.col("end") - amount).alias("start"), entry
        )
    )

    sides = {
        "credit": F.when(~is_debit, F.col("entry")),
        "debit": F.when(is_debit, F.col("entry")),
    }
    latest_by_side = {name: last_non_null(side) for name, side in sides.items()}
    forward_filled = scan(
        intervals, ["merchant_id"], ["start", "is_debit"], **latest_by_side
    )
    overlaps = forward_filled.filter(all_not_null(*sides)).withColumn(
        "amount", F.least("credit.end", "debit.end") - F.col("start")
    )

    matched_total = F.least(
        *(zero_if_null(F.max(side["end"])) for side in sides.values())
    ).alias("matched")
    remainders = join_salted(
        intervals, intervals.groupBy("merchant_id").agg(matched_total), ["merchant_id"]
    )
    remainders = remainders.withColumns(
        sides | {"amount": F.col("entry.end") - F.greatest("start", "matched")}
    )
    return (
        union_by_name(
            df.select("merchant_id", *sides, "amount") for df in (overlaps, remainders)
        )
        .filter(F.col("amount") > 0)
        .select(
            "merchant_id",
            F.col("credit.source").alias("credit_source"),
            F.col("credit.entry_id").alias("credit_id"),
            F.col("debit.source").alias("debit_source"),
            F.col("debit.entry_id").alias("debit_id"),
            F.col("amount").cast(AMOUNT),
            (micros_between("credit.booked_at", "debit.booked_at") / SECOND).alias(
                "held_seconds"
            ),
        )
    )


def merchant_closing_balances(
    payments: DataFrame,
    adjustments: DataFrame,
    merchants: DataFrame,
    *,
    zone: str = LOCAL_ZONE,
    codes: Codes = CODES,
) -> DataFrame:
    """Compute each known merchant's flows and closing balance per local day, working back from the current balance."""
    method = F.col("method")
    amount = F.col("signed_amount")
    daily_flows = (
        account_entries(payments, adjustments, codes=codes)
        .groupBy("merchant_id", local_day("booked_at", zone).alias("day"))
        .agg(
            sum_or_zero(F.when(method == codes.pay_in, amount)).alias("paid_in"),
            sum_or_zero(F.when(method == codes.pay_out, -amount)).alias("withdrawn"),
            sum_or_zero(F.when(method == codes.fee, -amount)).alias("fees"),
            sum_or_zero(F.when(method.isNull(), amount)).alias("adjusted"),
            total(amount).alias("net_flow"),
        )
    )
    later_days_window = (
        Window.partitionBy("merchant_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_balance = zero_if_null("balance") - zero_if_null(
        F.sum("net_flow").over(later_days_window)
    ).cast(MONEY)
    return daily_flows.join(
        merchants.select("merchant_id", "balance"), "merchant_id"
    ).select(
        *daily_flows.columns,
        closing_balance.cast(HIGH_PRECISION_MONEY).alias("closing_balance"),
    )


def merchant_overdrafts(
    payments: DataFrame,
    adjustments: DataFrame,
    merchants: DataFrame,
    *,
    codes: Codes = CODES,
) -> DataFrame:
    """Summarise each known merchant's withdrawals that left a negative balance, which daily closing balances can hide.

    ``uncovered_amount`` is the portion of those withdrawals funded by the processor. Each account's opening balance is
    its current balance minus the net total of its entries.
    """
    entries = account_entries(payments, adjustments, codes=codes)
    amount = F.col("signed_amount")
    opening_balances = (
        entries.groupBy("merchant_id")
        .agg(total(amount).alias("net_flow"))
        .join(merchants, "merchant_id")
        .select(
            "merchant_id",
            (zero_if_null("balance") - F.col("net_flow"))
            .cast(HIGH_PRECISION_MONEY)
            .alias("opening"),
        )
    )
    # Opening balances have a null booked_at, so they sort first.
    partitioner = RangePartitioner(entries, ["merchant_id"], _BOOKING_ORDER)
    balances = partitioner.scan(
        union_by_name([entries, checkpoint_dataframe(opening_balances)]),
        left=running_sum(F.coalesce("opening", amount)),
    )
    overdrafts = (
        balances.filter(
            (F.col("method") == codes.pay_out) & (amount < 0) & (F.col("left") < 0)
        )
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("overdraft_count"),
            F.sum(-F.greatest(amount, "left"))
            .cast(HIGH_PRECISION_MONEY)
            .alias("uncovered_amount"),
            F.min("left").cast(HIGH_PRECISION_MONEY).alias("lowest_balance"),
            F.min("booked_at").alias("first_at"),
            F.max("booked_at").alias("last_at"),
        )
    )
    return with_merchant_names(overdrafts, merchants)


def balance_reconciliation(
    snapshots: DataFrame,
    payments: DataFrame,
    adjustments: DataFrame,
    *,
    tolerance: Decimal = Decimal("0.01"),
    codes: Codes = CODES,
) -> DataFrame:
    """Reconcile the change between a merchant's consecutive valid nightly balances with the entries booked in between.

    A snapshot includes entries booked at its exact timestamp. A difference of ``tolerance`` or more is a break.
    """
    entries = account_entries(payments, adjustments, codes=codes).select(
        "merchant_id",
        F.col("booked_at").alias("at"),
        F.lit(False).alias("is_night"),
        "entry_id",
        "signed_amount",
    )
    start_micros, end_micros = snapshots.agg(
        *(F.unix_micros(agg_fn("taken_at")) for agg_fn in (F.min, F.max))
    ).first()
    entries = entries.filter(
        F.unix_micros("at").between(F.lit(start_micros), F.lit(end_micros))
    )

    def union_with_entries(balances: DataFrame) -> DataFrame:
        return union_by_name(
            [
                entries,
                balances.withColumnRenamed("taken_at", "at").withColumn(
                    "is_night", F.lit(True)
                ),
            ]
        )

    partitioner = RangePartitioner(
        union_with_entries(snapshots), ["merchant_id"], ["at", "is_night", "entry_id"]
    )
    events = union_with_entries(
        nightly_balances(snapshots).filter(all_not_null("balance"))
    )
    snapshot_totals = checkpoint_dataframe(
        partitioner.scan(
            events, booked=running_sum(zero_if_null("signed_amount"))
        ).filter("is_night")
    )

    balance_change = (F.col("balance") - F.col("before.balance")).cast(
        HIGH_PRECISION_MONEY
    )
    net_flow = (F.col("booked") - F.col("before.booked")).cast(MONEY)
    return (
        partitioner.scan(
            snapshot_totals, before=previous_row("at", "balance", "booked")
        )
        .filter(all_not_null("before"))
        .select(
            "merchant_id",
            F.col("before.at").alias("from_at"),
            F.col("at").alias("to_at"),
            balance_change.alias("balance_change"),
            net_flow.alias("net_flow"),
            (balance_change - net_flow).cast(HIGH_PRECISION_MONEY).alias("difference"),
            (F.abs(balance_change - net_flow) >= tolerance).alias("is_break"),
        )
    )


def adjustment_reversals(adjustments: DataFrame) -> DataFrame:
    """Pair each merchant's nth credit of an amount with its nth debit of that amount, regardless of the time gap."""
    valid_adjustments = adjustments.filter(
        all_not_null("merchant_id", "created_at") & (F.col("amount") != 0)
    ).drop("description")
    numbered = scan(
        valid_adjustments,
        ["merchant_id", "amount"],
        ["created_at", "adjustment_id"],
        nth=running_sum(F.lit(1)),
    )
    is_credit = F.col("amount") > 0
    return (
        numbered.groupBy("merchant_id", F.abs("amount").alias("size"), "nth")
        .agg(
            F.max(F.when(is_credit, F.col("adjustment_id"))).alias("credit_id"),
            F.max(F.when(~is_credit, F.col("adjustment_id"))).alias("debit_id"),
            F.max(F.when(is_credit, F.col("created_at"))).alias("credited_at"),
            F.max(F.when(~is_credit, F.col("created_at"))).alias("debited_at"),
        )
        .filter(all_not_null("credit_id", "debit_id"))
        .select(
            "credit_id",
            "debit_id",
            "merchant_id",
            F.col("size").alias("amount"),
            "credited_at",
            "debited_at",
        )
    )


def _is_booked(codes: Codes) -> Column:
    affects_balance = codes.is_paid & F.col("method").isin(
        codes.pay_in, codes.pay_out, codes.fee
    )
    return (
        affects_balance
        & all_not_null("merchant_id", "amount")
        & (all_not_null("finalized_at") | all_not_null("created_at"))
    )
